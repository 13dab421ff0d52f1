WITH spellings AS (
    SELECT region,
           nullif(trim(region, ' '), '') AS trimmed,
           count(*) AS row_count,
           sum(sales)::DECIMAL(22, 2) AS total_sales
    FROM curated_sales
    GROUP BY region
)
SELECT region,
       first(trimmed) OVER (
           PARTITION BY lower(trimmed) ORDER BY row_count DESC, region
       ) AS canonical_region,
       row_count,
       total_sales,
       sum(total_sales) OVER (PARTITION BY lower(trimmed))::DECIMAL(22, 2) AS merged_sales
FROM spellings
