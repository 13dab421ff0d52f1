WITH columns AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE curated_sales)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM curated_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT column_name, value, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       if(is_text, coalesce(sum(copies) FILTER (value = ''), 0), NULL)::BIGINT AS empty_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM columns
LEFT JOIN counted USING (column_name)
GROUP BY column_name, is_text
