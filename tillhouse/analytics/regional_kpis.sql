WITH regions AS (
    SELECT region,
           count(*) AS sale_count,
           sum(sales)::DECIMAL(22, 2) AS total_sales,
           coalesce(sum(sales) FILTER (sales < 0), 0)::DECIMAL(22, 2) AS refund_sales,
           count(DISTINCT customer_id) AS customer_count
    FROM curated_sales
    GROUP BY region
)
SELECT *,
       total_sales::DOUBLE / sale_count AS mean_sale,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE AS sales_share,
       rank() OVER (ORDER BY total_sales DESC)::INT AS sales_rank
FROM regions
