WITH months AS (
    SELECT region,
           date_trunc('month', event_time)::DATE AS sale_month,
           sum(sales)::DECIMAL(22, 2) AS total_sales
    FROM curated_sales
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       earlier.total_sales AS previous_sales,
       (this.total_sales - earlier.total_sales)::DOUBLE
           / nullif(abs(earlier.total_sales), 0)::DOUBLE AS growth
FROM months this
LEFT JOIN months earlier
    ON earlier.region IS NOT DISTINCT FROM this.region
    AND earlier.sale_month = this.sale_month - INTERVAL 1 MONTH
