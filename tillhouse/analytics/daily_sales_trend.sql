WITH days AS (
    SELECT region, event_time::DATE AS sale_date, sum(sales)::DECIMAL(22, 2) AS total_sales
    FROM curated_sales
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(total_sales) OVER (
           PARTITION BY region ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING
       )::DECIMAL(22, 2) AS week_sales,
       sum(total_sales) OVER (
           PARTITION BY region, date_trunc('month', sale_date) ORDER BY sale_date
       )::DECIMAL(22, 2) AS month_to_date_sales
FROM days
