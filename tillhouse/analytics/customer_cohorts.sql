WITH purchases AS (
    SELECT customer_id,
           sales,
           date_trunc('month', event_time)::DATE AS sale_month,
           date_trunc('month', min(event_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM curated_sales
    WHERE sales > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, sale_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       sum(sales)::DECIMAL(22, 2) AS total_sales
FROM purchases
JOIN sizes USING (cohort_month)
GROUP BY ALL
