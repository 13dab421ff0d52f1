WITH customers AS (
    SELECT customer_id, sum(sales)::DECIMAL(22, 2) AS total_sales
    FROM curated_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(sales) > 0
)
SELECT *,
       row_number() OVER largest_first AS place,
       sum(total_sales) OVER largest_first::DECIMAL(22, 2) AS running_sales,
       sum(total_sales) OVER largest_first::DOUBLE
           / sum(total_sales) OVER ()::DOUBLE AS running_share
FROM customers
WINDOW largest_first AS (ORDER BY total_sales DESC, customer_id)
