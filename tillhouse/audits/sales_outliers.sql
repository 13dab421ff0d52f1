WITH priced AS (
    FROM curated_sales WHERE sales > 0 AND product IS NOT NULL
),
medians AS (
    SELECT product,
           list(sales ORDER BY sales)[(count(*) + 1) // 2] AS median_sales,
           count(*) AS product_rows
    FROM priced
    GROUP BY product
)
SELECT id, region, product, quantity, sales, median_sales, product_rows
FROM priced
JOIN medians USING (product)
WHERE product_rows >= 5 AND sales > 20 * median_sales
