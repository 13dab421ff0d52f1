SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY sum(sales) DESC, product)::INT AS place,
       product,
       sum(sales)::DECIMAL(22, 2) AS total_sales,
       count(*) AS sale_count
FROM curated_sales
WHERE product IS NOT NULL
GROUP BY region, product
QUALIFY place <= 10
