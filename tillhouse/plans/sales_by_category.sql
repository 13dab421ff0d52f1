SELECT category, sum(sales)::DECIMAL(22, 2) AS total_sales
FROM curated_sales
GROUP BY category
