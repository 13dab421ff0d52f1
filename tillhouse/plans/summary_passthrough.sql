SELECT id, region, amount, category, product
FROM till_exports
