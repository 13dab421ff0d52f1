WITH readable AS (
    SELECT g.principal, list(c.column_name) AS names
    FROM lake_grants g
    JOIN (DESCRIBE curated_sales) c ON coalesce(lower(g.column_name), c.column_name) = c.column_name
    WHERE g.principal IN ('bi_reader', 'support_agent', 'admin_role', 'visitor')
      AND g.permission = 'SELECT'
      AND lower(g.db_name) = 'curated_db'
      AND coalesce(lower(g.table_name), 'sales') = 'sales'
    GROUP BY g.principal
)
SELECT principal,
       if('id' IN names, id, NULL) AS id,
       if('region' IN names, region, NULL) AS region,
       if('sales' IN names, sales, NULL) AS sales,
       if('customer_id' IN names, customer_id, NULL) AS customer_id,
       if('email' IN names, email, NULL) AS email
FROM readable, curated_sales
