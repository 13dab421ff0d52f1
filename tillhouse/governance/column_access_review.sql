WITH requests AS (
    SELECT DISTINCT * FROM access_requests WHERE permission = 'SELECT'
),
uses AS (
    SELECT r.principal, c.*, FALSE AS granted, r.request_id, r.requested_ts
    FROM requests r
    JOIN catalog_columns c
        ON lower(c.db_name) = lower(r.db_name) AND lower(c.table_name) = lower(r.table_name)
    WHERE coalesce(list_count(r.column_names), 0) = 0
       OR list_contains([lower(name) FOR name IN r.column_names], lower(c.column_name))
    UNION ALL
    SELECT g.principal, c.*, TRUE, NULL, NULL
    FROM lake_grants g
    JOIN catalog_columns c ON lower(c.db_name) = lower(g.db_name)
    WHERE g.permission = 'SELECT'
      AND (g.table_name IS NULL OR lower(g.table_name) = lower(c.table_name))
      AND (g.column_name IS NULL OR lower(g.column_name) = lower(c.column_name))
)
SELECT principal, db_name, table_name, column_name, is_sensitive,
       bool_or(granted) AS granted,
       count(request_id) AS request_count,
       max(requested_ts) AS last_requested
FROM uses
GROUP BY ALL
