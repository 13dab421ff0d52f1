WITH cataloged AS (
    SELECT DISTINCT lower(db_name) AS db, lower(table_name) AS tbl, lower(column_name) AS col
    FROM catalog_columns
),
requests AS (
    SELECT DISTINCT request_id, principal, permission, column_names,
                    lower(db_name) AS db, lower(table_name) AS tbl
    FROM access_requests
),
listed AS (
    SELECT request_id, lower(unnest(column_names)) AS col FROM requests
),
needed AS (
    FROM listed WHERE col IS NOT NULL
    UNION
    SELECT request_id, col
    FROM requests
    JOIN cataloged USING (db, tbl)
    WHERE request_id NOT IN (SELECT request_id FROM listed WHERE col IS NOT NULL)
),
checked AS (
    SELECT r.request_id,
           r.principal,
           n.col,
           EXISTS (FROM cataloged c WHERE c.db = r.db AND c.tbl = r.tbl) AS table_known,
           EXISTS (FROM cataloged c WHERE c.db = r.db AND c.tbl = r.tbl AND c.col = n.col) AS known,
           EXISTS (
               FROM lake_grants g
               WHERE g.principal = r.principal
                 AND g.permission = r.permission
                 AND lower(g.db_name) = r.db
                 AND coalesce(lower(g.table_name), r.tbl) = r.tbl
                 AND coalesce(lower(g.column_name), n.col) = n.col
           ) AS covered
    FROM requests r
    LEFT JOIN needed n USING (request_id)
)
SELECT request_id,
       principal,
       CASE
           WHEN NOT table_known THEN 'unknown_table'
           WHEN NOT bool_and(known) THEN 'unknown_column'
           WHEN NOT bool_and(covered) THEN 'denied'
           ELSE 'allowed'
       END AS decision,
       CASE WHEN table_known THEN coalesce(
           string_agg(col, ',' ORDER BY col) FILTER (NOT known),
           string_agg(col, ',' ORDER BY col) FILTER (NOT covered)
       ) END AS blocked_columns
FROM checked
GROUP BY request_id, principal, table_known
