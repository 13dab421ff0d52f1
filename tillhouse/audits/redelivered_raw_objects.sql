WITH objects AS (
    SELECT object_key,
           list(body ORDER BY line_no) AS content,
           count(*) AS line_count,
           min(landed_ts) AS landed_ts
    FROM raw_lines
    GROUP BY object_key
)
SELECT object_key,
       first(object_key) OVER (PARTITION BY content ORDER BY landed_ts, object_key) AS original_key,
       line_count,
       landed_ts
FROM objects
QUALIFY original_key <> object_key
