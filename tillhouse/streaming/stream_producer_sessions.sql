WITH gaps AS (
    SELECT producer,
           arrival_ts,
           arrival_ts - lag(arrival_ts) OVER (PARTITION BY producer ORDER BY arrival_ts) AS gap
    FROM stream_records
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 15 MINUTES) OVER (
               PARTITION BY producer ORDER BY arrival_ts
           ) AS session_no
    FROM gaps
)
SELECT producer,
       min(arrival_ts) AS session_start,
       max(arrival_ts) AS session_end,
       count(*) AS record_count
FROM numbered
GROUP BY producer, session_no
