WITH objects AS (
    SELECT strftime(arrival_ts, '%Y/%m/%d/%H') AS hour_folder,
           object_key,
           count(*) AS lines,
           sum(strlen(body) + 1) AS bytes,
           bool_or(landed_ts > arrival_ts + INTERVAL 1 HOUR) AS late
    FROM raw_lines
    GROUP BY ALL
)
SELECT hour_folder,
       count(*) AS object_count,
       sum(lines)::BIGINT AS line_count,
       sum(bytes)::BIGINT AS total_bytes,
       max(bytes)::BIGINT AS largest_object_bytes,
       count(*) FILTER (late) AS late_objects
FROM objects
GROUP BY hour_folder
