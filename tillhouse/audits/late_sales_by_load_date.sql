SELECT load_date,
       count(*) AS row_count,
       count(*) FILTER (days_behind IN (0, 1)) AS on_time_count,
       count(*) FILTER (days_behind > 1) AS late_count,
       count(*) FILTER (days_behind < 0) AS future_count,
       count(*) FILTER (event_time IS NULL) AS untimed_count,
       coalesce(sum(sales) FILTER (days_behind > 1), 0)::DECIMAL(22, 2) AS late_sales,
       count(DISTINCT event_time::DATE) FILTER (days_behind > 1) AS reopened_days,
       max(days_behind)::INT AS max_lag_days
FROM (SELECT *, load_date - event_time::DATE AS days_behind FROM curated_sales)
GROUP BY load_date
