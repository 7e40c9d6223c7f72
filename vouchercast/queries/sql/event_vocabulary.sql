-- Each lag's event names, ranked within the lag and among all lags.
SELECT
    lag_days, event_name,
    (rank() OVER (PARTITION BY lag_days ORDER BY event_name) - 1)::INT AS log_position,
    (dense_rank() OVER (ORDER BY event_name) - 1)::INT AS shared_position,
    count(*) AS log_rows,
    coalesce(sum(event_count), 0)::BIGINT AS total_count
FROM view_logs
WHERE event_name IS NOT NULL
GROUP BY lag_days, event_name
