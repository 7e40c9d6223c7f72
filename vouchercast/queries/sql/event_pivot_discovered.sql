-- The sums of every event name that occurs, per anchor and lag.
-- uses: anchored_logs
SELECT userid, anchor_date, lag_days, list(coalesce(events, 0) ORDER BY event_name) AS counts
FROM (
    SELECT *, unnest((
        SELECT list(DISTINCT event_name) FROM view_logs WHERE event_name IS NOT NULL
    )) AS event_name
    FROM (SELECT DISTINCT userid, anchor_date, lag_days FROM anchored_logs)
)
LEFT JOIN (
    SELECT userid, anchor_date, lag_days, event_name, sum(event_count)::BIGINT AS events
    FROM anchored_logs
    GROUP BY ALL
) USING (userid, anchor_date, lag_days, event_name)
GROUP BY ALL
