-- 31 days of event counts before each day on which a user signed up.
WITH daily AS (
    SELECT user_id AS userid, ts::DATE AS activity_date, event_type, count(*) AS event_count
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL
),
look_back AS (
    SELECT userid, activity_date AS anchor_date, unnest(range(31))::INT AS lag_days
    FROM daily
    WHERE event_type = 'signup'
)
SELECT userid, lag_days, activity_date, event_type AS event_name, event_count
FROM (SELECT *, anchor_date - lag_days AS activity_date FROM look_back)
LEFT JOIN daily USING (userid, activity_date)
