-- The final event sums, and how they differ from those of the rows loaded before March 2024.
-- uses: anchored_logs, lag_feature_store
SELECT
    s.*,
    CASE WHEN NOT early THEN 'inserted' WHEN moved THEN 'updated' ELSE 'unchanged' END AS change
FROM lag_feature_store s
JOIN (
    SELECT userid, anchor_date, lag_days, bool_or(early) AS early, bool_or(late <> 0) AS moved
    FROM (
        SELECT
            userid, anchor_date, lag_days, event_name,
            bool_or(loaded_at < '2024-03-01') AS early,
            sum(event_count) FILTER (
                loaded_at >= '2024-03-01'
                AND event_name IN ('add_to_cart', 'like_item', 'search', 'view_item', 'view_shop')
            ) AS late
        FROM anchored_logs
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (userid, anchor_date, lag_days)
