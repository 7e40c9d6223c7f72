-- Each anchor's 155 event counts, lag by lag.
-- uses: lag_feature_store
SELECT
    userid, anchor_date,
    count(search)::INT AS lags_present,
    count(search) = 31 AS complete,
    list_transform(
        flatten(list([add_to_cart, like_item, search, view_item, view_shop] ORDER BY lag_days)),
        lambda n: coalesce(n, 0)
    ) AS counts
FROM (
    SELECT *, unnest(range(31)) AS lag_days
    FROM (SELECT DISTINCT userid, anchor_date FROM lag_feature_store)
)
LEFT JOIN lag_feature_store USING (userid, anchor_date, lag_days)
GROUP BY userid, anchor_date
