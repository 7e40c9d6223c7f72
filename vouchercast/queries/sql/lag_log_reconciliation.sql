-- What the logs report about each user's day, and whether they agree.
-- uses: lag_feature_store
SELECT
    userid, anchor_date - lag_days AS activity_date, list(lag_days ORDER BY lag_days) AS lags,
    count(DISTINCT [add_to_cart, like_item, search, view_item, view_shop])::INT AS versions,
    versions = 1 AS consistent,
    max(add_to_cart) AS add_to_cart, max(like_item) AS like_item, max(search) AS search,
    max(view_item) AS view_item, max(view_shop) AS view_shop
FROM lag_feature_store
GROUP BY 1, 2
