-- The receipts' anchors that lack some lags.
-- uses: all_receipts, anchored_logs
SELECT
    userid, anchor_date,
    [n::INT FOR n IN range(31) IF NOT list_contains(coalesce(lags, []), n)] AS missing_lags,
    receipts
FROM (SELECT userid, anchor_date, count(*) AS receipts FROM all_receipts GROUP BY ALL)
LEFT JOIN (
    SELECT userid, anchor_date, list(DISTINCT lag_days) AS lags FROM anchored_logs GROUP BY ALL
) USING (userid, anchor_date)
WHERE anchor_date IS NOT NULL AND coalesce(len(lags), 0) < 31
