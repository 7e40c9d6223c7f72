-- The labelled feature rows.
-- uses: receipt_features
SELECT
    userid, promotionid_received, voucher_code_received, voucher_received_time,
    coalesce(COLUMNS('^(used|repurchase_.*)$'), 0) AS "\1",
    registration_epoch, features
FROM receipt_features
WHERE source = 'training' AND missing_lags = 0
