-- The unlabelled feature rows, including those whose logs lack some lags.
-- uses: receipt_features
SELECT
    userid, promotionid_received, voucher_code_received, voucher_received_time,
    missing_lags, features
FROM receipt_features
WHERE source = 'scoring'
