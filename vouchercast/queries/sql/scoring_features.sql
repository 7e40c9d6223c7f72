-- The unlabelled feature rows.
-- uses: receipt_features
SELECT
    userid, promotionid_received, voucher_code_received, voucher_received_time,
    registration_epoch, features
FROM receipt_features
WHERE source = 'scoring' AND missing_lags = 0
