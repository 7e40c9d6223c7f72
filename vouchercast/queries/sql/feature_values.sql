-- One row per feature of every feature row.
-- uses: receipt_features
SELECT
    source, userid, promotionid_received, voucher_code_received, voucher_received_time,
    unnest(range(196))::INT AS feature_index,
    unnest(features) AS value
FROM receipt_features
WHERE missing_lags = 0
