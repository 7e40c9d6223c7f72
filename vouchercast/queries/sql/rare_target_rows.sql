-- The distinct training rows, once per rare target.
-- uses: training_features
SELECT
    unnest(['voucher', 'repur15']) AS target,
    struct_pack(userid, promotionid_received, voucher_code_received, voucher_received_time) AS id,
    unnest([used, repurchase_15]) AS label,
    features
FROM (SELECT DISTINCT * FROM training_features)
