-- The five outcomes of each scoring receipt.
-- uses: receipt_outcomes
SELECT
    userid, promotionid_received, voucher_code_received, voucher_received_time,
    code_used::INT AS used,
    (days_to_order <= 15)::INT AS repurchase_15,
    (days_to_order <= 30)::INT AS repurchase_30,
    (days_to_order <= 60)::INT AS repurchase_60,
    (days_to_order <= 90)::INT AS repurchase_90
FROM receipt_outcomes
WHERE source = 'scoring'
