-- The training rows, and the scoring receipts whose 90 days had passed on one of two dates.
-- uses: training_features, scoring_features, outcome_labels
SELECT *, NULL::DATE AS added_on FROM training_features
UNION ALL BY NAME
SELECT DISTINCT *,
    CASE WHEN voucher_received_time + 90 * 86400 < epoch(DATE '2024-05-20')
        THEN DATE '2024-05-20' ELSE DATE '2024-06-01' END AS added_on
FROM scoring_features
JOIN outcome_labels
    USING (userid, promotionid_received, voucher_code_received, voucher_received_time)
WHERE voucher_received_time + 90 * 86400 < epoch(DATE '2024-06-01')
