-- Receipts by the first join that loses them.
-- uses: all_receipts, anchor_event_history
SELECT
    source, promotionid_received,
    CASE
        WHEN p.userid IS NULL THEN 'no_profile'
        WHEN m.promotionid_received IS NULL THEN 'no_terms'
        WHEN a.userid IS NULL THEN 'no_activity'
        WHEN anchor_date IS NULL THEN 'bad_date'
        WHEN complete IS NOT TRUE THEN 'missing_lags'
        ELSE 'kept'
    END AS outcome,
    count(*) AS receipts
FROM all_receipts
LEFT JOIN user_profiles p USING (userid)
LEFT JOIN voucher_mechanics m USING (promotionid_received)
LEFT JOIN (SELECT DISTINCT * FROM receipt_activity) a
    USING (userid, promotionid_received, voucher_code_received, voucher_received_time)
LEFT JOIN anchor_event_history USING (userid, anchor_date)
GROUP BY ALL
