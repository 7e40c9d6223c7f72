-- Both receipt tables, with their anchor dates.
SELECT *, readable_date(voucher_received_date) AS anchor_date
FROM (
    SELECT 'training' AS source, * FROM training_receipts
    UNION ALL BY NAME
    SELECT 'scoring' AS source, * FROM scoring_receipts
)
