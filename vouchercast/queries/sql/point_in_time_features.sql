-- The labelled feature rows, with spend as of each receipt.
-- uses: training_features, order_totals_at_receipt
SELECT
    f.* EXCLUDE (registration_epoch, features),
    features[1:193] || [total_price::VARCHAR::DOUBLE, promotion_orders, features[196]] AS features
FROM training_features f
JOIN (SELECT DISTINCT * FROM order_totals_at_receipt)
    USING (userid, promotionid_received, voucher_code_received, voucher_received_time)
