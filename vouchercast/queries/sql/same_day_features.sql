-- Each training receipt's events of that day and its user's total spend.
-- uses: all_receipts, lag_feature_store, order_totals
SELECT
    userid, promotionid_received, voucher_code_received, voucher_received_time,
    add_to_cart, like_item, search, view_item, view_shop,
    coalesce(total_price, 0)::DECIMAL(28, 2) AS total_price,
    coalesce(promotion_orders, 0) AS promotion_orders
FROM all_receipts
JOIN user_profiles USING (userid)
JOIN lag_feature_store USING (userid, anchor_date)
LEFT JOIN order_totals USING (userid)
WHERE source = 'training' AND lag_days = 0
