-- The 196 features of every receipt with a profile, terms and activity, whatever its logs.
-- uses: all_receipts, profile_epochs, anchor_event_history, order_totals
SELECT
    r.*,
    coalesce(registration_epoch, 0) AS registration_epoch,
    31 - coalesce(lags_present, 0) AS missing_lags,
    list_transform(
        [is_seller, gender, birthday_epoch, phone_verified, email_verified, discount, max_value]
            || sessions::DOUBLE[]
            || coalesce(counts, repeat([0], 155))::DOUBLE[]
            || [total_price::VARCHAR::DOUBLE, promotion_orders, voucher_received_time],
        lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE x END
    ) AS features
FROM all_receipts r
JOIN user_profiles USING (userid)
JOIN profile_epochs USING (userid)
JOIN voucher_mechanics USING (promotionid_received)
JOIN (SELECT *, list_value(*COLUMNS('^active_')) AS sessions FROM receipt_activity)
    USING (userid, promotionid_received, voucher_code_received, voucher_received_time)
LEFT JOIN anchor_event_history USING (userid, anchor_date)
LEFT JOIN order_totals USING (userid)
