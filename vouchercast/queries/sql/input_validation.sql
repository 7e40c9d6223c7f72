-- The rows that break each rule, per table.
-- uses: profile_epochs
SELECT table_name, unnest(map_keys(bad)) AS rule, row_count, unnest(map_values(bad)) AS bad_rows
FROM (
    SELECT 'training_receipts' AS table_name, count(*) AS row_count, MAP {
        'null_key': count(*) FILTER (promotionid_received IS NULL OR voucher_code_received IS NULL),
        'repeated': count(*) - count(DISTINCT r),
        'bad_date': count(*) - count(readable_date(voucher_received_date)),
        'bad_label': count(*) FILTER (5 > len(list_filter(
            [used, repurchase_15, repurchase_30, repurchase_60, repurchase_90],
            lambda label: label IN (0, 1)
        )))
    } AS bad
    FROM training_receipts r
    UNION ALL
    SELECT 'scoring_receipts', count(*), MAP {
        'null_key': count(*) FILTER (promotionid_received IS NULL OR voucher_code_received IS NULL),
        'repeated': count(*) - count(DISTINCT r),
        'bad_date': count(*) - count(readable_date(voucher_received_date))
    }
    FROM scoring_receipts r
    UNION ALL
    SELECT 'receipt_activity', count(*), MAP {
        'null_key': count(*) FILTER (promotionid_received IS NULL OR voucher_code_received IS NULL),
        'repeated': count(*) - count(DISTINCT r)
    }
    FROM receipt_activity r
    UNION ALL
    SELECT 'user_profiles', count(*), MAP {
        'bad_registration': count(*) - count(registration_epoch),
        'bad_birthday': count(birthday) - count(readable_date(birthday))
    }
    FROM user_profiles JOIN profile_epochs USING (userid)
    UNION ALL
    SELECT 'view_logs', count(*), MAP {
        'bad_date': count(*) - count(readable_date(activity_date)),
        'null_user': count(*) - count(userid),
        'bad_lag': count(*) FILTER (lag_days NOT BETWEEN 0 AND 30),
        'unknown_event': count(*) FILTER (
            event_name NOT IN ('add_to_cart', 'like_item', 'search', 'view_item', 'view_shop')
        ),
        'missing_count': count(event_name) FILTER (event_count IS NULL)
    }
    FROM view_logs
    UNION ALL
    SELECT 'order_history', count(*), MAP {
        'repeated': count(*) - count(DISTINCT r),
        'null_user': count(*) - count(userid),
        'null_price': count(*) - count(total_price)
    }
    FROM order_history r
)
