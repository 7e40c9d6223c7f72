-- For every receipt, whether a later order used its code and how many days the next order took.
-- uses: all_receipts
SELECT
    r.*,
    EXISTS (
        FROM order_history o
        WHERE o.userid = r.userid AND epoch_us(order_time) > voucher_received_time * 1000000
            AND voucher_code_used = voucher_code_received
    ) AS code_used,
    coalesce((
        SELECT (min(epoch_us(order_time)) - voucher_received_time * 1000000) / 86400e6
        FROM order_history o
        WHERE o.userid = r.userid AND epoch_us(order_time) > voucher_received_time * 1000000
    ), 'infinity') AS days_to_order
FROM all_receipts r
