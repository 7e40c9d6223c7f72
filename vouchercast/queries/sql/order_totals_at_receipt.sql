-- Each training receipt's totals over the orders strictly before it.
SELECT
    r.userid, promotionid_received, voucher_code_received, voucher_received_time,
    count(o.orderid) AS orders,
    coalesce(sum(o.total_price), 0)::DECIMAL(28, 2) AS total_price,
    count(voucher_code_used) AS voucher_orders,
    CASE WHEN sum(o.total_price) <> 0 THEN count(promotionid_used) ELSE 0 END AS promotion_orders
FROM (SELECT *, row_number() OVER () AS row_no FROM training_receipts) r
LEFT JOIN order_history o
    ON o.userid = r.userid AND epoch_us(order_time) < voucher_received_time * 1000000
GROUP BY row_no, r.userid, promotionid_received, voucher_code_received, voucher_received_time
