-- Each user's totals over all orders, with the zero-spend rule.
SELECT
    userid,
    count(*) AS orders,
    coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_price,
    count(voucher_code_used) AS voucher_orders,
    CASE WHEN sum(total_price) <> 0 THEN count(promotionid_used) ELSE 0 END AS promotion_orders
FROM order_history
WHERE userid IS NOT NULL
GROUP BY userid
