-- The final order totals, and whether each user had orders loaded before and after March 2024.
-- uses: order_totals
SELECT *
FROM order_totals
JOIN (
    SELECT
        userid,
        CASE
            WHEN min(loaded_at) >= '2024-03-01' THEN 'inserted'
            WHEN max(loaded_at) < '2024-03-01' THEN 'unchanged'
            ELSE 'updated'
        END AS change
    FROM order_history
    GROUP BY userid
) USING (userid)
