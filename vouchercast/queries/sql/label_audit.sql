-- Supplied labels against derived outcomes, per target.
-- uses: receipt_outcomes
SELECT
    target,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    count(*) FILTER (label IS NULL) AS unlabelled,
    count(*) FILTER (label = 1 AND NOT happened) AS unsupported,
    count(*) FILTER (label = 0 AND happened) AS overlooked
FROM (
    SELECT
        unnest(['voucher', 'repur15', 'repur30', 'repur60', 'repur90']) AS target,
        unnest([used, repurchase_15, repurchase_30, repurchase_60, repurchase_90]) AS label,
        unnest([code_used] || [days_to_order <= days FOR days IN [15, 30, 60, 90]]) AS happened
    FROM receipt_outcomes
    WHERE source = 'training'
)
GROUP BY target
