-- Each distinct receipt's features, scaled to the training range.
-- uses: feature_values, training_ranges
SELECT
    source, userid, promotionid_received, voucher_code_received, voucher_received_time,
    list(
        (value - training_min) / coalesce(nullif(training_max - training_min, 0), 1)
        ORDER BY feature_index
    ) AS scaled
FROM (SELECT DISTINCT * FROM feature_values)
JOIN training_ranges USING (feature_index)
GROUP BY ALL
