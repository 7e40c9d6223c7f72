-- Each feature's statistics on both sides, and the scoring values outside the training range.
-- uses: feature_values, training_ranges
SELECT
    feature_index, training_min, training_max, training_mean, training_stddev,
    min(value) AS scoring_min, max(value) AS scoring_max,
    favg(value) AS scoring_mean, stddev_pop(value) AS scoring_stddev,
    count(*) FILTER (value < training_min) AS below_range,
    count(*) FILTER (value > training_max) AS above_range
FROM (SELECT unnest(range(196))::INT AS feature_index)
LEFT JOIN training_ranges USING (feature_index)
LEFT JOIN (FROM feature_values WHERE source = 'scoring') USING (feature_index)
GROUP BY ALL
