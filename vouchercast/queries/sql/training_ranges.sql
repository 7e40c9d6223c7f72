-- The statistics of each feature over the training rows.
-- uses: feature_values
SELECT
    feature_index,
    min(value) AS training_min, max(value) AS training_max,
    favg(value) AS training_mean, stddev_pop(value) AS training_stddev
FROM feature_values
WHERE source = 'training'
GROUP BY ALL
