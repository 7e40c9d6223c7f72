"""Tests for feature scaling, PCA and audit metrics on small, easily verified inputs."""

import numpy as np
import pytest

from tests.support.brute_force import ReferencePreprocessor
from tests.support.compare import to_pandas, to_matrix
from tests.support.memory import measure_peak_memory
from tests.support.samples import make_counted_df, random_features
from vouchercast.operators import audits
from vouchercast.operators.preparation import FeatureMoments, fit_preprocessor


def test_scaling_neither_clips_nor_divides_by_zero():
    train_features = np.zeros((2, 196))
    train_features[:, :2] = [[0, 7], [10, 7]]
    test_features = np.zeros((2, 196))
    test_features[:, :2] = [[5, 7], [20, 9]]
    scaled = (
        FeatureMoments.of(train_features, np.ones(2)).preparation().scale(test_features)
    )
    assert scaled[:, :2].tolist() == [[0.5, 0], [2, 2]]


def test_weighted_fit_matches_fit_on_duplicated_rows(spark):
    features = random_features(50) + 1e6
    copies = np.arange(50) % 4 + 1
    df = make_counted_df(spark, features, [0] * 50, copies)
    fitted = fit_preprocessor(df)
    reference = ReferencePreprocessor(np.repeat(features, copies, axis=0))
    np.testing.assert_allclose(
        fitted.compact(features), reference.compact(features), atol=1e-7
    )
    np.testing.assert_allclose(
        fitted.sequences(features), np.stack(reference.days(features), axis=1)
    )
    spark_result = to_pandas(
        df.orderBy("userid").select(fitted.scaled_column().alias("scaled"))
    )
    np.testing.assert_array_equal(
        to_matrix(spark_result.scaled), fitted.scale(features)
    )


def test_empty_input_fails_fit_and_yields_empty_statistics(spark):
    empty_df = make_counted_df(spark, random_features(0), [])
    with pytest.raises(ValueError, match="no feature rows"):
        fit_preprocessor(empty_df)
    assert audits.compute_feature_quantiles(empty_df, [50]).count() == 0
    drift = to_pandas(
        audits.compute_feature_drift(empty_df.selectExpr("*", "'training' AS source"))
    )
    assert len(drift) == 196
    assert drift.training_mean.isna().all()
    assert set(drift.below_range) == {0}


def test_compact_does_not_copy_input_batch():
    features = random_features(5_000)
    fitted = FeatureMoments.of(features, np.ones(len(features))).preparation()
    inputs, peak_bytes = measure_peak_memory(fitted.compact, features)
    assert peak_bytes < features.nbytes / 4
    np.testing.assert_array_equal(inputs[::-97], fitted.compact(features[::-97]))
