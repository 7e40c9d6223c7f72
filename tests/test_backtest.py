"""Tests that the backtest weights rows by duplicate count and does not clip per-row log loss."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import ReferencePreprocessor, fit_ridge_logits
from tests.support.samples import make_counted_df, random_features
from vouchercast.layout import feature_indices
from vouchercast.plans.backtest import run_monthly_backtest


def test_log_loss_is_not_clipped_for_spend_outlier_in_test_month(spark):
    features, (spend_index,) = random_features(300), feature_indices(["total_price"])
    labels = features[:, spend_index] > 0.5
    copies = 1 + np.arange(300) % 3
    features[-1, spend_index], labels[-1] = 1e12, False
    # The first 200 rows are from January 1970 and the others from February.
    received_time = F.expr("if(userid < 200, 0L, 40L * 86400)")
    counted_df = make_counted_df(spark, features, labels, copies)
    counted_df = counted_df.withColumn("voucher_received_time", received_time)
    (result,) = run_monthly_backtest(counted_df, "repur30").collect()

    train_idx, test_idx = (
        np.repeat(idx, copies[idx]) for idx in np.split(np.arange(300), [200])
    )
    inputs = ReferencePreprocessor(features[train_idx]).compact(features)
    logits = fit_ridge_logits(inputs[train_idx], labels[train_idx])(inputs[test_idx])
    expected_loss = np.mean(
        np.logaddexp(0, np.where(labels[test_idx], -logits, logits))
    )
    assert (result.train_rows, result.test_rows) == (len(train_idx), len(test_idx))
    assert expected_loss > 1e9 and result.log_loss == pytest.approx(
        expected_loss, rel=0.005
    )


def test_backtest_is_empty_for_single_month(spark):
    counted_df = make_counted_df(spark, random_features(4), [0, 1] * 2)
    assert run_monthly_backtest(counted_df, "repur30").isEmpty()
