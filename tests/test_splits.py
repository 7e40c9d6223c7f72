"""Tests that ranks, running aggregates and dataset splits are exact and independent of partitioning."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.samples import make_counted_df, random_features
from vouchercast.operators import ordering
from vouchercast.operators.ordering import (
    aggregate_preceding,
    assign_range_slices,
    assign_shuffled_positions,
)
from vouchercast.operators.preparation import fit_preprocessor
from vouchercast.operators.splits import assign_holdout_split, assign_stratified_folds
from vouchercast.plans.model_inputs import ModelInputs


def test_positions_are_contiguous_within_each_class(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS kind")
    numbered_df, group_sizes = assign_shuffled_positions(df, ["id"], "test", ["kind"])
    assert group_sizes == {(0,): 167, (1,): 167, (2,): 166}
    for kind, group in numbered_df.toPandas().groupby("kind"):
        assert sorted(group.position) == list(range(group_sizes[kind,]))
    reordered_df = df.orderBy(F.desc("id")).coalesce(1)
    assert_same_rows(
        assign_shuffled_positions(reordered_df, ["id"], "test", ["kind"])[0],
        numbered_df,
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min], ids=["sum", "min"])
def test_sliced_running_aggregates_match_single_window(spark, aggregate):
    df = spark.range(400).selectExpr(
        "id % 3 AS kind", "id", "nullif(hash(id) % 9, 0) AS value"
    )
    window = (
        Window.partitionBy("kind")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("value_before", aggregate("value").over(window))
    for sliced_df in (
        assign_range_slices(df, ["kind"], "id"),
        df.selectExpr("*", "id DIV 7 AS slice"),
    ):
        actual_df = aggregate_preceding(sliced_df, ["kind"], "id", ["value"], aggregate)
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("rows, train, test", [(0, 0, 0), (1, 0, 1), (7, 3, 4)])
def test_holdout_split_assigns_remainder_to_test_set(spark, rows, train, test):
    splits = [row.split for row in assign_holdout_split(spark.range(rows)).collect()]
    assert (splits.count("train"), splits.count("test")) == (train, test)


def test_training_set_is_independent_of_test_rows_and_partitioning(spark):
    features = random_features(120)
    labels = np.arange(120) % 4 == 0
    baseline = ModelInputs.prepare(
        make_counted_df(spark, features, labels), ["voucher"]
    )
    test_ids = [row.userid for row in baseline.test.select("id.userid").collect()]
    features[test_ids], labels[test_ids] = 1e6, True
    perturbed_df = make_counted_df(spark, features, labels).repartition(3)
    perturbed = ModelInputs.prepare(perturbed_df, ["voucher"])
    columns = ["id.*", "label", "features"]
    assert_same_rows(
        perturbed.training.select(columns), baseline.training.select(columns)
    )
    for name, values in vars(baseline.preparations["voucher"]).items():
        np.testing.assert_allclose(
            getattr(perturbed.preparations["voucher"], name), values, atol=1e-9
        )


def test_fold_assignment_is_unchanged_by_higher_parallelism(spark, monkeypatch):
    df = spark.range(30_000).selectExpr(
        "'voucher' AS target", "id", "int(id % 50 = 0) AS label"
    )
    expected = sorted(assign_stratified_folds(df).collect())
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 200)
    actual = (
        assign_stratified_folds(df).withColumn("task", F.spark_partition_id()).collect()
    )
    assert np.bincount([row.task for row in actual]).max() < 3 * 200
    assert sorted(row[:-1] for row in actual) == expected


def test_targets_without_rebalancing_share_one_preprocessor(spark):
    counted_df = make_counted_df(spark, random_features(40), np.arange(40) % 2)
    inputs = ModelInputs.prepare(counted_df, ["repur30", "repur90"])
    assert inputs.preparations["repur90"] is inputs.preparations["repur30"]
    for name, values in vars(
        fit_preprocessor(inputs.training.where("target = 'repur90'"))
    ).items():
        np.testing.assert_allclose(
            getattr(inputs.preparations["repur90"], name), values, atol=1e-9
        )
