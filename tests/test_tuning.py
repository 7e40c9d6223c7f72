"""Shared-pass hyperparameter searches match MLlib and do not depend on how work is partitioned."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector

from tests.support.samples import make_labelled_df
from vouchercast.models import tree_growth
from vouchercast.models.candidates import logistic, tree
from vouchercast.operators.preparation import fit_preprocessors
from vouchercast.operators.splits import assign_stratified_folds
from vouchercast.plans.training import ClassicTrainer
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.workspace import materialise
from vouchercast.tuning import logistic_search
from vouchercast.tuning.logistic_search import (
    ConvergenceError,
    LogisticProblem,
    solve_logistic_problems,
)

NUM_ROWS = 900
COUNTS = {"voucher": NUM_ROWS}


def make_folds_df(spark, inputs: np.ndarray, labels: np.ndarray):
    rows = [
        ("voucher", row_id, int(label), row)
        for row_id, (label, row) in enumerate(zip(labels, inputs))
    ]
    schema = "target string, id bigint, label int, inputs array<double>"
    return materialise(
        assign_stratified_folds(create_small_dataframe(spark, rows, schema))
    )


@pytest.fixture(scope="module")
def folded(spark):
    """Low-cardinality inputs, so binning is lossless. A third of the rows have identical inputs."""
    rng = np.random.default_rng(5)
    inputs = rng.integers(0, 8, (NUM_ROWS, 12)) / 7
    inputs[::3] = inputs[0]
    inputs[:, 11] = 0
    logits = 6 * inputs[:, 0] - 4 * inputs[:, 1] + 3 * inputs[:, 2] * inputs[:, 3] - 2
    return make_folds_df(spark, inputs, logits + rng.logistic(size=NUM_ROWS) > 0)


def fit_with_mllib(estimator, folds_df, fold: int):
    features_df = folds_df.withColumn("features", array_to_vector("inputs"))
    model = estimator.fit(features_df.where(f"fold <> {fold}"))
    predictions_df = model.transform(features_df.where(f"fold = {fold}"))
    return model, predictions_df.selectExpr("avg(int(prediction = label))").first()[0]


def test_fitted_trees_preserve_leaf_probabilities(spark):
    features = np.zeros((120, 196))
    features[:, 0], features[:, 1] = np.arange(120) // 30, np.arange(120) % 30
    # Label 0 is the majority in all four groups, so pruning same-class leaves would leave just one.
    labels = features[:, 1] < 4 * features[:, 0]
    coarse_features = features * (np.arange(196) == 0)
    df = make_labelled_df(spark, coarse_features, labels, "flat").union(
        make_labelled_df(spark, features, labels)
    )
    trainer = ClassicTrainer(df, fit_preprocessors(df, "target"))
    coarse_model, full_model = trainer.fit(
        [("flat", tree(5)), ("voucher", tree(40, "gini"))]
    )
    np.testing.assert_allclose(
        coarse_model.probability(coarse_features), 4 * features[:, 0] / 30
    )
    np.testing.assert_array_equal(full_model.probability(features), labels)


@pytest.fixture(scope="module")
def needles(spark):
    """Imbalanced data: 5 of 200,000 rows are positive, and only they have the first two inputs both 1."""
    df = spark.range(200_000).selectExpr(
        "'voucher' AS target",
        "id",
        "int(id < 5) AS label",
        "concat(array(double(id < 5 OR id % 2 = 0), double(id < 5 OR id % 2 = 1)),"
        " array_repeat(0D, 10)) AS inputs",
    )
    return materialise(df), {"voucher": 200_000}


@pytest.mark.parametrize("criterion", ["entropy", "gini"])
def test_packed_and_per_label_histograms_give_same_splits(criterion):
    rng = np.random.default_rng(0)
    row_indices = np.arange(3_000)
    bins = rng.integers(0, 32, (3_000, 5), np.uint8)
    labels = rng.integers(0, 2, 3_000)
    node_ids = rng.geometric(0.02, 3_000)
    weights = rng.integers(1, 9, 3_000, np.uint8)
    feature_subsets = rng.integers(0, 5, (3, node_ids.max() + 2))
    spec = tree_growth.ForestSpec.of("voucher", 0, 3_000, 5, [tree(5, criterion)])
    histograms = tree_growth.iter_histograms(
        feature_subsets, node_ids, bins, row_indices, labels, weights
    )
    packed_counts = tree_growth.pack_label_counts(labels, weights)
    splits = tree_growth.find_small_node_splits(
        spec, feature_subsets, node_ids, bins, row_indices, packed_counts
    )
    np.testing.assert_equal(
        tuple(splits),
        tuple(tree_growth.find_best_splits(spec, feature_subsets, histograms)),
    )


def test_logistic_solver_raises_when_not_converged(folded, monkeypatch):
    monkeypatch.setattr(logistic_search, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        solve_logistic_problems(
            folded.selectExpr("*", "1 AS copies"),
            [LogisticProblem("voucher", logistic())],
        )


@pytest.mark.parametrize(
    "candidate", [logistic(0.1, "l1"), logistic(10.0, "l2")], ids=["l1", "l2"]
)
def test_newton_solver_matches_mllib(folded, candidate):
    (solution,) = solve_logistic_problems(
        folded.selectExpr("*", "1 AS copies"),
        [LogisticProblem("voucher", candidate, 2)],
    )
    estimator = LogisticRegression(
        regParam=1 / (candidate.c * folded.where("fold <> 2").count()),
        elasticNetParam=float(candidate.penalty == "l1"),
        standardization=False,
        tol=1e-12,
    )
    model, accuracy = fit_with_mllib(estimator, folded, 2)
    np.testing.assert_allclose(
        solution.weights, model.coefficients.toArray(), atol=2e-3
    )
    np.testing.assert_array_equal(
        np.array(solution.weights) == 0, model.coefficients.toArray() == 0
    )
    assert solution.accuracy == accuracy
