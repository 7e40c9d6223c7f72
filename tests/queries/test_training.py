"""Check trained models against exact solutions where available, otherwise on held-out rows."""

import os

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import fit_ridge_logistic, roc_auc
from tests.support.compare import assert_same_rows, to_pandas, to_matrix
from vouchercast.layout import RARE_TARGETS, RECEIPT_KEY, TARGETS
from vouchercast.queries import training

MIN_ACCURACY = {target: 0.6 if target in RARE_TARGETS else 0.7 for target in TARGETS}


@pytest.fixture(scope="module")
def data_dir() -> str:
    """Default to sf0.01: meaningful held-out accuracy needs at least 1,000 rows with real labels."""
    dataset = os.environ.get("TEST_TABLES") or "sf0.01"
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def assert_scored_splits(
    scored: pd.DataFrame, expected_splits: pd.DataFrame, least_roc_area: float
) -> None:
    assert scored.probability.between(0, 1).all()
    assert (scored.predicted == (scored.probability > 0.5)).all()
    for target, rows in scored.groupby("target"):
        assert_same_rows(rows[expected_splits.columns], expected_splits)
        test = rows[rows.split == "test"]
        assert roc_auc(test.label, test.probability) >= least_roc_area, target


@pytest.mark.parametrize(
    "query, targets, least_roc_area",
    [
        (training.random_forest, TARGETS, 0.75),
        (training.feedforward_network, TARGETS, 0.75),
        (training.sequence_classifier, ["repur30"], 0.7),
    ],
    ids=["forest", "feedforward", "sequence"],
)
def test_models_meet_minimum_held_out_auc(
    spark, data_dir, halves, query, targets, least_roc_area
):
    scored = to_pandas(query(spark, data_dir))
    assert set(scored.target) == set(targets)
    assert_scored_splits(scored, halves, least_roc_area)


def test_decision_tree_predicts_leaf_positive_rate(spark, data_dir, halves):
    scored = to_pandas(training.decision_tree(spark, data_dir))
    assert scored.groupby("target").probability.nunique().max() <= 8
    train = scored.query("target == 'repur60' and split == 'train'")
    positive_rates = train.groupby("probability").label.mean()
    np.testing.assert_allclose(positive_rates, positive_rates.index)
    assert_scored_splits(scored, halves, least_roc_area=0.7)


def test_logistic_regression_converges_to_exact_solution(spark, data_dir, prepared):
    scored = to_pandas(training.logistic_regression(spark, data_dir)).query(
        "split == 'test'"
    )
    for target, rows in prepared.groupby("target"):
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        expected = fit_ridge_logistic(to_matrix(train.inputs), train.label)(
            to_matrix(test.inputs)
        )
        actual = scored[scored.target == target][[*RECEIPT_KEY, "probability"]]
        assert_same_rows(
            actual, test[RECEIPT_KEY].assign(probability=expected), tolerance=1e-3
        )


@pytest.mark.parametrize(
    "query, order, size",
    [
        (training.forest_grid_search, ["max_depth", "max_features"], 72),
        (training.tree_grid_search, ["criterion", "max_depth"], 22),
        (training.logistic_grid_search, ["penalty", "c"], 18),
    ],
    ids=["forest", "tree", "logistic"],
)
def test_grid_search_selects_first_best_candidate(spark, data_dir, query, order, size):
    trials = to_pandas(query(spark, data_dir)).sort_values(order, ignore_index=True)
    assert list(trials.candidate_no) == list(range(size))
    assert to_matrix(trials.fold_accuracies).shape == (size, 5)
    np.testing.assert_allclose(
        trials.mean_accuracy, to_matrix(trials.fold_accuracies).mean(axis=1)
    )
    assert list(trials.index[trials.is_best]) == [trials.mean_accuracy.idxmax()]
    assert trials.mean_accuracy.max() >= 0.7


def test_resumed_training_reports_both_attempts(spark, data_dir, halves):
    history = to_pandas(training.network_training_resume(spark, data_dir)).sort_values(
        "epoch"
    )
    assert list(history.epoch) == list(range(1, 101))
    assert list(history.attempt) == [1] * 50 + [2] * 50
    assert set(history.fit_rows) == {len(halves) // 2 * 95 // 100}
    assert set(history.fit_rows + history.validation_rows) == {len(halves) // 2}
    assert history.fit_loss.iloc[-1] < history.fit_loss.iloc[0]
    assert history.validation_loss.iloc[-1] < history.validation_loss.iloc[0]


def test_trained_ensemble_averages_member_probabilities(spark, data_dir, halves):
    scored = to_pandas(training.trained_ensemble_holdout(spark, data_dir))
    np.testing.assert_allclose(
        scored.probability, scored[["p_rf", "p_nn", "p_lstm"]].mean(axis=1)
    )
    assert_scored_splits(scored.assign(target="repur30"), halves, least_roc_area=0.78)
    test = scored[scored.split == "test"]
    assert (
        min(roc_auc(test.label, test[member]) for member in ("p_rf", "p_nn", "p_lstm"))
        >= 0.7
    )


def test_rebalancing_improves_minority_class_recall(spark, data_dir, prepared):
    effects = to_pandas(training.rebalancing_effect(spark, data_dir))
    assert len(effects) == 6
    assert (
        effects.true_positives + effects.true_negatives >= 0.65 * effects.test_rows
    ).all()
    for target, rows in effects.groupby("target"):
        by_treatment = rows.set_index("treatment")
        treatments = ["none", "oversampled", "cleaned"]
        baseline, oversampled, cleaned = (by_treatment.loc[name] for name in treatments)
        split_sizes = prepared[prepared.target == target].split.value_counts()
        assert set(rows.test_rows) == {split_sizes["test"]}
        assert (
            cleaned.train_positives
            == cleaned.train_negatives
            == split_sizes["train"] / 2
        )
        assert (
            oversampled.train_positives
            == oversampled.train_negatives
            == baseline.train_negatives
        )
        assert (
            min(oversampled.true_positives, cleaned.true_positives)
            > baseline.true_positives
        )


def test_training_curves_cover_all_epochs_and_networks(spark, data_dir, prepared):
    train_sizes = prepared[prepared.split == "train"].groupby("target").size()
    curves = to_pandas(training.training_curves(spark, data_dir)).sort_values("epoch")
    assert len(curves) == 550 and curves.notna().all(axis=None)
    for (target, family), curve in curves.groupby(["target", "family"]):
        assert list(curve.epoch) == list(range(1, {"nn": 101, "lstm": 11}[family]))
        assert set(curve.fit_rows) == {train_sizes[target] * 95 // 100}
        assert set(curve.fit_rows + curve.validation_rows) == {train_sizes[target]}
        assert curve.fit_loss.iloc[-1] < curve.fit_loss.iloc[0]
        assert curve.fit_accuracy.iloc[-1] >= 0.65
