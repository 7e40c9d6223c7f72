"""Tests that deep random forests are trained, saved and scored without being collected to the driver."""

import numpy as np
import pytest

from tests.support.compare import to_pandas
from tests.support.samples import make_counted_df, make_labelled_df, random_features
from vouchercast.models import stored_forest
from vouchercast.models.candidates import make_forest_candidate
from vouchercast.models.store import ModelStore
from vouchercast.operators.preparation import fit_preprocessors
from vouchercast.plans.outputs import Outputs
from vouchercast.plans.training import ClassicTrainer
from vouchercast.queries import training

FEATURES = random_features(200)
LABELS = FEATURES[:, 0] + np.random.default_rng(1).normal(0, 0.2, 200) > 0.5


@pytest.fixture(scope="module")
def rows(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


@pytest.fixture(scope="module")
def workbench(rows):
    return ClassicTrainer(rows, fit_preprocessors(rows, "target"))


@pytest.fixture
def saved(spark, folder, monkeypatch) -> ModelStore:
    """Return the model store of training queries patched to use synthetic rows and a low collect limit."""
    monkeypatch.setattr(
        training, "training_rows", lambda _: make_counted_df(spark, FEATURES, LABELS)
    )
    monkeypatch.setattr(training, "new_outputs", lambda _: Outputs(folder))
    monkeypatch.setattr("vouchercast.models.model.MAX_MODEL_NUMBERS", 500)
    return Outputs(folder).models()


def test_exact_forest_too_large_to_collect_is_saved_and_scored(spark, saved):
    scored = to_pandas(training.exact_random_forest(spark, "unread")).sort_values(
        "userid"
    )
    np.testing.assert_array_equal(scored.label, LABELS)
    assert (scored.predicted == scored.label)[scored.split == "train"].all()
    assert saved.open_forest("repur30").trees.count() == 100


def test_batched_tree_scoring_matches_in_memory_forest(
    rows, workbench, folder, monkeypatch
):
    monkeypatch.setattr(stored_forest, "NODES_PER_BUNDLE", 100)
    model_store = ModelStore(folder / "set")
    model_store.add_forest(
        workbench.fit_stored("voucher", make_forest_candidate(40, trees=7), exact=True)
    )
    (in_memory_forest,) = model_store.load(["rf"], ["voucher"])
    scored = to_pandas(
        model_store.open_forest("voucher").with_probability(rows)
    ).sort_values("id")
    assert in_memory_forest.size > 200
    np.testing.assert_allclose(
        scored.probability, in_memory_forest.probability(FEATURES), rtol=1e-12
    )


def test_grid_search_saves_best_forest_too_large_to_collect(spark, saved, monkeypatch):
    monkeypatch.setattr(training, "FOREST_GRID", [make_forest_candidate(30)])
    assert training.forest_grid_search(spark, "unread").first().is_best
    best_forest = saved.open_forest("repur30")
    assert (best_forest.trees.count(), best_forest.settings) == (
        100,
        make_forest_candidate(30).settings(),
    )
