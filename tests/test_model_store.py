"""Tests for saving and loading model sets and rejecting incompatible or oversized models."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support.samples import random_features
from vouchercast.models import store
from vouchercast.models.model import (
    InvalidModelError,
    Model,
    sum_leaf_probabilities,
    probabilities,
)
from vouchercast.models.networks import init_layers
from vouchercast.models.scoring import by_name, with_probabilities
from vouchercast.models.store import ModelStore
from vouchercast.operators.preparation import FeatureMoments, Preprocessor
from vouchercast.plans.outputs import CHOSEN, Outputs
from vouchercast.runtime.folders import Location

FEATURES = random_features(20)
PREPROCESSOR = FeatureMoments.of(FEATURES, np.ones(20)).preparation()
STUMP = {
    "feature": np.array([0, -1, -1]),
    "threshold": np.array([PREPROCESSOR.compact(FEATURES)[0, 0], -1, -1]),
    "left_child": np.array([1, -1, -1]),
    "right_child": np.array([2, -1, -1]),
    "probability": np.array([-1, 0.25, 0.75]),
}
FOREST = Model("rf", "voucher", [STUMP], PREPROCESSOR, {"max_depth": 1})
LAYERS = init_layers(16, (3, 2), (), np.random.default_rng(0))
LSTM = Model("lstm", "voucher", LAYERS, PREPROCESSOR)


def test_value_equal_to_threshold_goes_to_left_child():
    assert FOREST.probability(FEATURES[:1]).tolist() == [0.25]


def test_add_keeps_existing_models_and_replace_overwrites_only_its_own_set(folder):
    first_store = ModelStore(folder / "first")
    second_store = ModelStore(folder / "second")
    first_store.add([FOREST])
    first_store.add([LSTM])
    second_store.replace([FOREST, LSTM])
    second_store.replace([LSTM])
    for saved, loaded in zip(
        [FOREST, LSTM], first_store.load(["rf", "lstm"], ["voucher"]), strict=True
    ):
        assert loaded.settings == saved.settings
        np.testing.assert_array_equal(
            loaded.probability(FEATURES), saved.probability(FEATURES)
        )
    assert list(second_store.settings()) == ["lstm_voucher"]
    with pytest.raises(InvalidModelError, match="missing models: rf_voucher"):
        second_store.load(["rf", "lstm"], ["voucher"])
    with pytest.raises(InvalidModelError, match="no model set"):
        ModelStore(folder / "third").load()


@pytest.mark.parametrize(
    "name, value, complaint",
    [
        ("EVENTS", ["search"], "with the events"),
        ("FEATURES", ["discount"], "expects 196 features"),
    ],
)
def test_rejects_incompatible_model_set(folder, monkeypatch, name, value, complaint):
    model_store = ModelStore(folder / "set")
    model_store.replace([FOREST])
    monkeypatch.setattr(store, name, value)
    with pytest.raises(InvalidModelError, match=complaint):
        model_store.load(["rf"], ["voucher"])


def test_rejects_oversized_models_on_load_and_scoring(spark, folder, monkeypatch):
    model_store = ModelStore(folder / "set")
    model_store.replace([FOREST])
    monkeypatch.setattr("vouchercast.models.model.MAX_MODEL_NUMBERS", 10)
    with pytest.raises(InvalidModelError, match="fewer targets"):
        model_store.load(["rf"], ["voucher"])
    with pytest.raises(InvalidModelError, match="fewer targets"):
        with_probabilities(spark.range(1), by_name([FOREST]))


def test_rejects_mismatched_input_dimension():
    with pytest.raises(InvalidModelError, match="12 inputs"):
        replace(LSTM, family="nn")
    with pytest.raises(InvalidModelError, match="12 inputs"):
        replace(FOREST, parts=[STUMP | {"feature": np.array([12, -1, -1])}])


def test_interrupted_publish_keeps_previous_release(spark, folder, monkeypatch):
    def read_current_release() -> tuple[dict, int]:
        (model,) = outputs.models(CHOSEN).load(["rf"], ["voucher"])
        comparison = outputs.releases().current() / "comparison"
        return model.settings, spark.read.parquet(comparison.path).count()

    def raise_interrupted(*_):
        raise InterruptedError

    outputs = Outputs(folder)
    deeper_forest = replace(FOREST, settings={"max_depth": 2})
    outputs.releases().publish([FOREST], spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_json", raise_interrupted)
        outputs.releases().publish([deeper_forest], spark.range(2))
    assert read_current_release() == ({"max_depth": 1}, 1)
    outputs.releases().publish([deeper_forest], spark.range(2))
    assert read_current_release() == ({"max_depth": 2}, 2)


def test_models_share_inputs_only_if_preprocessors_are_equal(monkeypatch):
    layers = init_layers(12, (), (3,), np.random.default_rng(0))
    copied = replace(PREPROCESSOR)
    shifted = replace(PREPROCESSOR, centre=PREPROCESSOR.centre + 1e-9)
    models = [
        FOREST,
        LSTM,
        *(Model("nn", "voucher", layers, variant) for variant in (copied, shifted)),
    ]
    expected = [model.probability(FEATURES) for model in models]
    calls = []
    original_compact = Preprocessor.compact

    def spy_compact(preprocessor: Preprocessor, features: np.ndarray) -> np.ndarray:
        calls.append(preprocessor)
        return original_compact(preprocessor, features)

    monkeypatch.setattr(Preprocessor, "compact", spy_compact)
    np.testing.assert_array_equal(list(probabilities(models, FEATURES)), expected)
    assert calls == [PREPROCESSOR, shifted]


@pytest.mark.parametrize("order", ["C", "F"])
def test_tree_traversal_supports_either_memory_order(order):
    leaf_tree = {name: values[2:] for name, values in STUMP.items()}
    deeper_tree = {
        "feature": np.array([1, -1, 0, -1, -1]),
        "threshold": np.array([0.5, -1, 2, -1, -1]),
        "left_child": np.array([1, -1, 3, -1, -1]),
        "right_child": np.array([2, -1, 4, -1, -1]),
        "probability": np.array([-1, 0, -1, 0.125, 0.25]),
    }
    inputs = np.array([[9, 0.5], [2, 1], [3, 1], [np.nan, np.nan]], order=order)
    assert sum_leaf_probabilities([leaf_tree, deeper_tree], inputs).tolist() == [
        0.75,
        0.875,
        1,
        1,
    ]
    assert sum_leaf_probabilities([leaf_tree, deeper_tree], inputs[:0]).tolist() == []
