"""Tests for the neural networks' forward and backward passes and their memory use."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests.support.brute_force import run_lstm
from tests.support.memory import measure_peak_memory
from tests.support.samples import random_features
from vouchercast.models import networks
from vouchercast.models.model import Model
from vouchercast.operators.preparation import FeatureMoments
from vouchercast.operators.splits import assign_validation_split

SHAPES = {"dense": ((), (4,), (5, 3)), "lstm": ((3, 4), (), (5, 6, 3))}


def preparations(features: np.ndarray) -> dict:
    return {
        "voucher": FeatureMoments.of(features, np.ones(len(features))).preparation()
    }


@pytest.mark.parametrize("kind", SHAPES)
def test_gradients_match_finite_differences(kind):
    recurrent_units, dense_units, input_shape = SHAPES[kind]
    rng = np.random.default_rng(0)
    layers = networks.init_layers(3, recurrent_units, dense_units, rng)
    inputs = rng.normal(size=input_shape)
    labels = np.array([0.0, 1, 1, 0, 1])
    for layer, gradient in zip(layers, networks.gradients(layers, inputs, labels)):
        for name, weights in layer.items():
            for index in np.ndindex(weights.shape):
                losses = []
                for delta in (1e-6, -2e-6, 1e-6):
                    weights[index] += delta
                    logits = networks.compute_logits(layers, inputs)
                    losses.append(networks.cross_entropy(logits, labels).mean())
                assert gradient[name][index] == pytest.approx(
                    (losses[0] - losses[1]) / 2e-6, abs=1e-8
                )


def test_lstm_matches_reference_implementation():
    rng = np.random.default_rng(1)
    layers = networks.init_layers(3, (4, 5), (), rng)
    inputs = rng.normal(size=(7, 6, 3))
    actual = networks.logistic(networks.compute_logits(layers, inputs))
    np.testing.assert_allclose(actual, run_lstm(layers, list(inputs.swapaxes(0, 1))))


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_scoring_uses_bounded_memory_and_handles_outliers():
    features = random_features(4_000)
    layers = networks.init_layers(16, (4, 5), (), np.random.default_rng(1))
    model = Model("lstm", "voucher", layers, preparations(features)["voucher"])
    features[:2] *= [[1e9], [-1e9]]
    tracemalloc.start()
    actual = model.probability(features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = networks.logistic(
        networks.compute_logits(layers, model.preparation.sequences(features))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert peak_bytes < features.nbytes / 2


def test_logistic_is_stable_for_extreme_logits():
    assert networks.logistic(np.array([-1e300, 0, 1e300])).tolist() == [0, 0.5, 1]


def test_backward_pass_stores_gradients_for_one_timestep_at_a_time():
    rng = np.random.default_rng(0)
    layers = networks.init_layers(1, (20,), (), rng)
    inputs = rng.normal(size=(50, 200, 1))
    _, peak_bytes = measure_peak_memory(networks.gradients, layers, inputs, np.ones(50))
    # The forward pass caches seven values per row, timestep and unit.
    assert peak_bytes < 7.5 * 20 * inputs.nbytes


def test_scoring_materializes_one_lstm_gate_at_a_time():
    rng = np.random.default_rng(0)
    layers = networks.init_layers(1, (30,), (), rng)
    inputs = rng.normal(size=(4000, 3, 1))
    actual, peak_bytes = measure_peak_memory(networks.logits_by_pass, layers, [inputs])
    np.testing.assert_allclose(
        actual, networks.compute_logits(layers, inputs), atol=1e-14
    )
    # Memory per row and unit: the hidden state, the cell state, one gate and the value it scales.
    assert peak_bytes < 5 * 30 * inputs[:, 0].nbytes
