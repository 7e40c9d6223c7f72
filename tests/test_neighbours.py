"""Tests for the k-NN join and rebalancing against brute-force search on edge-case point sets."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import nearest
from tests.support.compare import to_pandas, to_matrix
from tests.support.memory import measure_peak_memory
from tests.support.samples import make_labelled_df, random_features
from vouchercast.layout import feature_indices
from vouchercast.operators import cells, codes, neighbour_graph, rebalancing
from vouchercast.operators.spatial import (
    CellSearch,
    SpacePartition,
    find_nearest_candidates,
)

WIDE_FEATURES = feature_indices(["birthday_epoch", "received_epoch", "total_price"])


def make_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = rng.poisson(0.3, (600, 196)).astype(float)
    if kind == "epochs":
        birthdays = np.where(rng.random(600) < 1 / 3, 24837, rng.integers(0, 40, 600))
        points[:, 2] = birthdays * 86400
        points[:, 195] = 1.7e9 + rng.integers(0, 1e6, 600)
    elif kind == "ties":
        points[:] = 0
        points[:, [2, 195]] = rng.integers(0, 14, (600, 2))
    elif kind == "twins":
        points[:, 195] = rng.integers(0, 1000, 600)
        points[::3] = points[1]
    elif kind == "equal axes":
        points[:, WIDE_FEATURES] = 5
    elif kind == "fractions":
        points += rng.random((600, 1)) * (points[::-1] - points)
    return points


@pytest.mark.parametrize(
    "kind, k",
    [
        ("epochs", 1),
        ("ties", 5),
        ("twins", 5),
        ("twins", 1),
        ("equal axes", 2),
        ("fractions", 3),
    ],
)
def test_neighbours_are_exact_across_many_cells(spark, monkeypatch, kind, k):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 60)
    monkeypatch.setattr(cells, "MAX_FAN_OUT", 4)
    points = make_points(kind)
    actual = rebalancing.find_neighbours_by_target(
        make_labelled_df(spark, points, [0] * len(points)), k
    )
    actual = to_pandas(actual).sort_values(["id", "rank"])
    expected_indices, expected_distances = nearest(points, k)
    np.testing.assert_array_equal(actual.neighbour, expected_indices.ravel())
    np.testing.assert_array_equal(actual.distance, expected_distances.ravel())


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(2, 300), st.integers(1, 6), st.integers(1, 40), st.integers(0, 1000))
def test_search_within_cell_is_exact(num_points, k, cardinality, seed):
    points = np.random.default_rng(seed).integers(0, cardinality, (num_points, 3)) / 3
    search = CellSearch(points, k)
    expected = nearest(points, k)[0].ravel()
    all_indices = np.arange(num_points)
    np.testing.assert_array_equal(
        search.nearest(points, search.bounds(), True)[1], expected
    )
    candidates = np.tile(all_indices, (num_points, 2))
    np.testing.assert_array_equal(
        find_nearest_candidates(points, all_indices, candidates, k)[1], expected
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e200, 1e200) | st.integers(-300, 300), min_size=1, max_size=30)
)
def test_exact_encoding_round_trips_any_row(row):
    features = np.array([row, row[::-1]], float)
    np.testing.assert_array_equal(codes.decode(codes.encode(features)), features)


def test_encoding_compresses_to_under_a_fifth_of_raw_size():
    original = make_campaign_features(200)
    synthetic = original + 0.37 * (original[::-1] - original)
    quantized = codes.encode(synthetic, exact=False)
    assert max(codes.encode(original).nbytes, quantized.nbytes) < original.nbytes / 5
    assert np.abs(codes.decode(quantized) - synthetic).max() <= 1 / 8


def make_campaign_features(num_rows: int) -> np.ndarray:
    """Generate noisy rows from five latent factors, with constant birthday, receipt time and spend."""
    rng = np.random.default_rng(4)
    points = (
        rng.poisson(rng.gamma(1, 2, (num_rows, 5)) @ rng.random((5, 196)) ** 4) * 1.0
    )
    points[:, WIDE_FEATURES] = 2e9, 1.7e9, 0
    return points


def test_recall_target_is_met_when_graph_refinement_stalls(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 20)
    monkeypatch.setattr(
        neighbour_graph, "_next_graph", lambda nodes, graph, width: graph
    )
    points = make_points("equal axes")
    df = make_labelled_df(spark, points, [0] * len(points))
    actual = to_pandas(rebalancing.find_neighbours_by_target(df, 3, recall=0.9))
    assert len(actual) == 3 * len(points)
    assert (actual.distance <= nearest(points, 3)[1][actual.id, -1]).mean() >= 0.9


@pytest.mark.parametrize("count, pairs", [(0, 0), (1, 0), (3, 6)])
def test_returns_all_pairs_when_k_exceeds_point_count(spark, count, pairs):
    df = make_labelled_df(spark, random_features(count), [0] * count)
    for recall in 1, 0.9:
        assert rebalancing.find_neighbours_by_target(df, 5, recall).count() == pairs
    assert rebalancing.find_neighbours_by_target(df, 1, 0.9).count() == pairs // 2


def test_minority_label_zero_is_oversampled_by_interpolation(spark):
    points = random_features(22)
    synthetic = to_pandas(
        rebalancing.oversample(make_labelled_df(spark, points, [0, 0] + [1] * 20))
    )
    assert sorted(synthetic.synthetic_no) == list(range(1, 19))
    assert set(synthetic.label) == {0}
    assert set(zip(synthetic.parent, synthetic.neighbour)) == {(0, 1), (1, 0)}
    x = points[synthetic.parent]
    y = points[synthetic.neighbour]
    np.testing.assert_allclose(
        to_matrix(synthetic.features), x + synthetic.gap.to_numpy()[:, None] * (y - x)
    )


def test_balanced_classes_produce_no_synthetic_rows(spark):
    assert (
        rebalancing.oversample(
            make_labelled_df(spark, random_features(6), [0, 1] * 3)
        ).count()
        == 0
    )


def test_oversample_rejects_single_minority_row(spark):
    with pytest.raises(ValueError, match="two minority rows"):
        rebalancing.oversample(
            make_labelled_df(spark, random_features(5), [1, 0, 0, 0, 0])
        )


def test_tomek_links_require_mutual_neighbours_with_opposite_labels(spark):
    points = np.zeros((6, 196))
    points[:, 0] = [0, 1, 5, 5.5, 9, 10]
    df = make_labelled_df(spark, points, [0, 0, 0, 1, 1, 1])
    pairs_df = rebalancing.find_neighbours_by_target(df, 1).join(df, ["target", "id"])
    flags = to_pandas(
        pairs_df.select("id", rebalancing.is_tomek_link().alias("linked"))
    )
    assert set(flags.id[flags.linked]) == {2, 3}


def test_mean_cell_size_is_bounded_for_large_input(spark):
    num_points = 1_000_000
    features_expr = "array(double(hash(id)), double(hash(id, 1))) AS features"
    points_df = spark.range(num_points).selectExpr(
        "'all' AS scope", "id", features_expr
    )
    assert (
        num_points
        / len(cells.build_cell_index(points_df, {"all": num_points}, 1, bases={}).cells)
        < 10_000
    )


def test_neighbours_are_exact_when_cell_visits_are_batched(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 60)
    monkeypatch.setattr(cells, "VISITS_PER_STEP", 50)
    points = make_points("equal axes")
    actual = rebalancing.find_neighbours_by_target(
        make_labelled_df(spark, points, [0] * len(points)), 2
    )
    actual = to_pandas(actual).sort_values(["id", "rank"])
    np.testing.assert_array_equal(actual.neighbour, nearest(points, 2)[0].ravel())


def test_encoding_peak_memory_is_under_half_of_input_size():
    points = make_campaign_features(5_000)
    encoded, peak_bytes = measure_peak_memory(codes.encode, points)
    np.testing.assert_array_equal(codes.decode(encoded), points)
    assert peak_bytes < points.nbytes / 2


def test_space_partitioning_does_not_copy_points():
    points = random_features(4_096)
    partition, peak_bytes = measure_peak_memory(SpacePartition, points, 32, 6)
    assert [len(rows) for _, rows in partition.homes(points)] == [32] * 128
    assert peak_bytes < points.nbytes / 4
