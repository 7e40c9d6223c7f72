"""Test permutation index recall and result ordering against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import table
from vouchercast.llm import queries
from vouchercast.llm.permutation_index import (
    POSTINGS_PER_VECTOR,
    SearchParams,
    PermutationIndex,
    footrule_distances,
)

INPUT_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbour_pairs(matrix, query_ids, k):
    scores = matrix[query_ids].astype(float) @ matrix.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, nearest.tolist())
        for vec_id in row
    }


def compute_recall(results, matrix, k):
    for row in results:
        exact_score = matrix[row.query_id].astype(float) @ matrix[row.vec_id].astype(
            float
        )
        assert row.score == pytest.approx(exact_score, rel=1e-12)
    expected = exact_neighbour_pairs(matrix, list(range(0, len(matrix), 20)), k)
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_recall_with_unequal_norms_across_multiple_shards(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(6_000, 48)) * rng.lognormal(0, 0.4, (6_000, 1))).astype(
        "f4"
    )
    vectors_df = table(spark, enumerate(matrix.tolist()), INPUT_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_numbers=2_000 * 64)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    recall = compute_recall(index.search(queries_df, 10).collect(), matrix, 10)
    assert index.shard_rows <= 2_000 and recall >= 0.9
    assert index.recall(queries_df, 10) == pytest.approx(recall)


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 0]),
        (3, [2, 0]),
        (3, [2, 0]),
        (4, [2]),
        (1, [-1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
        INPUT_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS shard", "2 AS score")
    results = (
        PermutationIndex.build(vectors_df, shard_numbers=128)
        .search(vectors_df, 20)
        .collect()
    )
    assert {row.query_id for row in results} == {0, 1, 3, 4, 5} and len(results) == 20
    nearest = sorted(row[1:] for row in results if row.query_id == 0)
    assert nearest == [(1, 3, 2.0), (2, 4, 2.0), (3, 5, 2.0), (4, 1, -1.0)]


def test_no_results_for_empty_inputs_or_self_match(spark):
    single_row_df = table(spark, [(1, [1.0, 2.0])], INPUT_SCHEMA)
    empty_df = table(spark, [], INPUT_SCHEMA)
    assert PermutationIndex.build(empty_df).search(single_row_df, 5).count() == 0
    assert PermutationIndex.build(single_row_df).search(empty_df, 5).count() == 0
    assert PermutationIndex.build(single_row_df).search(single_row_df, 5).count() == 0


def test_query_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    results = queries.nearest_neighbours(spark, data_dir).collect()
    assert compute_recall(results, np.array([row.embedding for row in rows]), 20) >= 0.9


@pytest.mark.parametrize("width", [64, 128, 256])
def test_query_recall_on_random_unit_vectors(spark, tmp_path, width):
    matrix = np.random.default_rng(width).normal(size=(8_000, width)).astype("f4")
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table(spark, enumerate(matrix), INPUT_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, str(tmp_path)).collect(), matrix, 20
        )
        >= 0.9
    )


def test_search_on_clustered_vectors_probes_few_posting_lists_and_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(100, 32))[rng.integers(0, 100, 6_000)]
    matrix = (centres + rng.normal(0, 0.3, centres.shape)).astype("f4")
    vectors_df = table(spark, enumerate(matrix), INPUT_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_numbers=400 * 64)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    search_params = index.tune(queries_df, 10)
    assert (
        index.sizes.sum() == POSTINGS_PER_VECTOR * len(matrix)
        and search_params.files < len(index.sizes) / 50
    )
    assert (
        index.visits(queries_df, 10, search_params).count()
        < queries_df.count() * 30 / 3
    )
    assert (
        compute_recall(
            index.search(queries_df, 10, search_params).collect(), matrix, 10
        )
        >= 0.9
    )


def test_minimal_search_params_return_k_results_and_break_ties_by_id(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 8)).astype("f4")
    matrix[::3] = 10
    vectors_df = table(spark, enumerate(matrix), INPUT_SCHEMA)
    results = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df, 4, SearchParams(1, 0.001))
        .collect()
    )
    assert len({(row.query_id, row.rank) for row in results}) == len(results) == 4 * 900
    assert [row.vec_id for row in sorted(results) if row.query_id == 6] == [0, 3, 9, 12]


def test_footrule_distances_match_definition():
    rng = np.random.default_rng(3)
    permutations = np.array([rng.permutation(9)[:4] for _ in range(7)])
    ranks = np.full((7, 9), 4)
    np.put_along_axis(ranks, permutations, np.arange(4), axis=1)
    expected = np.abs(ranks[:3, None] - ranks).sum(axis=2)
    np.testing.assert_array_equal(
        footrule_distances(permutations[:3], permutations, 9), expected
    )
