"""Test the Jaccard join against an all-pairs reference, using small tasks to force every split type."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    replace_random_words,
    random_words,
    build_shingles,
    table,
)
from vouchercast.llm import census, queries, regions
from vouchercast.llm.components import connected_components
from vouchercast.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from vouchercast.llm.metric_space import (
    SetCollection,
    build_adjacency_matrix,
    assign_voronoi_cells,
)
from vouchercast.llm.regions import RegionSimilarityJoin, members_of

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def build_adjacency_list(sets, percent=75):
    def is_similar(a, b):
        return not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)

    return [
        [j for j, b in enumerate(sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(sets)
    ]


def reference_near_duplicates(rows, percent=75):
    sets = [build_shingles(text) for _, text in rows]
    adjacency = build_adjacency_list(sets, percent)
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(sets[i]), component_id, len(adjacency[i])


def make_clustered_sets(seed, n_clusters=6, cluster_size=15):
    rng, sets = random.Random(seed), set()
    for cluster in range(n_clusters):
        centre = range(40 * cluster, 40 * cluster + 60)
        sets |= {
            frozenset(rng.sample(centre, rng.randint(42, 60)))
            for _ in range(cluster_size)
        }
    return sorted(sets, key=hash)


@pytest.mark.parametrize("percent", [30, 75, 90])
def test_recursive_adjacency_matrix_matches_reference(percent):
    sets = make_clustered_sets(percent)
    sizes = np.array([len(elements) for elements in sets])
    collection = SetCollection(
        np.concatenate([sorted(s) for s in sets]).astype(np.uint64), sizes, sizes
    )
    actual = [
        np.flatnonzero(row).tolist()
        for row in build_adjacency_matrix(collection, percent)
    ]
    assert actual == build_adjacency_list(sets, percent)


def test_voronoi_cells_group_close_points_and_separate_most_distant_points():
    rng = np.random.default_rng(0)
    # Generate 15 clusters; only 12 of them have a pivot.
    points = np.tile(rng.random((15, 2)) * 4, (30, 1)) + rng.normal(0, 0.2, (450, 2))
    distances = np.minimum(np.linalg.norm(points[:, None] - points, axis=2), 1)
    cells = assign_voronoi_cells(distances[:, :12], 0.25)
    shares_cell = cells @ cells.T
    assert shares_cell[distances <= 0.25].all() and shares_cell.mean() < 0.5


def test_large_region_is_split_recursively(spark, monkeypatch):
    split_calls = []
    monkeypatch.setattr(
        regions,
        "members_of",
        lambda *args: split_calls.append(True) or members_of(*args),
    )
    sets = make_clustered_sets(1)
    rows = [
        (n, 1, len(s), np.array(sorted(s), np.uint64).tobytes())
        for n, s in enumerate(sets)
    ]
    rows = table(spark, rows, "node long, copies long, size long, shingles binary")
    members_df = members_of(rows, F.expr("array(0L)"), F.array().cast("array<long>"))
    degrees = (
        RegionSimilarityJoin(task_sets=24)
        .links(members_df)
        .groupBy("node")
        .sum("links")
        .collect()
    )
    assert {node: n for node, n in degrees if n} == {
        node: len(neighbours)
        for node, neighbours in enumerate(build_adjacency_list(sets))
        if neighbours
    }
    assert split_calls


@pytest.mark.parametrize("task_sets", [1024, 30])
def test_handles_clusters_transitive_matches_and_edge_cases(
    spark, monkeypatch, task_sets
):
    monkeypatch.setattr(census, "BLOCK_BYTES", 50_000)
    hot_words = random_words(0, 200)
    chain_words = random_words(1, 400)
    boilerplate = random_words(2, 60)
    texts = [
        replace_random_words(hot_words, 1 + seed % 3 * (seed % 4), seed)
        for seed in range(90)
    ] + [hot_words] * 40
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [boilerplate + random_words(seed, 4 + seed % 12) for seed in range(10, 60)]
    # Boundary cases: one pair has a Jaccard similarity of exactly 0.75, the other just below it.
    texts += [
        random_words(3, 104),
        random_words(3, 79),
        random_words(4, 104),
        random_words(4, 78),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, " ".join(hot_words)),
        (None, "alone"),
        (-1, "twin"),
        (-1, "twin"),
    ]
    # Simulate skew by duplicating one row enough times to overflow a block.
    rows += [(-2, " ".join(random_words(5, 2_000)))] * 8
    result_df = find_near_duplicates(
        table(spark, rows), join=RegionSimilarityJoin(task_sets=task_sets)
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        reference_near_duplicates(rows)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    components_df = connected_components(table(spark, edges, "node long, other long"))
    expected = dict.fromkeys(path, 0) | dict.fromkeys([*range(500, 600), 999], 500)
    assert dict(components_df.collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(random_words(0, 50))
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (None, text),
        (3, None),
        (4, ""),
        (2, "other"),
    ]
    docs = table(spark, rows).withColumns(
        dict.fromkeys(["first", "text_hash", "doc"], F.lit(0))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(1, text), (3, None), (4, ""), (2, "other")]
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_query_matches_all_pairs_reference(spark, corpus_dir):
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(
        queries.jaccard_join(spark, corpus_dir), *COLUMNS
    ) == Counter(reference_near_duplicates(rows))
