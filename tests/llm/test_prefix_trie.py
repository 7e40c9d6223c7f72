"""Compare the prefix trie with a node-by-node reference on synthetic conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, table
from vouchercast.llm.prefix_trie import PrefixTrie, turn_digest
from vouchercast.llm.queries import build_trie_report
from vouchercast.llm.sparse_table import SparseTable

INPUT_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for turn in children[node]
                for descendant in get_subtree((*node, turn))
            ),
        ]

    def build_report_row(node, ids):
        n_leaves = sum(not children[descendant] for descendant in get_subtree(node))
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1]) for n in get_subtree(node) if n
        )
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), len(children[node]), n_leaves, saved_tokens
        return (
            ids[0],
            len(node),
            parent_conv_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(build_report_row(node, ids) for node, ids in ids_by_prefix.items())


def build_trie(spark, conversations, **options) -> PrefixTrie:
    rows = [
        (i, turn_no, *turn)
        for i, turns in conversations.items()
        for turn_no, turn in enumerate(turns)
    ]
    ids_df = table(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    return PrefixTrie.build(table(spark, rows, INPUT_SCHEMA), ids_df, **options)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(inner_values, threshold):
    values = [-1, *inner_values, -1]
    sparse_table = SparseTable(np.array(values))
    positions = np.arange(len(values))
    indices_below = [i for i, value in enumerate(values) if value < threshold]
    expected = [min(b for b in indices_below if b >= p) for p in positions]
    assert list(sparse_table.next_below(positions, threshold)) == expected
    expected = [max(b for b in indices_below if b <= p) for p in positions]
    assert list(sparse_table.previous_below(positions, threshold)) == expected
    starts, ends = np.triu_indices(len(values) + 1, 1)
    assert list(sparse_table.minimum(starts, ends)) == [
        min(values[a:b]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("count, block_turns", [(30, 3), (400, 50), (400, 1 << 18)])
def test_nodes_match_reference_for_any_block_size(
    spark, uncoalesced, count, block_turns
):
    rng = random.Random(count)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "héllo \U0001f600")]
    ids = rng.sample(range(-50, 5_000), count)
    conversations = {i: rng.choices(turns, [6, 2, 1], k=rng.randrange(7)) for i in ids}
    conversations |= dict.fromkeys(ids[: count // 3], turns)
    trie = build_trie(spark, conversations, block_turns=block_turns)
    assert collect_row_counts(build_trie_report(trie)) == reference_trie_nodes(
        conversations
    )

    nodes = {row.node_id: row for row in trie.nodes.collect()}
    assert len(nodes) == trie.nodes.count()
    for node in (node for node in nodes.values() if node.depth):
        parent = nodes[node.parent_id]
        assert (parent.conv_id, parent.depth) == (node.parent_conv_id, node.depth - 1)
    assert trie.endings.agg(F.max(F.size("conv_ids"))).first()[0] <= block_turns


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (50, 1, "a", "b"),
        (50, None, None, "x"),
        (51, 7, "", "x"),
        (None, 0, "a", "b"),
    ]
    rows += [(52, 0, "ab", ""), (53, 0, "a", "b"), (54, 0, "a", "b"), (54, 0, "a", "b")]
    expected = {
        conv_id: [("user", text or "")]
        for conv_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    expected |= {50: [("", "x"), ("a", "b")], 51: [("", "x")], 52: [("ab", "")]}
    expected |= {53: [("a", "b")], 54: [("a", "b")] * 2}
    turns_df = table(spark, rows, INPUT_SCHEMA).selectExpr(
        "*", "1 AS path", "2 AS step", "3 AS depth"
    )
    assert collect_row_counts(
        build_trie_report(PrefixTrie.build(turns_df))
    ) == reference_trie_nodes(expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = PrefixTrie.build(table(spark, rows, INPUT_SCHEMA)).nodes
    assert collect_row_counts(nodes_df, "depth", "n_convs") == {
        (0, 2): 1,
        (1, 2): 1,
        (2, 2): 1,
    }


@pytest.mark.parametrize(
    "conversations", [{}, {3: [], 1: []}], ids=["none", "without turns"]
)
def test_empty_input(spark, conversations):
    assert collect_row_counts(
        build_trie_report(build_trie(spark, conversations))
    ) == reference_trie_nodes(conversations)


def test_multi_block_conversations_with_word_count_as_size(spark):
    turns_df = spark.range(30_000).selectExpr(
        "id % 3 AS conv_id",
        "id DIV 3 AS turn",
        "'user' AS role",
        "'turn ' || id DIV 3 AS text",
    )
    nodes_df = PrefixTrie.build(
        turns_df, size=F.size(F.split("text", " ")), block_turns=4_000
    ).nodes
    texts_df = turns_df.select(turn_digest().alias("turn_digest"), "text").distinct()
    actual = collect_row_counts(
        nodes_df.join(texts_df, "turn_digest"),
        "text",
        "n_convs",
        "n_leaves",
        "saved_tokens",
    )
    assert actual == {(f"turn {i}", 3, 1, 4 * (10_000 - i)): 1 for i in range(10_000)}
