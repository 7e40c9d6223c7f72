"""Build a trie of conversation prefixes and measure the savings from prefix sharing.

Sorting conversations by their turns makes those with a common prefix adjacent, and the longest
common prefix (LCP) of each with its predecessor determines the whole trie. A prefix of depth ``d``
covers the interval that extends left and right until an LCP falls below ``d``. Both bounds are
found independently for each prefix by binary search in a sparse table, so no traversal is needed.

The sorted rows are split into blocks with a bounded number of turns. An interval that reaches a
block boundary yields a partial aggregate (a fragment) that is merged afterwards, so no single task
has to process all the conversations of a hot prefix.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from vouchercast.llm.census import partition_by_group
from vouchercast.llm.running_totals import with_running_totals
from vouchercast.llm.sparse_table import SparseTable
from vouchercast.llm.staging import checkpoint_to_table, choose_task_count
from vouchercast.llm.words import combine_hashes

TURNS_PER_BLOCK = 1 << 18

NODE_COLUMNS = [
    "node_id",
    "parent_id",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "turn_digest",
]

_DIGEST_DTYPE = np.dtype((np.uint64, 2))
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_FRAGMENT_SCHEMA = (
    "block int, node_id binary, parent_id binary, turn_digest binary, depth long, conv_id long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends array<long>, partial boolean, parent_partial boolean"
)


def turn_digest() -> Column:
    """Return the 128-bit hash used to compare turns. A null ``role`` or ``text`` is treated as empty."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return F.unhex(
        F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32))
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, rooted at the empty prefix (depth 0).

    A node's members are the conversations that start with its prefix.

    ``nodes`` has ``node_id`` and ``parent_id``, which depend only on the prefix; ``conv_id`` and
    ``parent_conv_id``, their smallest member ids; ``depth``; ``n_convs``; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` for the subtree, including the node; and the
    :func:`turn_digest` of its last turn. A node saves that turn's size ``n_convs - 1`` times.

    ``endings`` lists the ``conv_ids`` that end at each ``node_id``, in ascending order both across
    ``block`` values and within each block.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        size: Column | None = None,
        block_turns: int = TURNS_PER_BLOCK,
    ) -> Self:
        """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conversations`` may add ``conv_id`` values that have no turns. ``size`` measures a turn
        and defaults to its text length in code points. Other columns and rows with a null
        ``conv_id`` are ignored. A null ``turn`` sorts first, ties are broken by digest, and
        duplicate rows count as separate turns. Text is never truncated. Empty input yields no nodes.

        Text is never shuffled; each conversation is shuffled as one row of 24 bytes per turn.
        """
        paths = checkpoint_to_table(
            _build_conversation_paths(turns, conversations, size), "conversation-paths"
        )
        weight = F.size("sizes") + 1
        total_weight = paths.agg(F.sum(weight)).first()[0] or 1
        n_blocks = choose_task_count(turns.sparkSession, total_weight, block_turns)
        block_size = -(-total_weight // n_blocks)

        # Copy each block's last conversation into the next block, which needs it for its first LCP.
        ordered = with_running_totals(paths, ["path", "conv_id"], place=weight)
        own_block = F.expr(f"int(place DIV {block_size})")
        next_row_block = F.expr(f"int((place + size(sizes) + 1) DIV {block_size})")
        assigned = ordered.withColumn(
            "block", F.explode(F.array_distinct(F.array(own_block, next_row_block)))
        )
        assigned = assigned.withColumn("borrowed", F.col("block") != own_block)
        fragments = partition_by_group(assigned, "block", n_blocks).applyInArrow(
            _build_node_fragments, _FRAGMENT_SCHEMA
        )
        fragments = checkpoint_to_table(fragments, "trie-fragments")
        endings = fragments.where("size(ends) > 0").selectExpr(
            "node_id", "block", "ends conv_ids"
        )
        return cls(_merge_node_fragments(fragments), endings)


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column | None
) -> DataFrame:
    """Return each conversation's concatenated turn digests (``path``) and turn ``sizes``."""
    size = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long")
    turn_struct = F.struct("turn", turn_digest().alias("digest"), size.alias("size"))
    hashed_turns = turns.select(
        F.col("conv_id").cast("long"), turn_struct.alias("step")
    )
    if conversations is not None:
        conv_ids = conversations.select(F.col("conv_id").cast("long"))
        hashed_turns = hashed_turns.unionByName(conv_ids, allowMissingColumns=True)
    sorted_turns = F.sort_array(F.collect_list("step")).alias("steps")
    grouped = (
        hashed_turns.where(F.isnotnull("conv_id")).groupBy("conv_id").agg(sorted_turns)
    )
    path = F.unhex(
        F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    return grouped.select(
        "conv_id", path.alias("path"), F.col("steps.size").alias("sizes")
    )


class _SortedBlock:
    """A block of conversations in sorted order, with its LCP array.

    ``lcps[i]`` is the number of leading turns that row ``i`` shares with the previous row, or -1
    if there is none. ``after_leaf[i]`` is true if row ``i`` does not extend the previous row, which
    therefore ends at a leaf. A prefix is identified by a row that contains it and its depth.
    """

    def __init__(self, table: pa.Table):
        digests, lengths = from_binary_array(table["path"], _DIGEST_DTYPE)
        lcps = np.append(-1, _common_prefix_lengths(digests, lengths))
        n_overlap = int(table["borrowed"][0].as_py())
        self.after_leaf = (lcps < np.append(-1, lengths[:-1]))[n_overlap:]
        table = table[n_overlap:]
        self.lcps = lcps[n_overlap:]
        self.ids = np.asarray(table["conv_id"])
        self.digests, self.lengths = from_binary_array(table["path"], _DIGEST_DTYPE)
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        self._sizes = lengths_to_offsets(from_list_array(table["sizes"])[0])
        depths = concat_ranges(1, self.lengths).astype(np.uint64)[:, None]
        self._hashes = np.cumulative_sum(
            combine_hashes(self.digests, depths), axis=0, include_initial=True
        )
        self._lcp_table = SparseTable(
            np.concatenate([[-1], self.lcps[1:], [-1]]).astype(np.int32)
        )

    def extents(
        self, rows: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open interval of rows that share each prefix."""
        table = self._lcp_table
        return table.previous_below(rows, depths), table.next_below(rows + 1, depths)

    def is_partial(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the intervals that may continue in another block."""
        return (self.lcps[left] >= depths) | (right == len(self.ids))

    def size(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the total size of the turns in each prefix."""
        return self._sizes[self.firsts[rows] + depths] - self._sizes[self.firsts[rows]]

    def identify(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the 128-bit hash of each prefix."""
        return (
            self._hashes[self.firsts[rows] + depths] - self._hashes[self.firsts[rows]]
        )


def _common_prefix_lengths(digests: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP, in turns, of each pair of adjacent conversations."""
    offsets = lengths_to_offsets(lengths)[:-1]
    lcps = np.minimum(lengths[:-1], lengths[1:])
    previous, current = (
        digests[concat_ranges(starts, lcps)] for starts in (offsets[:-1], offsets[1:])
    )
    is_mismatch = (previous != current).any(axis=1)
    np.minimum.at(
        lcps,
        lengths_to_row_indices(lcps)[is_mismatch],
        concat_ranges(0, lcps)[is_mismatch],
    )
    return lcps


def _build_node_fragments(table: pa.Table) -> pa.Table:
    """Build one fragment per distinct prefix in a block, aggregated over its members there."""
    if table["borrowed"].to_numpy().all():
        return pa.table({})
    block = _SortedBlock(table.sort_by("place"))
    lcps = block.lcps
    lengths = block.lengths
    all_rows = np.arange(len(block.ids))

    # Each row emits the prefixes it does not share with the previous row; the first row emits all.
    min_depths = np.append(0, lcps[1:] + 1)
    node_counts = lengths + 1 - min_depths
    rows = np.repeat(all_rows, node_counts)
    depths = concat_ranges(min_depths, node_counts)
    parent_depths = np.maximum(depths - 1, 0)
    (left, right), parent_extents = block.extents(rows, depths), block.extents(
        rows, parent_depths
    )
    starts_in_block = lcps[left] < depths

    def sum_excluding_first(values: np.ndarray) -> np.ndarray:
        """Sum over each node's members in this block, excluding its globally first member."""
        totals = lengths_to_offsets(values)
        return totals[right] - totals[left + starts_in_block]

    # The last member ends at one more leaf, which is counted in the block where the node starts.
    leaf_counts = sum_excluding_first(block.after_leaf) + starts_in_block
    # Each member after the first saves its LCP with the previous row, from the node's turn onward.
    shared_sizes = sum_excluding_first(block.size(all_rows, np.maximum(lcps, 0)))
    saved_tokens = shared_sizes - (right - left - starts_in_block) * block.size(
        rows, parent_depths
    )

    parent_indices = (
        lengths_to_offsets(node_counts)[parent_extents[0]]
        + parent_depths
        - min_depths[parent_extents[0]]
    )
    is_root, n_nodes = depths == 0, len(rows)
    # Duplicate conversations are adjacent, so each row ends at the most recently emitted prefix.
    ending_counts = np.bincount(np.cumsum(node_counts) - 1, minlength=n_nodes)
    last_digests = np.vstack([np.zeros(1, _DIGEST_DTYPE), block.digests])[
        block.firsts[rows] + depths
    ]
    min_id_table = SparseTable(block.ids)

    def null_for_root(values: pa.Array) -> pa.Array:
        return values.take(pa.array(np.arange(n_nodes), mask=is_root))

    unit_lengths = np.ones(n_nodes, int)
    columns = {
        "block": pa.repeat(table["block"][0], n_nodes),
        "node_id": to_binary_array(block.identify(rows, depths), unit_lengths),
        "parent_id": null_for_root(
            to_binary_array(block.identify(rows, parent_depths), unit_lengths)
        ),
        "turn_digest": null_for_root(to_binary_array(last_digests, unit_lengths)),
        "depth": depths,
        "conv_id": min_id_table.minimum(left, right),
        "parent_conv_id": pa.array(min_id_table.minimum(*parent_extents), mask=is_root),
        "n_convs": right - left,
        "n_children": np.bincount(
            parent_indices[starts_in_block & ~is_root], minlength=n_nodes
        ),
        "n_leaves": leaf_counts,
        "saved_tokens": saved_tokens,
        "ends": to_list_array(block.ids, ending_counts),
        "partial": block.is_partial(left, right, depths),
        "parent_partial": block.is_partial(*parent_extents, parent_depths),
    }
    return pa.table(columns)


def _merge_node_fragments(fragments: DataFrame) -> DataFrame:
    """Aggregate each node's fragments and propagate its smallest ``conv_id`` to its children.

    The join key includes ``block``, which spreads the root's children across blocks to avoid skew.
    """
    partial = fragments.where("partial")
    min_cols = ["parent_id", "turn_digest", "depth", "conv_id", "block"]
    merged = partial.groupBy("node_id").agg(
        *(F.min(name).alias(name) for name in min_cols),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    parent_lookup = partial.select("block", "node_id").join(
        merged.select("node_id", "conv_id"), "node_id"
    )
    parent_lookup = parent_lookup.selectExpr(
        "block", "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    unresolved = (
        fragments.where("parent_partial AND NOT partial")
        .select(*merged.columns)
        .union(merged)
    )
    resolved = unresolved.join(parent_lookup, ["block", "parent_id"], "left")
    complete = fragments.where("NOT parent_partial")
    return resolved.select(*NODE_COLUMNS).union(complete.select(*NODE_COLUMNS))
