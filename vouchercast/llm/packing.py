"""Pack tokenized documents into training sequences by iterative bin packing.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is provably optimal and is finalized. The
others are merged pairwise: the pieces of their least-filled sequences are pooled and repacked,
unless that would use more sequences. Each pool becomes a partition in the next round, until at
most one partition has pieces left to repack.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_binary_array,
)
from vouchercast.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from vouchercast.llm.running_totals import with_running_totals
from vouchercast.llm.staging import join_summary, checkpoint_to_table
from vouchercast.llm.tokenizing import make_batch_encoder
from vouchercast.runtime.frames import union_all
from vouchercast.runtime.session import get_parallelism

SEQUENCE_TOKENS = 2048
PIECES_PER_PARTITION = 1 << 15

_PLACEMENT_SCHEMA = (
    "row long, draw long, length long, part long, sequence_id long, offset long, "
    "sequences long, lower_bound long, offered boolean"
)
# Low bits of a sequence id that hold the index within its partition; the rest is the partition id.
_SEQUENCE_BITS = 28


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Null or empty text yields one piece with only the EOS token, and long text is never
    truncated. Duplicate rows yield duplicate pieces; empty input yields no rows.
    """
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, token_counts in encode(batches):
            piece_counts = -(-token_counts // capacity)
            rows = lengths_to_row_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[rows] - piece_indices * capacity, capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths),
            }
            yield pa.record_batch(columns)

    texts = docs.selectExpr("CAST(doc_id AS long)", "text")
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


@dataclass(frozen=True)
class PackingResult:
    """Packed pieces, plus ``sequences`` and ``lower_bound`` for each ``round`` and ``part``."""

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    copies_by: Sequence[str] = (),
) -> PackingResult:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row is placed exactly once, including duplicates and rows with a null ``doc_id``; other
    columns are passed through. Offsets are contiguous from 0. A length outside 1 to ``capacity``
    raises an error. Empty input yields no sequences.

    Rows with the same length and ``copies_by`` values never share a sequence, as that would teach
    the model to copy. They are numbered by a 0-based ``copy_no``.
    """
    added_cols = ["sequence_id", "offset", *(["copy_no"] if copies_by else [])]
    indexed = pieces.drop(*added_cols).select(F.struct("*").alias("piece"))
    indexed = checkpoint_to_table(
        indexed.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    num_partitions = max(1, math.ceil(indexed.count() / partition_pieces))
    key_cols = [*(copies_by or ["doc_id", "piece"]), "length"]
    key_hash = F.xxhash64(*(F.col("piece")[name] for name in key_cols)).alias("draw")
    pending = indexed.select(
        "row", key_hash, F.col("piece.length").cast("long").alias("length")
    )
    pending = _assign_partitions(pending, num_partitions, partition_pieces)

    rounds, partition_offset = [], 0
    while True:
        packer = _PartitionPacker(
            capacity, partition_pieces // 2, partition_offset, bool(copies_by)
        )
        placements = checkpoint_to_table(
            packer.pack_all(pending, num_partitions), "packing"
        )
        rounds.append(placements.withColumn("round", F.lit(len(rounds))))
        to_repack = placements.where("offered")
        if to_repack.select("part").distinct().count() <= 1:
            break
        pending = to_repack.selectExpr(
            "row", "draw", "length", "sequence_id", "int(part DIV 2) AS part"
        )
        partition_offset = partition_offset + num_partitions
        num_partitions = math.ceil(num_partitions / 2)

    history = union_all(rounds)
    final = history.where(~F.col("offered") | (F.col("round") == len(rounds) - 1))
    if copies_by:
        final = _with_copy_numbers(final.select("row", "draw", "sequence_id", "offset"))
    return PackingResult(
        indexed.join(final, "row").select("piece.*", *added_cols),
        history.select("round", "part", "sequences", "lower_bound").distinct(),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``ids`` and the pieces' ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _with_copy_numbers(placements: DataFrame) -> DataFrame:
    """Add ``copy_no`` to each piece's copies in sequence order. Scales to any number of copies."""
    ordered = with_running_totals(placements, ["draw", "sequence_id"], place=F.lit(1))
    group_starts = ordered.groupBy("draw").agg(F.min("place").alias("first"))
    return join_summary(ordered, group_starts, "draw").withColumn(
        "copy_no", F.expr("place - first")
    )


def _assign_partitions(
    pieces: DataFrame, num_partitions: int, partition_pieces: int
) -> DataFrame:
    """Partition by key hash so reruns are deterministic. Hot keys are spread by row id instead."""
    key_counts = pieces.groupBy("draw").count()
    hot_keys = key_counts.where(F.col("count") > partition_pieces // 8)
    partition_key = F.when(F.col("count").isNull(), F.col("draw")).otherwise(
        F.xxhash64("row")
    )
    partition_id = (
        F.pmod(partition_key, F.lit(num_partitions)).cast("int").alias("part")
    )
    return pieces.join(hot_keys, "draw", "left").select(*pieces.columns, partition_id)


@dataclass(frozen=True)
class _PartitionPacker:
    capacity: int
    most_offered: int
    earlier_parts: int
    keeps_apart: bool

    def pack_all(self, pieces: DataFrame, num_partitions: int) -> DataFrame:
        partitioned = pieces.repartitionById(
            min(num_partitions, get_parallelism(pieces.sparkSession)), "part"
        )
        return partitioned.groupBy("part").applyInArrow(
            lambda group: self._pack(group), _PLACEMENT_SCHEMA
        )

    def _pack(self, partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("draw")
        lengths = np.asarray(partition["length"].fill_null(0))
        if lengths.min() < 1 or lengths.max() > self.capacity:
            raise ValueError(f"every piece must hold 1 to {self.capacity} tokens")
        is_copy = ~run_start_mask(np.asarray(partition["draw"])) & self.keeps_apart
        bins = best_fit_decreasing(lengths, self.capacity, is_copy)
        if "sequence_id" in partition.column_names:
            previous_bins = KeyGroups(np.asarray(partition["sequence_id"]))
            if len(previous_bins.keys) <= bins.max():
                bins = previous_bins.spread(np.arange(len(previous_bins.keys)))

        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        by_bin = np.argsort(bins, kind="stable")
        offsets = np.empty(len(bins), np.int64)
        offsets[by_bin] = (
            lengths_to_offsets(lengths[by_bin])[:-1]
            - lengths_to_offsets(bin_loads)[bins[by_bin]]
        )
        max_copies = np.bincount(np.cumsum(~is_copy)).max()
        partition_id = partition["part"][0].as_py()
        lower_bound = max(bin_count_lower_bound(lengths, self.capacity), max_copies)
        columns = {
            "row": partition["row"],
            "draw": partition["draw"],
            "length": lengths,
            "part": np.full(len(bins), partition_id),
            "sequence_id": bins
            + ((self.earlier_parts + partition_id) << _SEQUENCE_BITS),
            "offset": offsets,
            "sequences": np.full(len(bins), len(bin_loads)),
            "lower_bound": np.full(len(bins), lower_bound),
            "offered": self._emptiest(bins, bin_loads)[bins]
            & (len(bin_loads) > lower_bound),
        }
        return pa.table(columns)

    def _emptiest(self, bins: np.ndarray, bin_loads: np.ndarray) -> np.ndarray:
        """Flag non-full bins for repacking, least filled first, up to ``most_offered`` pieces."""
        order = np.argsort(bin_loads, kind="stable")
        selected = np.empty(len(bin_loads), bool)
        selected[order] = np.cumsum(np.bincount(bins)[order]) <= self.most_offered
        return selected & (bin_loads < self.capacity)
