"""Deduplicate passages that occur in an earlier document, using prefix doubling.

A window of words can only be repeated if both of its halves are, so only the first round examines
all windows. Each later round hashes a window from the hashes of its two halves, as in Karp, Miller
and Rosenberg (1972), and considers only windows whose halves both occur in another document. Rounds
continue until no candidates remain. Texts are read only for the first round and the final removal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import (
    KeyGroups,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from vouchercast.llm.census import HASHES_PER_BLOCK, HashAggregator, prepare_text_rows
from vouchercast.llm.staging import checkpoint_to_table, choose_task_count
from vouchercast.llm.words import WordSpans, combine_hashes, iter_text_slices, windows
from vouchercast.runtime.frames import union_all

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LEVEL_SCHEMA = f"doc_id long, text_hash long, removed {_SPANS_TYPE}, candidates long, starts binary, names binary"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Returns every row, with ``text`` set to the remaining words joined by single spaces. Adds or
    replaces ``n_words``, ``n_removed``, ``removed`` and ``longest_repeat`` (see
    :func:`find_repeated_passages`). Windows are matched against the original texts, before removal.

    Null texts become empty strings. Rows with the same ``doc_id`` are not deduplicated against each
    other. Rows with a null ``doc_id`` cannot be ordered and are excluded from matching. Duplicate
    rows are preserved, long texts are not truncated, and empty input gives empty output.
    """
    repeats = checkpoint_to_table(
        find_repeated_passages(docs, min_words), "repeated-passages"
    )
    # The repeats grow with the corpus, so use a shuffle hash join instead of a broadcast. They are
    # far smaller than the texts in each partition, so the texts can be streamed without a sort.
    left = docs.alias("doc")
    right = repeats.hint("shuffle_hash").alias("found")
    join_condition = F.expr(
        "doc.doc_id = found.doc_id AND xxhash64(doc.text) = found.text_hash"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    joined = left.join(right, join_condition, "left").select(
        F.struct("doc.*").alias("doc"),
        remove_spans_udf("doc.text", "found.removed").alias("cut"),
        F.coalesce("found.removed", F.array().cast(_SPANS_TYPE)).alias("removed"),
        F.coalesce("found.longest_repeat", F.lit(0)).alias("longest_repeat"),
    )
    added_columns = ["cut.*", "removed", "longest_repeat"]
    passthrough_columns = docs.drop(*joined.select(*added_columns).columns).columns
    return joined.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return one row per document sharing at least ``min_words`` consecutive words with another.

    Rows are keyed by ``doc_id`` and ``text_hash`` (xxhash64). ``removed`` lists the word ranges, end
    exclusive, that also occur under a smaller ``doc_id``. ``longest_repeat`` is the length of the
    longest shared passage, rounded down to ``min_words`` times a power of two. Windows are compared
    by 64-bit hashes.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    df, num_blocks = prepare_text_rows(docs.where("doc_id IS NOT NULL"))
    current_round = _DoublingRound(math.ceil(min_words / 2), min_words)
    round_results = []
    while True:
        repeats = checkpoint_to_table(
            current_round.run(df, num_blocks), f"repeats-{current_round.words}"
        )
        round_results.append(repeats.withColumn("words", F.lit(current_round.words)))
        num_candidates = repeats.agg(F.sum("candidates")).first()[0]
        if not num_candidates:
            break
        df = repeats.where("candidates > 0").drop("removed")
        current_round = current_round.next()
        num_blocks = choose_task_count(spark, num_candidates, HASHES_PER_BLOCK)
    return (
        union_all(round_results)
        .where(F.col("words") >= min_words)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.min_by("removed", "words").alias("removed"),
            F.max("words").alias("longest_repeat"),
        )
    )


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's candidate windows, sorted by row and start offset. ``names`` holds their hashes."""

    rows: np.ndarray
    starts: np.ndarray
    names: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return type(self)(self.rows[mask], self.starts[mask], self.names[mask])

    def extended(self, step: int) -> Self:
        """Merge each window with the candidate ``step`` words later, dropping unpaired windows."""
        positions = self.rows.astype(np.int64) << 32 | self.starts
        next_indices = np.searchsorted(positions, positions + step)
        has_pair = positions.take(next_indices, mode="clip") == positions + step
        hashes = combine_hashes(
            self.names[has_pair], self.names[next_indices[has_pair]]
        )
        return type(self)(self.rows[has_pair], self.starts[has_pair], hashes)

    def spans(self, window_size: int, n_rows: int) -> pa.ListArray:
        """Merge overlapping or adjacent windows into word ranges for each row."""
        is_span_start = run_start_mask(self.rows)
        is_span_start[1:] |= np.diff(self.starts) > window_size
        bounds = [
            self.starts[is_span_start],
            self.starts[np.roll(is_span_start, -1)] + window_size,
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return to_list_array(
            spans, np.bincount(self.rows[is_span_start], minlength=n_rows)
        )


@dataclass(frozen=True)
class _DoublingRound:
    """A round that finds repeated windows of length ``words`` and builds the next candidates."""

    words: int
    min_words: int

    @property
    def decides(self) -> bool:
        return self.words == self.min_words

    def next(self) -> Self:
        window_size = self.min_words if self.words < self.min_words else 2 * self.words
        return type(self)(window_size, self.min_words)

    def run(self, df: DataFrame, num_blocks: int) -> DataFrame:
        if self.decides:
            aggregator = HashAggregator(
                num_blocks, np.minimum, value_type=(np.int64, 2)
            )
        elif self.words < self.min_words:
            # A hash collision in this round only adds a candidate, so 32-bit keys are sufficient.
            aggregator = HashAggregator(num_blocks, key_type=np.uint32)
        else:
            aggregator = HashAggregator(num_blocks)
        return aggregator.run(df, self._ask, self._extend, _LEVEL_SCHEMA)

    def _candidates(self, block: pa.Table) -> _CandidateWindows:
        if "text" in block.column_names:
            words = WordSpans.split(block["text"])
            hashes, counts = windows(words.hashes(), words.counts, self.words)
            return _CandidateWindows(
                lengths_to_row_indices(counts),
                concat_ranges(0, counts).astype(np.int32),
                hashes,
            )
        hashes, counts = from_binary_array(block["names"], np.uint64)
        return _CandidateWindows(
            lengths_to_row_indices(counts),
            from_binary_array(block["starts"], np.int32)[0],
            hashes,
        )

    def _ask(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._candidates(block)
        groups = KeyGroups(candidates.names)
        doc_ids = np.asarray(block["doc_id"])[candidates.rows]
        min_ids = groups.reduce(np.minimum, doc_ids)
        max_ids = groups.reduce(np.maximum, doc_ids)
        # Bitwise NOT reverses the order, so a single min aggregation also yields the maximum ID.
        return groups.keys, (
            np.column_stack([min_ids, ~max_ids])
            if self.decides
            else 1 + (min_ids != max_ids)
        )

    def _extend(self, block: pa.Table, aggregates: np.ndarray) -> pa.Table:
        candidates = self._candidates(block)
        aggregates = KeyGroups(candidates.names).spread(aggregates)
        if self.decides:
            is_repeated = aggregates[:, 0] != ~aggregates[:, 1]
            seen_before = (
                aggregates[:, 0] < np.asarray(block["doc_id"])[candidates.rows]
            )
        else:
            is_repeated = aggregates > 1
            seen_before = np.zeros(len(aggregates), bool)
        repeats = candidates.where(is_repeated)
        next_candidates = repeats.extended(self.next().words - self.words)
        counts = np.bincount(next_candidates.rows, minlength=len(block))
        columns = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "removed": candidates.where(seen_before).spans(self.words, len(block)),
            "candidates": counts,
            "starts": to_binary_array(next_candidates.starts, counts),
            "names": to_binary_array(next_candidates.names, counts),
        }
        return pa.table(columns).take(repeats.rows[run_start_mask(repeats.rows)])


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, removed in batches:
        for row_slice in iter_text_slices(texts):
            words = WordSpans.split(texts[row_slice])
            spans = removed[row_slice].flatten()
            row_indices = lengths_to_row_indices(
                np.asarray(pc.list_value_length(removed[row_slice]).fill_null(0))
            )
            starts = np.asarray(spans.field("start"))
            ends = np.asarray(spans.field("end"))
            keep_mask = np.ones(len(words.starts), bool)
            keep_mask[
                concat_ranges(
                    lengths_to_offsets(words.counts)[row_indices] + starts,
                    ends - starts,
                )
            ] = False
            n_removed = np.bincount(
                row_indices, ends - starts, len(words.counts)
            ).astype(np.int64)
            fields = [words.joined(keep_mask), words.counts, n_removed]
            yield pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
