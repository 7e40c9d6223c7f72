"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), with no pruning.

Tokens are the words of a text with A-Z lower-cased, plus one end token. Each order is stored in one
:mod:`vouchercast.llm.hash_arrays` table and counted in one pass, highest order first. Kneser-Ney
needs the number of *distinct* longer n-grams that extend each shorter one. An n-gram that occurs
``c`` times contributes ``1 / c`` per occurrence, so these distinct counts reduce to plain sums.
They are pre-aggregated before every shuffle, so no task collects all successors of a frequent word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import KeyGroups, lengths_to_offsets, row_sums
from vouchercast.llm.census import BLOCK_BYTES
from vouchercast.llm.hash_arrays import ENTRY_SCHEMA, BucketedCountTable
from vouchercast.llm.staging import choose_task_count, total_text_bytes
from vouchercast.llm.words import (
    WordSpans,
    combine_hashes,
    iter_text_chunks,
    iter_text_slices,
)
from vouchercast.runtime.workspace import new_workspace_folder

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Columns per n-gram: its occurrence count and its continuation count (distinct predecessors); then,
# as a context, the sum of its successors' counts and how many have a count of 1, 2 and 3+. The
# highest order stores only the first column, which also serves as its count.
_OCCURRENCES = 0
_COUNT = 1
_FOLLOWERS = slice(2, 6)
_TABLE_WIDTH = 6
_BEGIN, _END = combine_hashes(np.array([1, 2], np.uint64), np.uint64(0x20))
_CHUNK_BYTES = 2 << 20
_STAT_COLUMNS = ("occurrences", "total", "distinct", "ones", "twos", "threes", "fours")
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class _NgramHashes:
    """Hashes of the n-grams ending at each token, and of their contexts, indexed by order."""

    def __init__(self, texts: pa.Array, order: int):
        words = WordSpans.split(pc.ascii_lower(texts))
        tokens = np.insert(words.hashes(), lengths_to_offsets(words.counts)[1:], _END)
        self.counts = words.counts + 1
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.ending = [tokens]
        while len(self.ending) < order:
            self.ending.append(
                combine_hashes(self.before(self.ending[-1], _BEGIN), tokens)
            )

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.firsts] = fill_value
        return shifted


@dataclass(frozen=True)
class _NgramTable:
    """The count table for one n-gram order, with its aggregate statistics."""

    table: BucketedCountTable
    totals: dict[str, int]

    @cached_property
    def discounts(self) -> np.ndarray:
        count_of_counts = np.array(
            [self.totals[name] for name in _STAT_COLUMNS[3:]], float
        )
        if count_of_counts.all():
            counts = np.arange(1, 4)
            ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            discounts = (
                counts
                - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
            )
            if (discounts > 0).all():
                return np.append(0, discounts)
        return np.array(FALLBACK_DISCOUNTS)

    @property
    def as_followers(self) -> np.ndarray:
        """Successor statistics (the ``_FOLLOWERS`` columns) for the empty context."""
        total, distinct, ones, twos = (self.totals[name] for name in _STAT_COLUMNS[1:5])
        return np.array([[total, ones, twos, distinct - ones - twos]])

    def counts_in(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, min(_COUNT, self.table.width - 1)]

    def discounted(self, rows: np.ndarray) -> np.ndarray:
        counts = self.counts_in(rows)
        return counts - self.discounts.take(counts, mode="clip")

    def weights(self, successor_stats: np.ndarray) -> list[np.ndarray]:
        """Return each context's normalizer for discounted counts and its backoff weight."""
        totals = successor_stats[:, 0]
        normalizer = (totals > 0) / np.maximum(totals, 1)
        discount_mass = sum(
            self.discounts[count] * successor_stats[:, count] for count in (1, 2, 3)
        )
        return [normalizer, np.where(totals > 0, discount_mass * normalizer, 1.0)]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: the table location and aggregate statistics for each order, lowest first."""

    orders: tuple[_NgramTable, ...]

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> Self:
        """Count all n-grams in the ``text`` column. A null text counts as a single end token.

        Duplicate rows are each counted. A model fitted on empty input treats every token as unknown.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        orders = ()
        bucket_bits = (
            choose_task_count(spark, total_text_bytes(texts), BLOCK_BYTES) - 1
        ).bit_length()
        for n in range(order, 0, -1):
            width = _TABLE_WIDTH if orders else 1
            table = BucketedCountTable(
                new_workspace_folder(spark, f"{n}-grams").path, bucket_bits, width
            )
            entries = _build_count_entries(
                texts, n, table, orders[0] if orders else None
            )
            stats = table.write(
                entries,
                _compute_table_stats,
                ", ".join(f"`{name}` long" for name in _STAT_COLUMNS),
            )
            totals = stats.agg(
                *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
            ).first()
            orders = (_NgramTable(table, totals.asDict()), *orders)
        return cls(orders)

    @property
    def train_tokens(self) -> int:
        """Number of tokens in the training corpus."""
        return self.orders[0].totals["occurrences"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each text, and its ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a unigram
        baseline with add-0.5 smoothing. Existing columns with these names are replaced. All
        out-of-vocabulary words map to a single unknown token. A null or empty text is scored on its
        end token alone, and long texts are not truncated. Duplicate rows are each scored, and empty
        input gives empty output.
        """
        readers = [
            ngram_table.table.reader(docs.sparkSession) for ngram_table in self.orders
        ]

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk_slice in iter_text_slices(texts, _CHUNK_BYTES):
                    yield self._score_texts(texts[chunk_slice], readers)

        result = F.col("score")
        fields = {
            name: result[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        perplexity = F.pow(F.lit(10.0), -result["score"] / result["n_tokens"])
        scored = docs.withColumn(
            "score", F.arrow_udf(score_batches, _SCORE_SCHEMA)("text")
        )
        return scored.withColumns({**fields, "perplexity": perplexity})

    def _terms(self, order_index: int, rows: np.ndarray) -> list[np.ndarray]:
        """Return discounted counts, context weights and, for unigrams, occurrence counts."""
        terms = [self.orders[order_index].discounted(rows)]
        if order_index + 1 < len(self.orders):
            terms += self.orders[order_index + 1].weights(rows[:, _FOLLOWERS])
        return terms if order_index else [*terms, rows[:, _OCCURRENCES]]

    def _score_texts(self, texts: pa.Array, readers: list) -> pa.StructArray:
        ngrams = _NgramHashes(texts, len(self.orders))
        unigrams = self.orders[0]
        vocab_size = unigrams.totals["distinct"] + 1
        probabilities, (normalizer, backoff) = 1 / vocab_size, unigrams.weights(
            unigrams.as_followers
        )
        for order_index, (lookup, hashes) in enumerate(
            zip(readers, ngrams.ending, strict=True)
        ):
            discounted, *extra_terms = lookup(
                np.append(hashes, _BEGIN), partial(self._terms, order_index)
            ).T
            probabilities = normalizer * discounted[:-1] + backoff * probabilities
            if order_index == 0:
                unigram_counts = extra_terms.pop()[:-1]
            if extra_terms:
                normalizer, backoff = (
                    ngrams.before(weight[:-1], weight[-1]) for weight in extra_terms
                )
        baseline_probs = (unigram_counts + 0.5) / (self.train_tokens + 0.5 * vocab_size)
        token_metrics = (
            unigram_counts > 0,
            np.log10(baseline_probs),
            np.log10(probabilities),
        )
        sums = (row_sums(values, ngrams.counts) for values in token_metrics)
        names = ["n_tokens", "n_known", "base_score", "score"]
        return pa.StructArray.from_arrays([ngrams.counts, *sums], names)


def _build_count_entries(
    texts: DataFrame,
    n: int,
    table: BucketedCountTable,
    higher_order: _NgramTable | None,
) -> DataFrame:
    """Pre-aggregate, per chunk, the n-gram occurrences' contributions to the table columns."""
    lookup = higher_order and higher_order.table.reader(texts.sparkSession)

    def get_occurrences_and_counts(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, _OCCURRENCES], higher_order.counts_in(rows)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ngrams = _NgramHashes(chunk["text"], n + bool(higher_order))
            if higher_order:
                yield table.entries(
                    *_lower_order_contributions(
                        ngrams, *lookup(ngrams.ending[n], get_occurrences_and_counts).T
                    )
                )
            else:
                groups = KeyGroups(ngrams.ending[-1])
                yield table.entries(groups.keys, groups.sizes[:, None])

    return texts.mapInArrow(count_ngrams, ENTRY_SCHEMA)


def _lower_order_contributions(
    ngrams: _NgramHashes, occurrences: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate the (n-1)-gram columns from the counts of the n-gram ending at each token."""
    # Append a sentinel hash for the context of each text's first token.
    groups = KeyGroups(np.append(ngrams.ending[-2], _BEGIN))
    n_keys = len(groups.keys)
    weights = 1 / occurrences
    group_ids = groups.spread(np.arange(n_keys))
    suffix_ids = group_ids[:-1]
    context_ids = ngrams.before(group_ids[:-1], group_ids[-1])
    flat_indices = _TABLE_WIDTH * context_ids + _FOLLOWERS.start + np.minimum(counts, 3)
    sums = np.bincount(flat_indices, weights, _TABLE_WIDTH * n_keys).reshape(
        n_keys, _TABLE_WIDTH
    )
    sums[:, _OCCURRENCES] = np.bincount(suffix_ids, minlength=n_keys)
    sums[:, _COUNT] = np.bincount(suffix_ids, weights, n_keys)
    sums[:, _FOLLOWERS.start] = np.bincount(context_ids, counts * weights, n_keys)
    return groups.keys, sums


def _compute_table_stats(rows: np.ndarray) -> dict[str, int]:
    counts = rows[:, min(_COUNT, rows.shape[1] - 1)]
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)
    stats = [
        rows[:, _OCCURRENCES].sum(),
        counts.sum(),
        count_of_counts[1:].sum(),
        *count_of_counts[1:5],
    ]
    return dict(zip(_STAT_COLUMNS, map(int, stats), strict=True))
