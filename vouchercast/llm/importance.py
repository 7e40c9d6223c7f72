"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log-likelihood ratio under the two models. Adding Gumbel noise and taking the top k samples
without replacement in proportion to the likelihood ratio. Log values are stored as integer
thousandths, so sums are independent of order. N-grams are hashed with
:mod:`vouchercast.llm.prefix_crc` and never materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from vouchercast.llm.prefix_crc import PrefixCrcs, CrcShiftTable
from vouchercast.llm.running_totals import with_running_totals
from vouchercast.llm.staging import checkpoint_to_table
from vouchercast.llm.words import WordSpans, iter_text_chunks, iter_text_slices
from vouchercast.runtime.arrow import aggregate_summaries

LOG_SCALE = 1000

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")
# The relative rank error of an approximate percentile is at most the reciprocal of this value.
_PERCENTILE_ACCURACY = 1000


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hashes space-joined n-grams of ``least`` to ``most`` words into ``buckets`` with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    """

    least: int = 1
    most: int = 2
    buckets: int = 10_000

    def find(
        self, words: WordSpans, shifts: CrcShiftTable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield every n-gram's bucket and the n-gram count per text."""
        in_word = words.content != 0x20
        single_spaced = words.content[1:][in_word[1:] | in_word[:-1]]
        crcs = PrefixCrcs(single_spaced, shifts)
        starts = lengths_to_offsets(words.sizes + 1)
        for length in range(self.least, self.most + 1):
            counts = np.maximum(words.counts - length + 1, 0)
            first_words = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
            yield crcs.crc32(
                starts[first_words], starts[first_words + length] - 1
            ) % self.buckets, counts

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features in the ``text`` column by bucket."""

        def build_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, np.ndarray]]:
            shifts = CrcShiftTable()
            counts = np.zeros(self.buckets, np.int64)
            for chunk in iter_text_chunks(batches):
                for buckets, _ in self.find(
                    WordSpans.split(chunk["text"], _NORMALIZATION_TABLE), shifts
                ):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield "counts", counts

        summaries = aggregate_summaries(docs.select("text"), build_histogram)
        return summaries.get("counts", np.zeros(self.buckets, np.int64))


@dataclass(frozen=True)
class ImportanceWeights:
    """Per-bucket ``gains``: the log ratio of add-one smoothed target to corpus probability."""

    features: NgramFeatureHasher
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        hasher: NgramFeatureHasher = NgramFeatureHasher(),
    ) -> Self:
        """Fit the weights on the full ``text`` of both DataFrames, including duplicate rows.

        A null text has no features. An empty DataFrame is treated as a uniform distribution.
        """
        corpus_counts, target_counts = (hasher.count(df) + 1.0 for df in (docs, target))
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        gains = [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]
        return cls(hasher, np.array(gains))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains.

        Existing columns of these names are replaced. All rows are preserved, including duplicates,
        and texts are never truncated. A null or empty text gets 0 in all three columns. Empty
        input produces empty output.
        """
        hasher = self.features
        broadcast_gains = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shifts = CrcShiftTable()
            for texts in batches:
                for text_slice in iter_text_slices(texts):
                    words = WordSpans.split(texts[text_slice], _NORMALIZATION_TABLE)
                    n_features, weight = np.zeros((2, len(words.counts)), np.int64)
                    for buckets, counts in hasher.find(words, shifts):
                        n_features += counts
                        weight += row_sums(broadcast_gains.value.take(buckets), counts)
                    yield pa.StructArray.from_arrays(
                        [words.counts, n_features, weight], _WEIGHT_COLUMNS
                    )

        schema = ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
        weighted_docs = docs.withColumn(
            "weight", F.arrow_udf(compute_weights, schema)("text")
        )
        return weighted_docs.withColumns(
            {name: F.col("weight")[name] for name in _WEIGHT_COLUMNS}
        )


def resample(
    weighted_docs: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add ``score``, the weight plus Gumbel noise, and a 1-based ``rank`` for the sampled rows.

    The top ``percent`` of rows with at least ``min_words`` words are sampled, rounding down; all
    other rows are kept with a null rank. Ties are broken by ascending ``doc_id``, nulls last.
    Duplicate rows get the same score and consecutive ranks. Existing ``score`` and ``rank``
    columns are replaced. Only rows near or above the cutoff are sorted.
    """
    scored = weighted_docs.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    rows = scored.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")
    )
    rows = checkpoint_to_table(rows, "importance")

    is_eligible = F.col("doc.n_words") >= min_words
    score = F.col("doc.score")
    lower_quantile = max(0.0, 1 - percent / 100 - 2 / _PERCENTILE_ACCURACY)
    approx_cutoff = F.percentile_approx(score, lower_quantile, _PERCENTILE_ACCURACY)
    n_eligible, min_score = (
        rows.where(is_eligible).agg(F.count("*"), approx_cutoff).first()
    )
    is_candidate = (is_eligible & (score >= F.lit(min_score))).eqNullSafe(True)

    order = [score.desc(), F.col("doc.doc_id").asc_nulls_last(), "row"]
    ranked = with_running_totals(rows.where(is_candidate), order, ahead=F.lit(1))
    rank = F.when(
        F.col("ahead") < n_eligible * percent // 100, F.col("ahead") + 1
    ).alias("rank")
    all_rows = ranked.unionByName(rows.where(~is_candidate), allowMissingColumns=True)
    return all_rows.select("doc.*", rank)


def _gumbel_noise(seed: int) -> Column:
    """Derive deterministic noise from the SHA-256 of ``<seed>:<doc_id>``, with null ids as ""."""
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    uniform = (
        F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
