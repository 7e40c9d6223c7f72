"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features are 64-bit hashes of unigrams, bigrams, skip-bigrams and word prefixes. Spark computes their
document frequency per class and selects those overrepresented in toxic texts. Selected features are
hashed into ``COORDINATES`` buckets, so at most 32 MB is collected or broadcast regardless of their
number. A single task then trains FTRL on the vectorized sample; averaging per-shard states would
dilute a rare term's signal by the number of shards. The L1 penalty makes the model sparse, and the
task returns only the nonzero weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.values import hash_uniform
from vouchercast.llm.arrays import (
    KeyGroups,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_binary_array,
)
from vouchercast.llm.staging import checkpoint_to_table, total_text_bytes
from vouchercast.llm.words import (
    WordSpans,
    combine_hashes,
    iter_text_chunks,
    iter_text_slices,
)

STEM_BYTES = (4, 6)
MIN_TOXIC_TEXTS = 2
COORDINATES = 1 << 22

# Offsets of the 5-bit hash slices that each set one bit in the coordinate's Bloom filter.
_BLOOM_HASH_SHIFTS = (32, 40, 48)
# Each task buffers about this many hashes, then pre-aggregates them before the shuffle.
_COUNTS_PER_MERGE = 1 << 22


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings for the classifier.

    Training uses at most ``max_rows`` labelled documents and about ``max_bytes`` of text, sampled by
    id hash. A feature is selected if it occurs in at least two toxic texts and is over ``lift``
    times as frequent in toxic as in clean texts. The last four fields are FTRL hyperparameters.
    """

    max_rows: int = 200_000
    max_bytes: int = 2 << 30
    lift: float = 3.0
    epochs: int = 6
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve the proximal step with per-coordinate learning rates, soft-thresholding at ``l1``.

        The last coordinate is the bias, which is exempt from the L1 penalty.
        """
        thresholded = z - np.minimum(np.maximum(z, -self.l1), self.l1)
        thresholded[-1] = z[-1]
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state``, whose two rows are FTRL's ``z`` and ``n``, in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True)
class FeatureSet:
    """The sorted coordinates (hash buckets) of a set of features, each with a 32-bit Bloom filter.

    The filter rejects nearly all other features that collide on the same coordinate.
    """

    coordinates: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, features: DataFrame) -> Self:
        """Build the set from a ``hash`` column of any size by aggregating per coordinate."""
        bloom_bits_sql = " | ".join(
            f"shiftleft(1, int(hash >> {shift} & 31))" for shift in _BLOOM_HASH_SHIFTS
        )
        by_coordinate = features.groupBy(
            F.expr(f"int(hash & {COORDINATES - 1}) AS coordinate")
        )
        mask_table = (
            by_coordinate.agg(F.expr(f"bit_or({bloom_bits_sql})"))
            .toArrow()
            .sort_by("coordinate")
        )
        return cls(
            *(np.asarray(column).view(np.uint32) for column in mask_table.columns)
        )

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes and their indices into ``coordinates``."""
        coordinates = (hashes & COORDINATES - 1).view(np.int64)
        candidates = np.flatnonzero(self._used.take(coordinates))
        indices = np.searchsorted(
            self.coordinates, coordinates[candidates].astype(np.uint32)
        )
        bloom_bits = np.bitwise_or.reduce(
            [1 << (hashes[candidates] >> shift & 31) for shift in _BLOOM_HASH_SHIFTS]
        )
        is_match = self.masks[indices] & bloom_bits == bloom_bits
        return candidates[is_match], indices[is_match]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize texts into sparse (row, coordinate index, value) arrays, sorted by row.

        Each value is the square root of the term frequency, with mild text length normalization.
        """
        words = WordSpans.normalised(texts)
        packed_keys = []
        for rows, hashes in _features(words):
            matches, indices = self.locate(hashes)
            packed_keys.append(rows[matches].astype(np.int64) << 32 | indices)
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        rows = unique_keys >> 32
        length_norm = (100 / (words.counts + 50)) ** 0.25
        return rows, unique_keys & 0xFFFFFFFF, np.sqrt(counts) * length_norm[rows]

    @cached_property
    def _used(self) -> np.ndarray:
        is_used = np.zeros(COORDINATES, bool)
        is_used[self.coordinates] = True
        return is_used


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted sparse model: the coordinates with nonzero weights, those weights, and the bias."""

    features: FeatureSet
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that each text is toxic.

        The score depends only on the text, which is never truncated. Null or empty texts are scored
        on the bias alone. Duplicate rows are kept, and empty input produces empty output.
        """
        model_params = (
            self.features.coordinates,
            self.features.masks,
            self.weights,
            self.bias,
        )
        model_broadcast = docs.sparkSession.sparkContext.broadcast(model_params)

        def predict_probabilities(
            text_batches: Iterator[pa.Array],
        ) -> Iterator[pa.Array]:
            coordinates, masks, weights, bias = model_broadcast.value
            features = FeatureSet(coordinates, masks)
            for texts in text_batches:
                for row_slice in iter_text_slices(texts):
                    rows, indices, values = features.find(texts[row_slice])
                    logits = np.bincount(
                        rows, weights[indices] * values, len(texts[row_slice])
                    )
                    yield pa.array(_sigmoid(logits + bias))

        return docs.withColumn(
            "score", F.arrow_udf(predict_probabilities, "double")("text")
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``toxic``).

    Null and unmatched labels are ignored, and conflicting labels resolve to toxic. Documents are
    deduplicated by id, keeping the lexicographically smallest text. With no toxic examples, the
    result is a bias-only model that classifies nothing as toxic.
    """
    labels_df = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
    labels_df = labels_df.agg(F.max("toxic").cast("int").alias("toxic"))
    # Pre-filter so the single task applying the limit receives few rows that it would discard.
    sample_key = hash_uniform("toxicity", "doc_id")
    labels_df = labels_df.where(
        sample_key * labels_df.count() < 2 * config.max_rows + 100
    )
    labels_df = labels_df.orderBy(sample_key, "doc_id").limit(config.max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(labels_df), "doc_id")
    texts = texts.groupBy(F.xxhash64("doc_id").alias("draw"), "toxic")
    sample_df = checkpoint_to_table(
        texts.agg(F.min("text").alias("text")), "labelled-texts"
    )
    sample_df = sample_df.where(
        hash_uniform("bytes", "draw") * total_text_bytes(sample_df) < config.max_bytes
    )

    n_toxic, n_clean = sample_df.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not n_toxic:
        empty = np.empty(0, np.uint32)
        return ToxicityModel(
            FeatureSet(empty, empty), np.empty(0), -math.log(2 * n_clean + 2)
        )
    features = _select_features(sample_df, n_toxic, n_clean, config)
    active_indices, weights, bias = _train_ftrl(
        _vectorize_texts(sample_df, features), len(features.masks), config
    )
    active_features = FeatureSet(
        features.coordinates[active_indices], features.masks[active_indices]
    )
    return ToxicityModel(active_features, weights, bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _features(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes for each feature type."""
    rows = lengths_to_row_indices(words.counts)
    hashes = words.hashes()
    yield rows, hashes
    for gap in (1, 2):
        same_row = rows[gap:] == rows[:-gap]
        yield rows[gap:][same_row], combine_hashes(
            hashes[:-gap], hashes[gap:] + np.uint64(gap)
        )[same_row]
    for size in STEM_BYTES:
        yield rows, words.stems(size).hashes() + np.uint64(size)


def _partial_document_frequencies(
    texts: DataFrame, feature_filter: FeatureSet | None = None
) -> DataFrame:
    """Return partial document frequencies (``texts``) for each feature ``hash``."""

    def aggregate_counts(hashes: list[np.ndarray]) -> pa.RecordBatch:
        unique_hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch({"hash": unique_hashes.view(np.int64), "texts": counts})

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            for rows, hashes in _features(WordSpans.normalised(chunk["text"])):
                matches = (
                    feature_filter.locate(hashes)[0] if feature_filter else slice(None)
                )
                rows = rows[matches].astype(np.uint64)
                hashes = hashes[matches]
                buffer.append(hashes[KeyGroups(combine_hashes(hashes, rows)).examples])
            if sum(map(len, buffer)) >= _COUNTS_PER_MERGE:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    return texts.select("text").mapInArrow(count_features, "hash long, texts long")


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> FeatureSet:
    """Select features by lift. Only features that recur in toxic texts are counted in clean texts."""
    toxic_counts_df = _partial_document_frequencies(
        sample_df.where("toxic = 1")
    ).groupBy("hash")
    toxic_counts_df = toxic_counts_df.agg(F.sum("texts").alias("toxic")).where(
        F.col("toxic") >= MIN_TOXIC_TEXTS
    )
    candidates_df = checkpoint_to_table(toxic_counts_df, "toxic-features")
    clean_counts_df = _partial_document_frequencies(
        sample_df.where("toxic = 0"), FeatureSet.of(candidates_df)
    )
    counts_by_hash = candidates_df.unionByName(
        clean_counts_df, allowMissingColumns=True
    ).groupBy("hash")

    smoothing = 1 / (n_toxic + n_clean)
    rate_toxic = F.sum("toxic") / n_toxic + smoothing
    rate_clean = F.coalesce(F.sum("texts"), F.lit(0)) / max(n_clean, 1) + smoothing
    flagged_df = counts_by_hash.agg(
        (rate_toxic > config.lift * rate_clean).alias("leans")
    )
    return FeatureSet.of(flagged_df.where("leans"))


def _vectorize_texts(sample_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Convert texts to sparse feature vectors, with the bias term as the last feature."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, indices, values = features.find(chunk["text"])
            counts = np.bincount(rows, minlength=len(chunk))
            ends = lengths_to_offsets(counts)[1:]
            indices = to_binary_array(
                np.insert(indices, ends, len(features.masks)), counts + 1
            )
            values = to_binary_array(np.insert(values, ends, 1), counts + 1)
            columns = [chunk["draw"], chunk["toxic"], indices, values]
            yield pa.record_batch(columns, ["draw", "toxic", "features", "values"])

    return sample_df.mapInArrow(
        vectorize, "draw long, toxic int, features binary, values binary"
    )


def _train_ftrl(
    vectors_df: DataFrame, width: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Train FTRL in a single task, reordering the rows each epoch.

    Returns the indices of the coordinates with nonzero weights, those weights, and the bias.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros((2, width + 1))
        for batch in batches:
            features, counts = from_binary_array(batch["features"], np.int64)
            values = from_binary_array(batch["values"], float)[0]
            offsets = lengths_to_offsets(counts).tolist()
            for start, end, label in zip(
                offsets, offsets[1:], batch["toxic"].to_pylist()
            ):
                config.learn(state, features[start:end], values[start:end], label)
        weights = config.weights(*state)
        active_indices = np.append(np.flatnonzero(weights[:-1]), width)
        yield pa.record_batch(
            {"number": active_indices, "weight": weights[active_indices]}
        )

    epochs = F.explode(F.sequence(F.lit(1), F.lit(config.epochs))).alias("epoch")
    training_df = vectors_df.repartition(1).select("*", epochs)
    training_df = training_df.sortWithinPartitions("epoch", F.xxhash64("draw", "epoch"))
    weight_table = training_df.mapInArrow(train, "number long, weight double").toArrow()
    indices, weights = map(np.asarray, weight_table.columns)
    return indices[:-1], weights[:-1], weights[-1]
