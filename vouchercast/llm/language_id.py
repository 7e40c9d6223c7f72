"""Tell the language of each text with a :class:`~vouchercast.llm.byte_network.ByteNetwork`.

A text is cut into windows of a fixed length, which overlap so that the widest filter meets every
run of bytes. All windows are classified, and vote with their number of letters. The network learns
from a bounded sample of windows, in which every language has the same allowance.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.functions.values import hash_uniform
from vouchercast.llm.arrays import (
    from_binary_array,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_binary_array,
)
from vouchercast.llm.byte_network import PADDING_BYTE, ByteNetwork
from vouchercast.llm.words import iter_text_chunks, iter_text_slices
from vouchercast.runtime.frames import create_small_dataframe

UNDETERMINED = "und"
# A column with more distinct labels than this cannot hold languages, so it raises an error.
MAX_LANGUAGES = 10_000

_CHUNK_BYTES = 1 << 19
# Fraction of training windows that are truncated to mimic short texts and trailing windows.
_TRUNCATION_RATE = 0.25
_MIN_TRUNCATED_BYTES = 8


@dataclass(frozen=True)
class LanguageIdConfig:
    """Network architecture and training hyperparameters.

    Training uses at most ``max_windows`` distinct windows, with at most ``windows_per_text`` evenly
    spaced windows from each text. The training task therefore holds at most
    ``max_windows * window_bytes`` bytes. Increase ``filters`` and ``steps`` when training on
    hundreds of languages.
    """

    window_bytes: int = 128
    depth: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 24
    max_windows: int = 64_000
    windows_per_text: int = 8
    steps: int = 1_200
    batch_windows: int = 32
    learning_rate: float = 0.02

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows and their count per text. Texts without letters have none."""
        valid_texts = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), texts, ""
        ).fill_null("")
        content, lengths = from_binary_array(valid_texts, np.uint8)
        overlap = max(self.widths) - 1
        stride = self.window_bytes - overlap
        counts = np.where(
            lengths > 0, np.maximum(-((overlap - lengths) // stride), 1), 0
        )
        spans = np.where(lengths > 0, counts * stride + overlap, 0)
        run_lengths = np.column_stack([lengths, spans - lengths]).ravel()
        padded = np.full(spans.sum() + self.window_bytes, PADDING_BYTE, np.uint8)
        padded[: spans.sum()][
            np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        ] = content
        starts = (np.cumsum(spans) - spans)[
            lengths_to_row_indices(counts)
        ] + stride * concat_ranges(0, counts)
        return sliding_window_view(padded, self.window_bytes)[starts], counts

    def train(
        self, windows: np.ndarray, labels: np.ndarray, n_classes: int
    ) -> ByteNetwork:
        """Train a network, sampling each class in proportion to the square root of its size."""
        rng = np.random.default_rng(0)
        sample_weights = np.bincount(labels)[labels] ** -0.5
        shape = self.steps, self.batch_windows
        batch_indices = rng.choice(
            len(labels), shape, p=sample_weights / sample_weights.sum()
        )
        lengths = rng.integers(
            min(_MIN_TRUNCATED_BYTES, self.window_bytes), self.window_bytes + 1, shape
        )
        lengths[rng.random(shape) >= _TRUNCATION_RATE] = self.window_bytes
        learning_rates = np.linspace(self.learning_rate, 0, self.steps, endpoint=False)

        def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            for indices, batch_lengths, lr in zip(
                batch_indices, lengths, learning_rates, strict=True
            ):
                batch = windows[indices]
                batch[np.arange(self.window_bytes) >= batch_lengths[:, None]] = (
                    PADDING_BYTE
                )
                yield batch, labels[indices], lr

        network = ByteNetwork.random(n_classes, self.depth, self.widths, self.filters)
        network.learn(iter_batches())
        return network


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier: the network and its language labels in ascending order."""

    design: LanguageIdConfig
    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
    ) -> Self:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Sampling is based on text hashes, so it is independent of row order and partitioning.
        Duplicate texts count only once.
        """
        rows = labelled_docs.select("text", "lang").where(F.isnotnull("lang"))
        lang_counts = dict(
            sorted(rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES:,} different values")
        lang_names = list(lang_counts)

        def train_network(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([("label", "ascending"), ("window", "ascending")])
            windows = from_binary_array(sample["window"], np.uint8)[0].reshape(
                len(sample), -1
            )
            classes, labels = np.unique(sample["label"], return_inverse=True)
            weights = pickle.dumps(vars(config.train(windows, labels, len(classes))))
            return pa.table(
                {"languages": [[lang_names[i] for i in classes]], "weights": [weights]}
            )

        sample = (
            _sample_training_windows(rows, lang_counts, config)
            .withColumn("trainer", F.lit(0))
            .groupBy("trainer")
        )
        trained = sample.applyInArrow(
            train_network, "languages array<string>, weights binary"
        ).collect()
        for languages, weights in trained:
            return cls(config, tuple(languages), ByteNetwork(**pickle.loads(weights)))
        return cls(config, (), None)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, the predicted language's share of the votes.

        Predictions depend only on the text, which is not truncated. Null texts and texts without
        letters are ``UNDETERMINED`` with a score of 0, as are all texts if there was no training
        data. Ties go to the first language in sort order. Duplicate rows get the same prediction,
        and empty input gives empty output.
        """

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk_slice in iter_text_slices(texts, _CHUNK_BYTES):
                    yield self.identify(texts[chunk_slice])

        prediction = F.arrow_udf(predict_batches, "lang_pred string, score double")(
            "text"
        )
        fields = {name: F.col("score")[name] for name in ("lang_pred", "score")}
        return docs.withColumn("score", prediction).withColumns(fields)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text in an array; see :meth:`predict`."""
        votes = np.zeros((1 + len(self.languages), len(texts)))
        if self.network:
            windows, counts = self.design.windows(texts)
            is_letter = ((windows | 0x20) - np.uint8(ord("a")) < 26) | (windows >= 0x80)
            letter_counts = np.count_nonzero(
                is_letter & (windows != PADDING_BYTE), axis=1
            )
            weighted_probs = self.network.probabilities(windows).T * letter_counts
            votes[1:] = [row_sums(lang_probs, counts) for lang_probs in weighted_probs]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=0)
        )
        scores = votes.max(axis=0) / np.maximum(votes.sum(axis=0), np.finfo(float).tiny)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def _sample_training_windows(
    rows: DataFrame, lang_counts: dict[str, int], config: LanguageIdConfig
) -> DataFrame:
    """Sample distinct windows up to each language's quota, returning ``label`` and ``window``."""
    quota = max(1, config.max_windows // max(1, len(lang_counts)))
    # Sample enough texts even if each has one window. The margin helps small quotas get filled.
    fractions = [
        (lang, i, (quota + 50) / count)
        for i, (lang, count) in enumerate(lang_counts.items())
    ]
    fractions = create_small_dataframe(
        rows.sparkSession, fractions, "lang string, label int, share double"
    )
    sampled = rows.join(F.broadcast(fractions), "lang")
    sampled = sampled.where(hash_uniform("language sample", "text") < F.col("share"))

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            windows, counts = config.windows(chunk["text"])
            row_indices = lengths_to_row_indices(counts)
            max_per_text = config.windows_per_text
            keep_mask = (
                concat_ranges(0, counts) * max_per_text % counts[row_indices]
                < max_per_text
            )
            packed = to_binary_array(windows[keep_mask], np.ones(keep_mask.sum(), int))
            yield pa.record_batch(
                {"label": chunk["label"].take(row_indices[keep_mask]), "window": packed}
            )

    windows = (
        sampled.select("label", "text")
        .mapInArrow(extract_windows, "label int, window binary")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("window"), "window")
    )
    return (
        windows.withColumn("place", row_number)
        .where(F.col("place") <= quota)
        .drop("place")
    )
