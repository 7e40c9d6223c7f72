"""Tokenize texts with a Hugging Face ``tokenizers`` file, caching the token ids of each word."""

import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vouchercast.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from vouchercast.llm.words import WordSpans, iter_text_chunks
from vouchercast.runtime.folders import Location

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_SLOTS = 1 << 22
_MAX_CACHED_IDS = 1 << 24
_WORDS_PER_CALL = 64
# Per-word encoding is enabled only if it matches whole-text encoding on this probe.
_PROBE_TEXT = " It's 2 words,\ttwo  lines.\n\nÉté\r\n(end) "

# The input rows, their concatenated token ids, and the token count per row.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under the ``TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return an executor-side function that tokenizes each ``text`` and appends ``end_id``.

    No other special tokens are added. A null or empty text produces only ``end_id``.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"file": Location(spark, tokenizer_path).read_bytes()}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache.
        encoder = tokenizer_broadcast.value.setdefault(
            "encoder", CachedEncoder(tokenizer_broadcast.value["file"])
        )
        for chunk in iter_text_chunks(batches):
            ids, counts = encoder.encode(chunk["text"])
            yield chunk, np.insert(
                ids, lengths_to_offsets(counts)[1:], end_id
            ), counts + 1

    return encode_batches


class CachedEncoder:
    """A tokenizer with a fixed-size cache of token ids per word."""

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        if self._tokenizer is None:
            self._open()
        if self._by_word:
            return self._encode_by_word(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _open(self) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._by_word = np.array_equal(probe_ids, self._encode_each([_PROBE_TEXT])[0])

    def _forget(self) -> None:
        slot_dtype = [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        self._slots = np.zeros(_CACHE_SLOTS, slot_dtype)
        self._ids, self._used = np.empty(_MAX_CACHED_IDS, TOKEN_ID_DTYPE), 0

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _MAX_CACHED_IDS * 0.9:
            self._forget()
        words = _split_trailing_punctuation(WordSpans.split(texts))
        hashes = words.hashes()
        entries = self._slots.take((hashes & _CACHE_SLOTS - 1).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        miss_groups = KeyGroups(hashes[misses])
        entries[misses] = miss_groups.spread(
            self._learn(miss_groups.keys, words.strings(misses[miss_groups.examples]))
        )
        counts = entries["count"].copy()
        return self._ids.take(concat_ranges(entries["start"], counts)), row_sums(
            counts, words.counts
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Encode uncached words, add them to the cache and return their cache entries."""
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"] = hashes
        use_fast_path = np.asarray(pc.utf8_is_alpha(words)) & self._ends_word.any()
        for mask, encode in (use_fast_path, self._encode_plain_words), (
            ~use_fast_path,
            self._encode_words,
        ):
            ids, counts = encode(words.filter(mask).to_pylist())
            offsets = self._used + lengths_to_offsets(counts)
            if offsets[-1] > len(self._ids):
                self._ids = np.resize(self._ids, offsets[-1])
            self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
            entries["start"][mask], entries["count"][mask] = offsets[:-1], counts
        self._slots[hashes & _CACHE_SLOTS - 1] = entries
        return entries

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as joined text (twice as fast), then split on end-of-word tokens."""
        ids, _ = self._encode_each(list(map(" ".join, batched(words, _WORDS_PER_CALL))))
        counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, counts) if len(counts) == len(words) else self._encode_words(words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], [np.empty(0, np.int64)]
        for word_batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(word_batch))
            )
        return np.array(ids, TOKEN_ID_DTYPE), np.concatenate(counts)


def _split_trailing_punctuation(words: WordSpans) -> WordSpans:
    """Split off a trailing comma or period after an ASCII letter, so the word is cached only once."""
    last_offsets = words.starts + words.sizes - 1
    last_byte = words.content.take(last_offsets)
    prev_byte = words.content.take(last_offsets - 1) | 0x20
    needs_split = (
        ((last_byte == ord(",")) | (last_byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    insert_indices = np.flatnonzero(needs_split) + 1
    return replace(
        words,
        starts=np.insert(words.starts, insert_indices, last_offsets[needs_split]),
        sizes=np.insert(words.sizes - needs_split, insert_indices, 1),
        counts=words.counts + row_sums(needs_split, words.counts),
    )
