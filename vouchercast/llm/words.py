"""Vectorized word splitting and hashing for text columns, avoiding a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vouchercast.llm.arrays import (
    iter_chunk_slices,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LANE_BYTES = 8
_LONG_WORD_BYTES = 32
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that each cover about ``chunk_bytes`` bytes of text."""
    return iter_chunk_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, chunk_bytes
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-task memory use."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], chunk_bytes)
    )


@dataclass(frozen=True)
class WordSpans:
    """The ``WORD_PATTERN`` matches in a batch of texts, stored as byte ranges into one buffer."""

    content: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ) -> Self:
        """Split each text into words, after applying the optional byte ``translation`` table."""
        delimited = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "", " "
        )
        content, lengths = from_binary_array(delimited, np.uint8)
        padded = b"".join((content, b" " * _LANE_BYTES))
        content = np.frombuffer(
            padded.translate(translation) if translation else padded, np.uint8
        )
        in_word = (content != 0x20) & (content - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        counts = np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
        return cls(content, starts, boundaries[1::2] - boundaries[::2], counts)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
        return cls.split(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)

    def hashes(self) -> np.ndarray:
        """Hash every word to 64 bits, eight bytes at a time."""
        lanes = np.ndarray(
            len(self.content) - _LANE_BYTES + 1, "<u8", self.content, strides=1
        )

        def read_lane(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return lanes[starts] & _LANE_MASKS.take(sizes, mode="clip")

        hashes = combine_hashes(
            self.sizes.view(np.uint64), read_lane(self.starts, self.sizes)
        )
        long_words = np.flatnonzero(self.sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            remaining = self.sizes[long_words] - offset
            hashes[long_words] = combine_hashes(
                hashes[long_words],
                read_lane(self.starts[long_words] + offset, remaining),
            )
            long_words = long_words[remaining > _LANE_BYTES]
        for word_index, start, size in zip(
            long_words, self.starts[long_words], self.sizes[long_words], strict=True
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.content[start : start + size]
            )
        return hashes

    def stems(self, size: int) -> Self:
        """Truncate every word to at most ``size`` bytes."""
        return replace(self, sizes=np.minimum(self.sizes, size))

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        sizes = self.sizes[indices]
        return to_binary_array(
            self.content[concat_ranges(self.starts[indices], sizes)], sizes
        ).view(pa.string())

    def joined(self, keep_mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        starts = self.starts[keep_mask]
        sizes = self.sizes[keep_mask] + 1
        counts = row_sums(keep_mask, self.counts)
        last_word_indices = lengths_to_offsets(counts)[1:][counts > 0] - 1
        sizes[last_word_indices] -= 1
        content = self.content.copy()
        content[self.starts + self.sizes] = 0x20
        return to_binary_array(
            content[concat_ranges(starts, sizes)], row_sums(sizes, counts)
        ).view(pa.string())


def windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word sliding window and the window count per text."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        # Word hashes are already well mixed, so a weighted sum suffices until the final mix.
        combined = hashes[:-step] * (
            combine_hashes(np.array([current_width], np.uint64), _GOLDEN) | 3
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    window_counts = np.maximum(counts - width + 1, 0)
    run_lengths = np.column_stack([window_counts, counts - window_counts]).ravel()
    within_text = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return combine_hashes(hashes[within_text[: len(hashes)]], _GOLDEN), window_counts


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, or
    none if it has no words.
    """
    words = WordSpans.split(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(lengths_to_offsets(words.counts)[1:], pad_counts), 0
    )
    shingles, counts = windows(padded, words.counts + pad_counts, width)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], row_sums(distinct_mask, counts)
