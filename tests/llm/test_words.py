"""Compare the vectorised word splitter and its hashes with a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import build_shingles, split_words
from vouchercast.llm.arrays import KeyGroups, iter_chunk_slices
from vouchercast.llm.words import WordSpans, compute_shingle_sets

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x00\x1fé \U0001f600", max_size=60), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_hashes_and_joins_words(texts):
    words = WordSpans.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    keep_mask = np.array(["b" not in word for word in expected], bool)
    expected_joined = [
        " ".join(word for word in split_words(text) if "b" not in word)
        for text in texts
    ]
    assert words.joined(keep_mask).to_pylist() == expected_joined


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1)
        for size in range(1, 70)
        for i in range(size)
    ]
    assert len(set(WordSpans.split(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None)
@given(TEXTS)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    hashes, counts = compute_shingle_sets(pa.array(texts, pa.string()))
    hashed = [set(part) for part in np.split(hashes, np.cumsum(counts))[:-1]]
    expected = [build_shingles(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_key_groups_aggregate_and_map_back_to_rows():
    groups = KeyGroups(np.array([7, 3, 7, 9, 7]))
    totals = groups.reduce(np.add, np.array([1, 2, 3, 4, 5]))
    assert (groups.keys.tolist(), totals.tolist()) == ([3, 7, 9], [2, 9, 4])
    assert groups.spread(totals).tolist() == [9, 2, 9, 4, 9]


def test_chunks_cover_all_rows():
    assert list(iter_chunk_slices(np.array([4, 4, 30, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert not list(iter_chunk_slices(np.array([], int), 5))
