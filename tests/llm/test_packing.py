"""Test bin-packing bounds against exhaustive search, and lossless packed-sequence round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, table
from vouchercast.llm import queries
from vouchercast.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from vouchercast.llm.packing import assemble_sequences, tokenize_and_split, pack
from vouchercast.llm.tokenizing import default_tokenizer_path

PIECE_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def collect_and_validate_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 35), 100) == 50
    assert bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing(np.array([7, 5, 4, 1]), 10).tolist() == [0, 1, 1, 1]


def test_repacking_reduces_sequence_count_and_skips_certified_partitions(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(10, 70)) for doc_id in range(1_600)]
    packing = pack(table(spark, rows, PIECE_SCHEMA), capacity=100, partition_pieces=200)
    packed_rows = packing.pieces.collect()
    initial_certificates = packing.certificates.where("round = 0").collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert len(collect_and_validate_sequences(packed_rows, 100)) < sum(
        row.sequences for row in initial_certificates
    )

    optimal_packing = pack(
        table(spark, [(7, 0, 50)] * 1_000, PIECE_SCHEMA),
        capacity=100,
        partition_pieces=200,
    )
    certificates = optimal_packing.certificates.collect()
    assert len(certificates) == 5 and all(row.round == 0 for row in certificates)


def test_sequences_preserve_all_tokens(spark, tokenizer):
    texts = [
        *(" ".join(random_words(seed, seed)) for seed in range(60)),
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twin"), (0, "twin")]
    pieces_df = tokenize_and_split(
        table(spark, rows), default_tokenizer_path(), 0, capacity=64
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'mine' AS row", "1 AS offset"), capacity=64
    ).pieces

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_ids = ids[start : start + 64]
            expected[
                doc_id, piece, start, len(piece_ids), piece_ids.tobytes(), "mine"
            ] += 1
    assert Counter(row[:6] for row in packed_df.collect()) == expected
    sequences = collect_and_validate_sequences(packed_df.collect(), 64)
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            row.ids for row in sequences.pop(sequence.sequence_id)
        )
    assert not sequences


def test_accepts_empty_table_and_rejects_oversized_piece(spark):
    assert (
        pack(
            tokenize_and_split(table(spark, []), default_tokenizer_path(), 0)
        ).pieces.count()
        == 0
    )
    with pytest.raises(PythonException, match="1 to 2048 tokens"):
        pack(table(spark, [(1, 0, 2_049)], PIECE_SCHEMA))


def test_copies_are_packed_into_separate_sequences(spark):
    rng = random.Random(0)
    distinct_rows = [(doc_id, 0, rng.randint(1, 60)) for doc_id in range(300)]
    rows = [row for row in distinct_rows for _ in range(1 + row[0] % 3)] + [
        (None, 0, 2)
    ] * 90
    packing = pack(
        table(spark, rows, PIECE_SCHEMA),
        100,
        partition_pieces=200,
        copies_by=["doc_id"],
    )
    packed_rows = packing.pieces.collect()
    sequences = collect_and_validate_sequences(packed_rows, 100)
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) == len(rows)
    expected_copies = {
        (*row, copy_no)
        for row, count in Counter(rows).items()
        for copy_no in range(count)
    }
    assert {(*row[:3], row.copy_no) for row in packed_rows} == expected_copies
    assert len(sequences) < 1.15 * sum(length for _, _, length in rows) / 100


def test_query_matches_tokenizer_and_is_within_one_of_lower_bound(
    spark, corpus_dir, tokenizer
):
    expected = Counter()
    for row in queries.read_table(spark, corpus_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2_048)):
            piece_ids = ids[start : start + 2_048]
            expected[
                row.doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids)
            ] += 1
    packed_rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    lower_bound = bin_count_lower_bound(
        np.array([row.length for row in packed_rows]), 2_048
    )
    assert len(collect_and_validate_sequences(packed_rows, 2_048)) <= lower_bound + 1
