"""Test sketch estimates against exact set operations."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, build_shingles, table
from vouchercast.llm import fingerprints
from vouchercast.llm.fingerprints import (
    estimate_containment,
    distinct_count,
    merge,
    estimate_jaccard,
    sketch,
)


def estimate_similarities(spark, pairs, k):
    df = table(spark, pairs, "a string, b string")
    df = df.withColumns({"x": sketch("a", k), "y": sketch("b", k)})
    x, y = F.col("x"), F.col("y")
    metrics = (
        estimate_jaccard(x, y, k),
        estimate_containment(x, y, k),
        distinct_count(merge(x, y, k), k),
    )
    for a, b, *estimates in df.select("a", "b", *metrics).collect():
        a, b = build_shingles(a), build_shingles(b)
        n_common, n_union = len(a & b), len(a | b)
        yield estimates, [
            n_common / n_union if n_union else 1,
            n_common / len(a) if a else 1,
            n_union,
        ]


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 60)),
        " ".join(random_words(0, 30)).upper(),
    ]
    for estimates, exact in estimate_similarities(
        spark, [(a, b) for a in texts for b in texts], k=128
    ):
        assert estimates == pytest.approx(exact)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    words = random_words(0, 30_000)
    pairs = [
        (" ".join(words[:8_000]), " ".join(words[n : n + 16_000]))
        for n in (0, 4_000, 9_000)
    ]
    for estimates, exact in estimate_similarities(spark, pairs, k=1_024):
        assert estimates[:2] == pytest.approx(exact[:2], abs=0.06)
        assert estimates[2] == pytest.approx(exact[2], rel=0.1)


def test_merged_chunk_sketches_match_full_document_sketch(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_MERGE_FAN_IN", 4)
    words = random_words(0, 2_004)
    chunks = [(None, " ".join(words[n : n + 104])) for n in range(0, 2_000, 100)]
    docs = table(spark, [*chunks * 2, (1, " ".join(words)), (2, None)])
    sketches_df = fingerprints.fingerprint_documents(
        docs.withColumn("sketch", F.lit(0))
    )
    merged = dict(fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == 128 and merged[2] == []
    assert (
        fingerprints.merge_sketches_by_key(sketches_df.limit(0), ["doc_id"]).count()
        == 0
    )
