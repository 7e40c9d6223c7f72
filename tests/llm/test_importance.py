"""Test importance resampling against zlib and a pure-Python reference, using synthetic texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, random_words, table
from vouchercast.llm import queries
from vouchercast.llm.importance import NgramFeatureHasher, ImportanceWeights, resample
from vouchercast.llm.prefix_crc import PrefixCrcs, CrcShiftTable
from vouchercast.llm.statements import IMPORTANCE_RESAMPLING_SQL

SHIFTS = CrcShiftTable()
RESULT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_resample(docs, targets, features, percent, min_words, seed):
    def hash_ngrams(text):
        words = plain_words(text)
        lengths = range(features.least, features.most + 1)
        ngrams = [words[i : i + n] for n in lengths for i in range(len(words) - n + 1)]
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        hash_key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(hash_key).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(hash_ngrams(text)), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(plain_words(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@settings(max_examples=60, deadline=None, database=None)
@given(st.sampled_from([0, 1, 63, 64, 65, 128, 5_000, 300_000]), st.integers(0, 1_000))
def test_substring_crc32_matches_zlib(size, seed):
    rng = np.random.default_rng(seed)
    content = rng.integers(0, 256, size, dtype=np.uint8)
    starts, ends = np.sort(np.vstack([rng.integers(0, size + 1, (20, 2)), [0, size]])).T
    expected = [zlib.crc32(content[start:end]) for start, end in zip(starts, ends)]
    assert PrefixCrcs(content, SHIFTS).crc32(starts, ends).tolist() == expected


@pytest.mark.parametrize(
    "features, percent, min_words",
    [
        (NgramFeatureHasher(1, 1), 10, 20),
        (NgramFeatureHasher(1, 3, 97), 50, 1),
        (NgramFeatureHasher(2, 40, 2**16), 100, 0),
    ],
)
def test_handles_edge_cases_ties_and_column_name_collisions(
    spark, features, percent, min_words
):
    texts = [", ".join(random_words(seed, seed, 60)).title() for seed in range(60)]
    texts += [*EDGE_CASE_TEXTS, "snake_case@Host`x[0]{É}~9:30"]
    rows = [
        *enumerate(texts),
        *[(55, texts[55])] * 30,
        (None, texts[50]),
        (3, texts[40]),
    ]
    targets = [" ".join(random_words(7, 300, 20)), None, "ONE one"]
    docs = table(spark, rows).selectExpr(
        "*", "1 weight", "'x' score", "2 rank", "3 row", "4 slice"
    )
    target_df = table(spark, [(text,) for text in targets], "text string")
    weighted_df = ImportanceWeights.fit(docs, target_df, features).weigh(docs)
    resampled_df = resample(weighted_df, percent, min_words, seed=5)
    assert collect_row_counts(resampled_df, *RESULT_COLUMNS) == reference_resample(
        rows, targets, features, percent, min_words, 5
    )
    assert collect_row_counts(
        resampled_df, "doc_id", "text", "row", "slice"
    ) == Counter((*row, 3, 4) for row in rows)


def test_ranks_are_consecutive_across_partitions(spark, uncoalesced):
    weighted_df = spark.range(5_000).selectExpr(
        "id % 2000 AS doc_id", "30L n_words", "id % 3 weight"
    )
    ranked = (
        resample(weighted_df, 40).where("rank IS NOT NULL").orderBy("rank").collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 2_001))
    sort_keys = [(-row.score, row.doc_id) for row in ranked]
    assert sort_keys == sorted(sort_keys)


def test_resample_favours_documents_similar_to_target(spark):
    rows = [
        (n, " ".join(random_words(n, 50, 30 if n % 10 == 0 else 3_000)))
        for n in range(300)
    ]
    docs = table(spark, rows)
    target_df = table(spark, [(0, " ".join(random_words(-1, 5_000, 30)))])
    sampled_df = resample(ImportanceWeights.fit(docs, target_df).weigh(docs), 10).where(
        "rank IS NOT NULL"
    )
    assert {row.doc_id for row in sampled_df.collect()} == set(range(0, 300, 10))


def test_empty_tables(spark):
    docs = table(spark, [(1, "two words")])
    empty_df = table(spark, [])
    assert (
        resample(ImportanceWeights.fit(empty_df, docs).weigh(empty_df), 10).count() == 0
    )
    resampled_df = resample(ImportanceWeights.fit(docs, empty_df).weigh(docs), 10)
    assert collect_row_counts(resampled_df, *RESULT_COLUMNS) == reference_resample(
        [(1, "two words")], [], NgramFeatureHasher(), 10, 20, 0
    )


def test_query_matches_python_and_sql_references(spark, corpus_dir):
    actual = collect_row_counts(queries.importance_resampling(spark, corpus_dir))
    with duckdb.connect() as db:
        for table_name in ("documents", "benchmark"):
            db.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        docs = db.sql("SELECT doc_id, text FROM documents").fetchall()
        targets = [text for (text,) in db.sql("SELECT text FROM benchmark").fetchall()]
        words = list(set().union(*map(plain_words, [*dict(docs).values(), *targets])))
        checksums = [zlib.crc32(word.encode()) for word in words]
        db.register("checksums", pa.table({"word": words, "crc": checksums}))
        assert actual == Counter(db.sql(IMPORTANCE_RESAMPLING_SQL).fetchall())
    assert actual == reference_resample(
        docs, targets, NgramFeatureHasher(1, 1), 10, 20, 2024
    )
