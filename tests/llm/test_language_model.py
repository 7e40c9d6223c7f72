"""Test the Kneser-Ney model against dictionary-based and SQL reference implementations."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, split_lowercase_words, table
from vouchercast.llm import language_model, queries, statements
from vouchercast.llm.language_model import FALLBACK_DISCOUNTS, KneserNeyModel


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(count_freqs):
        if all(count_freqs[c] for c in (1, 2, 3, 4)):
            discounts = [
                c
                - (c + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[c + 1]
                / count_freqs[c]
                for c in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return 0, *discounts
        return FALLBACK_DISCOUNTS

    def grams(self, text):
        tokens = [" begin"] * (self.order - 1) + split_lowercase_words(text) + [" end"]
        return zip(*(tokens[shift:] for shift in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + total_discount * lower_order_prob
        ) / sum(counts.values())

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 60))
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 50_000)
    train_texts = [*map(zipf_text, range(200)), *[zipf_text(0)] * 6, *EDGE_CASE_TEXTS]
    reference = ReferenceKneserNey(train_texts, order)
    assert reference.discounts[1] != FALLBACK_DISCOUNTS
    context = ("w1",) * (order - 1)
    vocabulary = [*reference.followers[()], "unseen"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = KneserNeyModel.fit(table(spark, enumerate(train_texts)), order)
    texts = [*train_texts[150:], *map(zipf_text, range(200, 240)), "never seen before"]
    docs = table(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("mine")
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_empty_tables(spark):
    model = KneserNeyModel.fit(table(spark, []))
    row = model.score(table(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity) == (
        3,
        0,
        0,
        0,
        1,
    )
    assert model.score(table(spark, [])).count() == 0


def test_query_matches_sql_and_outperforms_unigram_baseline(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    with duckdb.connect() as db:
        db.register("documents", docs.append_column("held_out", [held_out]))
        expected = {
            row[0]: row[1:] for row in db.sql(statements.UNIGRAM_SCORES_SQL).fetchall()
        }
    scored = queries.language_model_scores(spark, corpus_dir).collect()
    assert len(scored) == len(expected)
    for row in scored:
        actual = (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        assert actual == pytest.approx(expected[row.doc_id], rel=1e-9)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
