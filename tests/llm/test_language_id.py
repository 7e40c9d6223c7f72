"""Test the byte network's numerical correctness and held-out accuracy using synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, table
from vouchercast.llm import language_id, queries
from vouchercast.llm.byte_network import PADDING_BYTE, ByteNetwork
from vouchercast.llm.language_id import LanguageIdConfig, LanguageIdentifier

INPUT_SCHEMA = "doc_id long, text string, lang string"
FAST_CONFIG = LanguageIdConfig(steps=150)
# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "forth": ["ka", "lo", "mi"],
    "back": ["ko", "li", "ma"],
    "greek": ["αβ", "γο", "δε"],
}


def make_synthetic_text(lang, seed, n_words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def make_synthetic_rows(doc_counts):
    languages = [lang for lang, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, make_synthetic_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_synthetic_rows({"forth": 600, "back": 60, "greek": 2})
    return LanguageIdentifier.fit(
        table(spark, rows, INPUT_SCHEMA), replace(FAST_CONFIG, max_windows=300)
    )


def make_small_network():
    network = ByteNetwork.random(3, 2, (1, 3), 2)
    rng = np.random.default_rng(1)
    embedding, *filters, filter_bias, output, output_bias = (
        rng.normal(size=w.shape) for w in network.weights
    )
    windows = rng.integers(0, 5, (4, 7), dtype=np.uint8)
    return (
        ByteNetwork(embedding, tuple(filters), filter_bias, output, output_bias),
        windows,
    )


def test_forward_pass_matches_loop_reference():
    network, windows = make_small_network()
    for window, actual in zip(windows.tolist(), network.probabilities(windows)):
        vectors = [
            network.embedding[byte] for byte in [*window, PADDING_BYTE, PADDING_BYTE]
        ]
        pooled = [
            max(
                weights @ np.concatenate(vectors[i : i + len(weights) // 2])
                for i in range(7)
            )
            for filters in network.filters
            for weights in filters
        ]
        hidden = np.maximum(pooled + network.filter_bias, 0)
        exp_logits = np.exp(hidden @ network.output + network.output_bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_gradients_match_finite_differences():
    (network, windows), labels = make_small_network(), np.array([0, 2, 1, 2])
    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(
                    -np.log(network.probabilities(windows)[range(4), labels]).mean()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_cover_all_bytes_and_overlap_for_widest_filter():
    config = LanguageIdConfig(window_bytes=8, widths=(1, 3))
    texts = ["abcdefghijklmnopqrstuvwxyz"[:length] for length in range(27)] + [
        None,
        "1 2",
        "é",
    ]
    windows, counts = config.windows(pa.array(texts))
    for text, text_windows in zip(texts, np.split(windows, np.cumsum(counts))):
        content = text.encode() if text and text[0].isalpha() else b""
        starts = range(0, max(len(content) - 2, bool(content)), 6)
        assert list(map(bytes, text_windows)) == [
            content[start : start + 8].ljust(8, b"\xff") for start in starts
        ]


def test_classifies_rare_languages_and_short_texts(spark, identifier):
    rows = [
        (n, make_synthetic_text(lang, -n, 2 + n), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    confusion_counts = collect_row_counts(
        identifier.predict(table(spark, rows, INPUT_SCHEMA)), "lang", "lang_pred"
    )
    assert confusion_counts == {(lang, lang): 29 for lang in SYLLABLES}


def test_prediction_aggregates_over_full_text(identifier):
    text = f"{make_synthetic_text('forth', 1, 20_000)} {make_synthetic_text('back', 2, 60_000)}"
    (prediction,) = identifier.identify(pa.array([text])).to_pylist()
    assert prediction == {"lang_pred": "back", "score": pytest.approx(0.75, abs=0.02)}


def test_handles_edge_cases_and_column_name_collisions(spark, identifier):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 = 15 \U0001f600 €",
        "中",
        make_synthetic_text("back", 0),
    ]
    docs = table(spark, [*enumerate(texts), (None, "a")] * 2)
    predictions = identifier.predict(
        docs.selectExpr("*", "1 AS lang_pred", "'x' AS score")
    ).collect()
    assert (
        len(predictions) == docs.count()
        and len(set(predictions)) == len(predictions) // 2
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identifier.predict(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], ("und", 0)),
        ([(0, "text", None), (1, None, "xx"), (2, "42", "xx")], ("und", 0)),
        ([(0, "a", "xx"), (0, "a", "xx"), (1, "", "yy")], ("xx", 1)),
    ],
)
def test_fit_with_empty_or_minimal_training_data(spark, rows, expected):
    model = LanguageIdentifier.fit(
        table(spark, rows, INPUT_SCHEMA), LanguageIdConfig(steps=2)
    )
    assert collect_row_counts(
        model.predict(table(spark, [(1, "word")])), "lang_pred", "score"
    ) == {expected: 1}


def test_training_sample_is_bounded_and_balanced(spark):
    doc_counts = {"forth": 900, "back": 40, "greek": 1}
    labelled_df = table(spark, make_synthetic_rows(doc_counts), INPUT_SCHEMA)
    sample_df = language_id._sample_training_windows(
        labelled_df, doc_counts, LanguageIdConfig(max_windows=90)
    )
    assert collect_row_counts(sample_df, "label") == {(0,): 30, (1,): 30, (2,): 5}


def test_query_is_accurate_and_ignores_held_out_labels(spark, corpus_dir, tmp_path):
    docs = queries.read_table(spark, corpus_dir, "documents")
    predictions_df = queries.language_labels(spark, corpus_dir)
    held_out_df = predictions_df.where("held_out").join(docs, "doc_id")
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98

    masked_lang = F.when(queries.in_fold(0), "xx").otherwise(F.col("lang"))
    masked_df = docs.withColumns(
        {"lang": masked_lang, "source": F.lit("other")}
    ).repartition(3)
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(
        queries.language_labels(spark, str(tmp_path))
    ) == collect_row_counts(predictions_df)
