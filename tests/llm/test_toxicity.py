"""Test the toxicity classifier's held-out accuracy and sparsity on synthetic texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, random_words, table
from vouchercast.llm import queries, toxicity
from vouchercast.llm.toxicity import TrainingConfig, _select_features, fit_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id):
    """Build a text with both marker words, so only a skip-gram separates the classes."""
    words = random_words(doc_id, 40, vocabulary=2_000)
    words[5], words[7 if doc_id % 4 == 0 else 20] = "You", "turnip!"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(1_200)]
    )


def make_labels_df(spark, ids):
    return table(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in ids], LABEL_SCHEMA
    )


def test_learns_sparse_skip_gram_rule(spark, docs):
    config = TrainingConfig(epochs=3)
    model = fit_toxicity(docs, make_labels_df(spark, range(900)), config)
    held_out = model.score(docs.where("doc_id >= 900")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in held_out)
    assert len(model.weights) < 10
    refitted_model = fit_toxicity(
        docs.union(docs).repartition(5), make_labels_df(spark, range(900)), config
    )
    assert np.array_equal(model.weights, refitted_model.weights)


@pytest.mark.parametrize("count", [4_000, 200_000])
def test_learns_rare_toxic_term_regardless_of_training_set_size(spark, count):
    # Placeholder insults: "turnip" is common, while "mangold" appears in only 40 texts.
    marker = "CASE WHEN id < 40 THEN 'mangold' WHEN id % 10 = 0 THEN 'turnip' ELSE 'friend' END"
    train_df = spark.range(count).selectExpr(
        "id AS doc_id",
        f"concat_ws(' ', 'a' || id % 53, 'b' || id % 59, {marker}, 'c' || id % 61) AS text",
        "int(id < 40 OR id % 10 = 0) AS toxic",
    )
    model = fit_toxicity(train_df.drop("toxic"), train_df.drop("text"))
    test_df = table(
        spark, [(0, "a7 b9 mangold c3"), (1, "a7 b9 turnip c3"), (2, "a7 b9 friend c3")]
    )
    assert {
        row.doc_id for row in model.score(test_df).collect() if row.score >= 0.5
    } == {0, 1}


def test_feature_selection_keeps_rare_term_among_many_frequent_features(spark):
    # Synthetic data: a long text shared by both classes, and a placeholder insult in two texts.
    long_text = " ".join(f"w{i}" for i in range(400_000))
    rows = [(long_text, toxic) for toxic in (0, 1)] * 3 + [
        ("mangold", 1),
        ("friend", 0),
    ] * 2
    selected_features = _select_features(
        table(spark, rows, "text string, toxic int"), 5, 5, TrainingConfig()
    )
    assert len(selected_features.find(pa.array(["mangold"]))[0]) > 0


def test_collected_rows_are_capped_by_feature_dimension_for_long_repeated_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "COORDINATES", 1 << 12)
    collected = []
    to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    docs = table(
        spark, [(n, " ".join(random_words(n // 2, 5_000, 10**9))) for n in range(12)]
    )
    fit_toxicity(docs, table(spark, [(n, int(n < 8)) for n in range(12)], LABEL_SCHEMA))
    assert max(map(len, collected)) in (1 << 12, (1 << 12) + 1)


def test_single_ftrl_update_matches_hand_computed_values():
    config = TrainingConfig(alpha=1, beta=1, l1=0.6, l2=0)
    state = np.zeros((2, 4))
    config.learn(state, np.array([0, 2, 3]), np.array([1.0, 4.0, 1.0]), 1)
    assert state.tolist() == [[-0.5, 0, -2, -0.5], [0.25, 0, 4, 0.25]]
    assert config.weights(*state) == pytest.approx([0, 0, 1.4 / 3, 0.5 / 1.5])


def reference_features(text):
    words = text.lower().replace("!", " ").split()
    counts = Counter(words) + Counter(
        (size, word[:size]) for word in words for size in (4, 6)
    )
    counts += Counter((a, gap, b) for gap in (1, 2) for a, b in zip(words, words[gap:]))
    return {
        name: n**0.5 * (100 / (len(words) + 50)) ** 0.25 for name, n in counts.items()
    }


def test_query_matches_reference_ftrl(spark, tmp_path):
    texts = {doc_id: make_synthetic_text(doc_id) for doc_id in range(150)}
    table(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, texts).write.parquet(f"{tmp_path}/labels.parquet")
    steps = make_labels_df(spark, texts).where(~queries.in_fold(0))
    steps = steps.selectExpr("*", "explode(sequence(1, 6)) AS epoch")
    steps = steps.orderBy(
        "epoch", F.expr("xxhash64(xxhash64(doc_id), epoch)")
    ).collect()

    labels = {row.doc_id: row.toxic for row in steps}
    class_sizes = Counter(labels.values())
    smoothing = 1 / len(labels)
    doc_freq = Counter(
        (name, y)
        for doc_id, y in labels.items()
        for name in reference_features(texts[doc_id])
    )
    config = TrainingConfig()
    z = Counter()
    n = Counter()

    def get_inputs(doc_id):
        return {"": 1.0} | {
            name: value
            for name, value in reference_features(texts[doc_id]).items()
            if doc_freq[name, 1] >= 2
            and doc_freq[name, 1] / class_sizes[1] + smoothing
            > 3 * (doc_freq[name, 0] / class_sizes[0] + smoothing)
        }

    def get_weight(name):
        thresholded_z = math.copysign(
            max(abs(z[name]) - config.l1 * bool(name), 0), z[name]
        )
        return -thresholded_z / (
            (config.beta + n[name] ** 0.5) / config.alpha + config.l2
        )

    def predict_proba(doc_id):
        return 1 / (
            1
            + math.exp(
                -sum(get_weight(name) * x for name, x in get_inputs(doc_id).items())
            )
        )

    for doc_id, label, _ in steps:
        error = predict_proba(doc_id) - label
        for name, value in get_inputs(doc_id).items():
            new_n = n[name] + (error * value) ** 2
            z[name] += error * value - (
                new_n**0.5 - n[name] ** 0.5
            ) / config.alpha * get_weight(name)
            n[name] = new_n
    actual = (
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert dict(actual) == pytest.approx(
        {doc_id: predict_proba(doc_id) for doc_id in texts}
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0)],
        [(0, 1)],
        [(None, 1), (3, None), (6, 1), (6, 0), (7, 1), (4, 0), (99, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    docs = table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a")] * 2).withColumn(
        "score", F.lit("mine")
    )
    model = fit_toxicity(
        docs, table(spark, labels, LABEL_SCHEMA), TrainingConfig(epochs=1)
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    assert any(toxic for _, toxic in labels) or max(scores) < 0.5
    assert model.score(docs.limit(0)).count() == 0


def test_query_is_accurate_and_ignores_held_out_labels(spark, corpus_dir, tmp_path):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    confusion = collect_row_counts(
        scores_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )

    flipped_label = F.when(queries.in_fold(0), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_row_counts(scores_df)
