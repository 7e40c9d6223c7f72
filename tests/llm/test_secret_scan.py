"""Tests for secret detection and guess cost estimation. All credentials here are fake."""

import hashlib
import random
import re
import string
from functools import cache
from math import log10

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, table
from vouchercast.llm import guess_cost, queries
from vouchercast.llm.guess_cost import GuessEstimator
from vouchercast.llm.secret_scan import SecretScanner, find_common_words

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TESTONLY1234"
TOKEN_WITH_TRAILING_DIGIT = (
    "".join(random.Random(0).choices(string.ascii_letters, k=200)) + "7"
)


def find_secrets(text):
    return [
        (s["kind"], text[s["start"] : s["end"]]) for s in SecretScanner().find(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'\U0001f600 token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("my_API_KEY':aaaaaaaa", [("assign", "aaaaaaaa")]),
        (f"{ACCESS} {ACCESS[:-1]} {HEX[1:]}", [("access", ACCESS)]),
        # The first match is too short to report, but still consumes the second keyword.
        ("token=secret: aaaaaaaa", []),
        ("toKen=aaaaaaaa", []),
        ("pwd: k9#Lq!z2.", [("credential", "k9#Lq!z2")]),
        ("password='T4x vb$ 19q'", [("credential", "T4x vb$ 19q")]),
        ("see postgres://me:x7Gq_p0z@db/main", [("credential", "x7Gq_p0z")]),
        ("the password is Vq83kd0z, or was", [("credential", "Vq83kd0z")]),
        ("Authorization: Bearer j2Kq9.zLx", [("credential", "j2Kq9.zLx")]),
        (
            f"Bearer {TOKEN_WITH_TRAILING_DIGIT}",
            [("credential", TOKEN_WITH_TRAILING_DIGIT)],
        ),
        (
            "pwd=xxxxxx pwd: ${DB_PASS} passcode: required, the token is unmistakable",
            [],
        ),
    ],
)
def test_finds_secret_spans(text, expected):
    assert find_secrets(text) == expected


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("harbour1987-03-21", ["word", "date"]),
        ("zq7zq7zq7zq7", ["repeat"]),
        ("zQmXvT%Lr#Nb7Kp&Gc9Yh!Ud3Sj?Ew8Af+Io5" * 3, ["repeat"]),
        ("asdfghjkl", ["keyboard walk"]),
        ("dragonX%qwertyui", ["word", "brute force", "keyboard walk"]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, patterns):
    assert GuessEstimator(["harbour"]).cheapest(value)[1] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 asd f zz # é".split()), min_size=1, max_size=5
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    estimator = GuessEstimator()
    matches = list(estimator.matches(value))

    @cache
    def min_cost_from(start):
        candidates = [
            (end, cost) for match_start, end, cost, _ in matches if match_start == start
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append(
                (end, sum(log10(guess_cost.alphabet_size(c)) for c in value[start:end]))
            )
        return min(
            (cost + log10(5) + min_cost_from(end) for end, cost in candidates),
            default=-log10(5),
        )

    assert estimator.cheapest(value)[0] == pytest.approx(min_cost_from(0), abs=1e-9)
    assert min(estimator.cheapest(value, enough=4)[0], 4) == min(
        estimator.cheapest(value)[0], 4
    )


def test_common_corpus_words_are_not_flagged_as_credentials(spark):
    docs = table(spark, [(1, "Zwiebel, " * 12 + "rare " + "ab 123 " * 20), (2, None)])
    assert find_common_words(docs) == ["zwiebel"]
    assert find_secrets("pwd=zwiebel") and not SecretScanner(["zwiebel"]).find(
        "pwd=zwiebel"
    )


def test_long_dictionary_word_matches_as_single_word():
    word = "donaudampfschifffahrtsgesellschaftskapitaen"
    assert GuessEstimator([word]).cheapest(word)[1] == ["word"]


@pytest.mark.parametrize("leaks", [1, 10, 10_000])
def test_password_is_detected_regardless_of_leak_frequency(spark, leaks):
    leaked_text = "pwd=xkqzvmwpltrb (that is Xkqzvmwpltrb), passcode: harbour"
    docs = table(spark, enumerate([leaked_text] * leaks + ["down by the harbour"] * 10))
    scanner = SecretScanner(find_common_words(docs))
    spans_df = scanner.scan(docs).selectExpr("inline(secrets)")
    assert collect_row_counts(spans_df, "kind", "start", "end") == {
        ("credential", 4, 16): leaks
    }
    redacted = collect_row_counts(scanner.redact(docs), "text")
    assert redacted[(leaked_text.replace("xkqzvmwpltrb", "[SECRET]"),)] == leaks


def test_very_long_value_is_redacted_without_full_cost_estimation(spark, monkeypatch):
    value = "".join(
        random.Random(1).choices(string.ascii_letters + string.digits, k=1_000_000)
    )
    call_count = spark.sparkContext.accumulator(0)
    alphabet_size = guess_cost.alphabet_size
    monkeypatch.setattr(
        guess_cost, "alphabet_size", lambda c: call_count.add(1) or alphabet_size(c)
    )
    docs = table(spark, [(1, f"token={value} end"), (2, f"pwd={value} end")])
    redacted = collect_row_counts(SecretScanner().redact(docs), "text")
    assert set(redacted) == {("token=[SECRET] end",), ("pwd=[SECRET] end",)}
    assert 0 < call_count.value < 100


def test_scan_and_redact_handle_edge_case_rows(spark):
    leaked_texts = [
        f"é token={HEX} and {ACCESS}!",
        "secret=" + "aB3" * 3_000,
        "://a:Zq9#x7Lw@h",
    ]
    texts = EDGE_CASE_TEXTS + leaked_texts
    docs = table(spark, [(None, text) for text in texts * 2]).withColumn(
        "secrets", F.lit(1)
    )
    for row in SecretScanner().scan(docs).collect():
        assert [secret.asDict() for secret in row.secrets] == SecretScanner().find(
            row.text or ""
        )
    masked = ["é token=[SECRET] and [SECRET]!", "secret=[SECRET]", "://a:[SECRET]@h"]
    assert {row.text for row in SecretScanner().redact(docs).collect()} == {
        *EDGE_CASE_TEXTS,
        *masked,
    }
    assert (
        SecretScanner(find_common_words(docs.limit(0))).scan(docs.limit(0)).count() == 0
    )


def test_query_reports_span_counts_and_digests(spark, tmp_path):
    rows = [(1, f"\U0001f600 token={HEX} pwd=k9#Lq!z2"), (2, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (
        queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    base_spans = "assign:2:40,hex:8:40"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert first[:6] == (1, 1, 0, 1, digest, f"{base_spans},credential:45:53")
    assert second[:6] == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        'my_API_KEY": "aaaaaaaa"',
        f"{ACCESS}TOKEN=aaaaaaaa",
        "pwd=token=k9Lqz2Xw7",
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_spans = [
        "assign:3:22",
        "access:0:21,assign:16:30",
        "assign:4:19,credential:4:19",
    ]
    assert [row.spans for row in rows] == expected_spans


def reference_spans(text):
    assign_pattern = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = ("assign", f"(?ai){assign_pattern}", 8), ("access", "(AKIA[A-Z0-9]+)", 16)
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(
            [*rules, ("hex", "([0-9a-f]+)", 32)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def test_query_matches_regex_reference(spark, corpus_dir, tmp_path):
    parts = [
        *"Token api_key APIKEY passwd = : ' \" é x1 AKIA".split(),
        " ",
        "\n",
        HEX[:16],
        ACCESS,
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(300)]
    texts += [
        row.text for row in queries.read_table(spark, corpus_dir, "documents").collect()
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_scan(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = reference_spans(texts[row.doc_id])
        counts = [
            ",".join(base_spans).count(kind) for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:assign|access|hex)[\d:]+", row.spans) == base_spans
