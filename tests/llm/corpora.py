"""Small synthetic test corpora and pure-Python reference helpers for tokenizing and shingling."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vouchercast.llm.words import WORD_PATTERN
from vouchercast.runtime.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa b \x00 \x1f\x85 \U0001f600",
    "x" * 100_000,
    "again " * 3_000,
]


def table(
    spark: SparkSession, rows: Iterable, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def random_words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(words: list[str], n_replacements: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_replacements)
    return [f"e{seed}.{i}" if i in positions else word for i, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def build_shingles(text: str | None) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
