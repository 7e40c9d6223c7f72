"""Small synthetic datasets with a known signal, for testing individual operators."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vouchercast.layout import FEATURES, LABELS
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.schemas import RECEIPT_KEY_DDL, TABLE_DDLS, get_table_schema


def make_input_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    columns = get_table_schema(table).names
    return create_small_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], TABLE_DDLS[table]
    )


def random_features(count: int, seed: int = 0) -> np.ndarray:
    """Generate feature rows drawn uniformly from [0, 1)."""
    return np.random.default_rng(seed).random((count, len(FEATURES)))


def make_labelled_df(
    spark: SparkSession, features: np.ndarray, labels, target="voucher"
) -> DataFrame:
    """Create a checkpointed DataFrame of labelled rows, using row numbers as ids."""
    rows = [
        (target, i, int(label), row)
        for i, (label, row) in enumerate(zip(labels, features))
    ]
    schema = "target string, id bigint, label int, features array<double>"
    return materialise(create_small_dataframe(spark, rows, schema))


def make_counted_df(
    spark: SparkSession, features: np.ndarray, labels, copies=1
) -> DataFrame:
    """Create checkpointed feature rows with duplicate counts and the same label for every target."""
    rows = [
        (i, 1, "CODE", 0, *[int(label)] * len(LABELS), row, int(count))
        for i, (label, row, count) in enumerate(
            zip(labels, features, np.broadcast_to(copies, len(features)))
        )
    ]
    labels_ddl = ", ".join(f"{name} int" for name in LABELS)
    schema = f"{RECEIPT_KEY_DDL}, {labels_ddl}, features array<double>, copies bigint"
    return materialise(create_small_dataframe(spark, rows, schema))
