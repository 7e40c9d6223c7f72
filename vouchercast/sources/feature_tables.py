"""Wide feature tables: one row per receipt, including duplicates, and one column per feature."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchercast.functions.values import quoted
from vouchercast.layout import (
    EXTRA_FEATURES,
    EARLIER_ORDERS,
    FEATURES,
    LABELS,
    RECEIPT_KEY,
    ExtraFeature,
    feature_names,
)
from vouchercast.operators.features import expand_receipt_copies
from vouchercast.operators.skew import deduplicate_with_counts
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.sources.csv_files import read_csv, write_csv
from vouchercast.sources.schemas import RECEIPT_KEY_DDL
from vouchercast.sources.tables import write_table

ROW_INDEX, ADDED_ON = "row_index", "added_on"
# Extra features must not use any of these names.
RESERVED_COLUMNS = [
    ROW_INDEX,
    *RECEIPT_KEY,
    *LABELS,
    "registration_epoch",
    *FEATURES,
    ADDED_ON,
]

# CSV has no column metadata, so feature metadata goes in a sidecar file that Spark ignores.
_SPEND_METADATA_FILE = "_spend.json"
# Holds one numbered table per batch of appended rows.
_APPENDED_FOLDER = "_appended"


def write_feature_table(
    counted_df: DataFrame,
    table: Location,
    prior_orders_only: bool = False,
    extra_features: Sequence[ExtraFeature] = (),
) -> None:
    """Overwrite the table from feature rows with duplicate counts, keeping the key and any labels.

    The spend column's metadata records whether it includes only orders prior to each receipt.
    Each extra feature's metadata records its source and original type.
    """
    wide_df = _expand_feature_array(counted_df, extra_features).withMetadata(
        "total_price", {EARLIER_ORDERS: prior_orders_only}
    )
    wide_df.write.parquet(table.path, mode="overwrite")


def append_to_feature_table(
    counted_df: DataFrame, table: Location, added_on: date
) -> None:
    """Atomically append counted rows that match the table's features, setting ``ADDED_ON``."""
    wide_df = _expand_feature_array(counted_df, read_table_additions(table)).withColumn(
        ADDED_ON, F.lit(added_on)
    )
    write_table(wide_df, (table / _APPENDED_FOLDER).next_numbered())


def uses_prior_orders_only(table: Location) -> bool:
    """Return whether the table's spend includes only orders prior to each receipt."""
    return _read_schema(table)["total_price"].metadata.get(EARLIER_ORDERS, False)


def read_table_additions(table: Location) -> list[ExtraFeature]:
    """Return the extra features that the table was built with, in column order."""
    metadata_entries = (
        field.metadata.get(EXTRA_FEATURES) for field in _read_schema(table)
    )
    return [ExtraFeature(*entry) for entry in metadata_entries if entry]


def read_feature_rows(table: Location, include_added_on: bool = False) -> DataFrame:
    """Read the table, assembling the feature columns into the ``features`` array.

    Appended rows are included. With ``include_added_on``, the last column is ``ADDED_ON``, which
    is null for rows that were not appended.
    """
    return _assemble_feature_array(_read_wide_rows(table, include_added_on))


def read_counted_features(table: Location) -> DataFrame:
    """Read the table as deduplicated feature rows with duplicate counts."""
    return deduplicate_with_counts(read_feature_rows(table), RECEIPT_KEY)


def export_feature_table(table: Location, export: Location) -> None:
    """Overwrite the table's CSV export, prepending a contiguous, zero-based ``ROW_INDEX``.

    A row's index is its position in its Parquet file plus the row count of all preceding files.
    This avoids shuffling rows, is deterministic on task retry, and broadcasts one offset per file.
    """
    wide_df = _read_wide_rows(table)
    metadata_exprs = "_metadata.file_name AS file", "_metadata.row_index AS place"
    positions_df = wide_df.selectExpr(*metadata_exprs, "struct(*) AS line")
    row_counts = dict(sorted(positions_df.groupBy("file").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
    offsets_df = F.broadcast(
        create_small_dataframe(table.spark, offsets, "file string, start bigint")
    )
    indexed_df = positions_df.join(offsets_df, "file").selectExpr(
        f"start + place AS {ROW_INDEX}", "line.*"
    )
    write_csv(indexed_df, export, mode="overwrite")
    metadata = {
        EARLIER_ORDERS: uses_prior_orders_only(table),
        EXTRA_FEATURES: read_table_additions(table),
    }
    (export / _SPEND_METADATA_FILE).publish_json(metadata)


def read_feature_export(export: Location, labelled: bool = True) -> DataFrame:
    """Read a CSV export like :func:`read_feature_rows`, keeping its index and checking headers."""
    extra_features = read_export_additions(export)
    column_ddls = [
        f"{ROW_INDEX} bigint",
        RECEIPT_KEY_DDL,
        *(f"{name} int" for name in LABELS if labelled),
        "registration_epoch bigint",
        *(f"{quoted(name)} double" for name in feature_names(extra_features)),
    ]
    return _assemble_feature_array(
        read_csv(export, StructType.fromDDL(", ".join(column_ddls)))
    )


def export_uses_prior_orders_only(export: Location) -> bool:
    """Return whether an export's spend includes only prior orders; false if it has no metadata."""
    metadata_file = export / _SPEND_METADATA_FILE
    return metadata_file.exists() and metadata_file.read_json()[EARLIER_ORDERS]


def read_export_additions(export: Location) -> list[ExtraFeature]:
    """Return an export's extra features, or an empty list if it has no metadata file."""
    metadata_file = export / _SPEND_METADATA_FILE
    entries = (
        metadata_file.read_json().get(EXTRA_FEATURES, [])
        if metadata_file.exists()
        else []
    )
    return [ExtraFeature(*entry) for entry in entries]


def _read_schema(table: Location) -> StructType:
    return table.spark.read.parquet(table.path).schema


def _read_wide_rows(table: Location, include_added_on: bool = False) -> DataFrame:
    schema = _read_schema(table)
    locations = [table, *table.glob(f"{_APPENDED_FOLDER}/[0-9]*")]
    reader = table.spark.read.schema(
        schema.add(ADDED_ON, "date") if include_added_on else schema
    )
    return reader.parquet(*(location.path for location in locations))


def _expand_feature_array(
    counted_df: DataFrame, extra_features: Sequence[ExtraFeature]
) -> DataFrame:
    labels = [name for name in LABELS if name in counted_df.columns]
    metadata_by_name = {
        feature.name: {EXTRA_FEATURES: feature} for feature in extra_features
    }
    feature_columns = [
        F.expr(f"features[{index}]").alias(name, metadata=metadata_by_name.get(name))
        for index, name in enumerate(feature_names(extra_features))
    ]
    return expand_receipt_copies(counted_df).select(
        *RECEIPT_KEY, *labels, "registration_epoch", *feature_columns
    )


def _assemble_feature_array(wide_df: DataFrame) -> DataFrame:
    """Replace the contiguous range of feature columns with a single array column."""
    columns = list(map(quoted, wide_df.columns))
    first, last = (wide_df.columns.index(FEATURES[index]) for index in (0, -1))
    array_expr = f"array({', '.join(columns[first : last + 1])}) AS features"
    return wide_df.selectExpr(*columns[:first], array_expr, *columns[last + 1 :])
