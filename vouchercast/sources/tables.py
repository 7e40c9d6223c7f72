"""Format-independent access to a job's input tables."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from vouchercast.functions.values import quoted
from vouchercast.layout import RECEIPT_COLUMNS
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import union_all
from vouchercast.runtime.session import tune_partition_sizing
from vouchercast.sources.schemas import validate_schema


class Tables(Protocol):
    """Protocol for looking up input tables by name. A dict of DataFrames satisfies it."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


class ParquetTables:
    """A folder with one ``<table>.parquet`` file or folder per input table."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Load a table, failing if it is missing or does not match its declared schema."""
        if table not in self._opened:
            location = self.folder / f"{table}.parquet"
            df = location.spark.read.parquet(location.path)
            validate_schema(table, df.schema)
            if table == "view_logs":
                tune_partition_sizing(location.spark, location.size())
            self._opened[table] = df
        return self._opened[table]


def union_receipts(tables: Tables, labels: Sequence[str] = ()) -> DataFrame:
    """Union both receipt tables, with ``source`` set to ``training`` or ``scoring`` (null labels)."""
    labels_by_source = {
        "training": labels,
        "scoring": [f"int(NULL) AS {name}" for name in labels],
    }
    return union_all(
        tables[f"{source}_receipts"].selectExpr(
            f"'{source}' AS source", *RECEIPT_COLUMNS, *label_exprs
        )
        for source, label_exprs in labels_by_source.items()
    )


def write_table(
    df: DataFrame, table: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the folder already exists.

    Data is written to a staging folder and renamed on completion, so a failed write can be retried.
    """
    staging = table.draft()
    df.write.parquet(staging.path, partitionBy=list(partition_by))
    table.publish(staging)
    stored_df = table.spark.read.schema(df.schema).parquet(table.path)
    return stored_df.select(*map(quoted, df.columns))
