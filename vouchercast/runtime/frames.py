"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    ddl: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Create a small DataFrame of report or parameter rows without starting Python workers.

    Each batch is serialised into a single task message, so wide rows need a small ``batch_size``.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    if batch_size:
        table = pa.Table.from_batches(table.to_batches(batch_size), table.schema)
    return spark.createDataFrame(table, schema)


def build_aggregate_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per spec, even for empty input. A spec maps column names to SQL aggregates."""
    field_lists = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    structs = ", ".join(f"struct({fields})" for fields in field_lists)
    return df.selectExpr(f"array({structs}) AS lines").selectExpr("inline(lines)")


def get_array_length(df: DataFrame, column: str) -> int:
    """Return the length of a fixed-length array column in a stored DataFrame, or 0 if no rows."""
    return sum(length for (length,) in df.selectExpr(f"size({column})").take(1))


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count of a DataFrame that is already stored or checkpointed."""
    return df.rdd.getNumPartitions()


def round_partitions_to_cores(df: DataFrame) -> int:
    """Round a stored DataFrame's partition count to a multiple of the cores, so none is idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, get_partition_count(df) // num_cores)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a stored DataFrame evenly before per-row work far costlier than the shuffle."""
    return df.repartition(round_partitions_to_cores(df))
