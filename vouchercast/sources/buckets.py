"""Bucketed Parquet tables that avoid a shuffle in joins and aggregations on the bucket key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from vouchercast.runtime.folders import Location

_DEFINITION_FILE = "definition.json"


class BucketedTable:
    """A write-once table directory with one sorted file per bucket.

    Spark keeps bucketing metadata only in its catalog, which may not outlive the session. The
    table definition is therefore stored in the directory and re-registered on read.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return (self.folder / _DEFINITION_FILE).exists()

    def write(
        self, df: DataFrame, bucket_cols: Sequence[str], num_buckets: int
    ) -> None:
        """Write ``df`` bucketed and sorted by ``bucket_cols``. Safe to retry if interrupted."""
        table_name = f"buckets_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, *bucket_cols)
            .write.bucketBy(num_buckets, *bucket_cols)
            .sortBy(*bucket_cols)
        )
        writer.saveAsTable(
            table_name, "parquet", path=(self.folder / table_name).qualified().path
        )
        definition = {"name": table_name, "columns": df.schema.toNullable().toDDL()}
        (self.folder / _DEFINITION_FILE).publish_json(
            definition | {"key": bucket_cols, "buckets": num_buckets}
        )

    def read(self) -> DataFrame:
        """Register and read the table so that the query planner can use its bucketing."""
        table_name, schema_ddl, bucket_cols, num_buckets = (
            (self.folder / _DEFINITION_FILE).read_json().values()
        )
        spark = self.folder.spark
        bucket_cols = ", ".join(bucket_cols)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS LOCATION {{path}}",
            path=(self.folder / table_name).qualified().path,
        )
        return spark.table(table_name)
