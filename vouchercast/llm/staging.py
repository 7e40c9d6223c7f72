"""Helpers for staging intermediate tables and binary files in shared cluster storage."""

import math
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchercast.runtime.session import get_parallelism, apply_performance_defaults
from vouchercast.runtime.workspace import new_workspace_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Minimum fraction of a full load that justifies the overhead of launching a task.
_MIN_LOAD_FRACTION = 1 / 32


def checkpoint_to_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, so the result survives executor loss.

    The upstream shuffle files are not needed afterwards, so shuffle cleanup is enabled for the write.
    """
    spark = rows.sparkSession
    path = new_workspace_folder(spark, label).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to a one-row-per-key summary, checkpointed so that Spark can split skewed keys.

    Skew join optimization requires both sides to come directly from a shuffle, not an aggregate.
    Checkpointing also gives the summary a known size, so it is broadcast when small enough.
    """
    apply_performance_defaults(rows.sparkSession)
    return rows.join(checkpoint_to_table(summary, f"by-{key}"), key)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_task_count(spark: SparkSession, load: int, full_load: int) -> int:
    """Return a task count that splits ``load`` into at most ``full_load`` per task."""
    useful_parallelism = min(
        get_parallelism(spark), math.ceil(load / (full_load * _MIN_LOAD_FRACTION))
    )
    return max(1, useful_parallelism, math.ceil(load / full_load))


def mounted_path(uri: str) -> str | None:
    """Return the local file system path for a Hadoop URI, or None if it is in remote storage."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return "/" + uri.removeprefix("file:").lstrip("/")
    return None if scheme else uri


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_file_atomically(uri: str, parts: Iterable) -> None:
    """Atomically write buffers from a task to a file in shared storage.

    A retried task writes the same bytes, so it does not matter which attempt finishes last.
    """
    file_system, path = resolve_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(temp_path, path)
