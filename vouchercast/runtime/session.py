"""Create and configure the Spark session, and manage parallelism."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build fills the default codegen cache, so every batch would recompile its code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Settings that only affect performance. The logs compress to a few bytes per row, so even a small
# file is worth splitting.
PERFORMANCE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "262144",
    # The JVM does not JIT-compile larger methods, such as the one that would assemble all features.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Log rows expand to about 20x their stored or shuffled size once a task groups them, so Spark's
# default partition sizes of 128 and 64 MB would use gigabytes of memory.
DENSE_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
STORED_BYTES_PER_PARTITION = 8 << 20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    The jobs produce the same results in any other session, regardless of its time zone.
    """
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return apply_performance_defaults(
        SparkSession.builder.appName("vouchercast")
        .config(map=merged_settings)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``PERFORMANCE_SETTINGS`` as defaults.

    In local mode, also default the number of shuffle partitions to the number of cores.
    """
    set_defaults(spark, PERFORMANCE_SETTINGS)
    if is_local(spark):
        set_defaults(
            spark, {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def tune_partition_sizing(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the partition count with a highly compressed table's size to keep tasks small.

    The initial shuffle partition count is only ever increased. Adaptive query execution (AQE)
    coalesces the partitions again when a shuffle turns out to be small.
    """
    set_defaults(spark, DENSE_ROW_SETTINGS)
    required_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    if required_partitions > get_initial_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that shuffle little data.

    AQE sizes partitions by bytes and would coalesce such a stage into a few tasks.
    """
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def map_concurrently[T, R](func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run each item's independent Spark jobs in a thread pool and return results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*jobs: Callable[[], Any]) -> list:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(lambda job: job(), jobs)
