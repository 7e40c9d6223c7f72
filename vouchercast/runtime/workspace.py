"""Keep intermediate results in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace(spark: SparkSession) -> Location:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="vouchercast-"))
    return Location(spark, sc.getCheckpointDir())


def new_workspace_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique directory path in the workspace."""
    return get_workspace(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_workspace(rows.sparkSession)
    return rows.checkpoint()
