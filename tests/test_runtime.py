"""Tests for shared storage, session tuning and tree aggregation of per-partition summaries."""

from types import SimpleNamespace

import numpy as np
import pytest

from tests.support.samples import make_input_df
from vouchercast.operators.events import lag_sums
from vouchercast.runtime import arrow, session
from vouchercast.runtime.workspace import CHECKPOINT_DIR_KEY, get_workspace
from vouchercast.sources.tables import ParquetTables


@pytest.mark.parametrize("fan_in", [2, 32])
def test_tree_aggregation_is_independent_of_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr(arrow, "FAN_IN", fan_in)
    split_by = arrow.split_by
    sum_by_key = arrow.sum_by_key

    def sum_partition(batches):
        groups = split_by(batches, "kind")
        return sum_by_key(
            (key, np.sum(batch["id"].to_numpy())) for key, batch in groups
        )

    df = spark.range(100, numPartitions=9).selectExpr("id", "id % 2 AS kind")
    assert arrow.aggregate_summaries(df, sum_partition) == {0: 2450, 1: 2500}
    assert arrow.aggregate_summaries(
        df, sum_partition, lambda key, total: total - key
    ) == {0: 2450, 1: 2499}
    assert arrow.aggregate_summaries(df.where("id < 0"), sum_partition) == {}


def test_shuffle_partitions_scale_with_log_size(spark, folder, monkeypatch, capsys):
    logs_dir = folder / "view_logs.parquet"
    make_input_df(spark, "view_logs", {"userid": 1, "lag_days": 0}).write.parquet(
        logs_dir.path
    )
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", logs_dir.size() / 32)
    try:
        lag_sums(ParquetTables(folder)["view_logs"]).explain()
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS_KEY)
    assert ", 32), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_codegen_method_limit_defaults_to_jit_limit_unless_overridden(spark):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    new_session = spark.newSession()
    assert session.apply_performance_defaults(new_session).conf.get(limit_key) == "8000"
    new_session.conf.set(limit_key, 65_535)
    assert (
        session.apply_performance_defaults(new_session).conf.get(limit_key) == "65535"
    )


def test_publish_does_not_overwrite_existing_file(folder):
    (folder / "entry.json").publish_json({"version": 1})
    with pytest.raises(FileExistsError):
        (folder / "entry.json").publish_json({"version": 2})
    assert (folder / "entry.json").read_json() == {"version": 1}


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a cluster SparkSession with the given configuration."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_workspace(make_fake_cluster_session({CHECKPOINT_DIR_KEY: "/shared"})).path
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_workspace(make_fake_cluster_session({}))
