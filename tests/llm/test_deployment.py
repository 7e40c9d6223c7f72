"""Test that jobs need no package install or mounted storage on workers and tolerate task loss."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import SparkFiles

import vouchercast
from tests.llm.corpora import collect_row_counts
from vouchercast.llm import census, hash_arrays, queries, staging

JOB_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from vouchercast.llm import queries
from vouchercast.runtime.session import build_session

spark = build_session({"spark.master": "local[2]"})
for query in queries.toxicity_scores, queries.secret_scan, queries.packed_sequences:
    assert query(spark, sys.argv[2]).collect()
"""


def test_jobs_run_without_package_on_workers(data_root, tmp_path):
    args = [Path(vouchercast.__file__).parents[1], data_root / "sf0.001"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", JOB_SCRIPT, *args]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)


@pytest.mark.parametrize(
    "name", ["substring_dedup", "jaccard_join", "language_model_scores"]
)
def test_results_unchanged_with_multiple_blocks_per_task(
    spark, data_root, monkeypatch, name
):
    query = getattr(queries, name)
    data_dir = str(data_root / "sf0.001")
    expected = collect_row_counts(query(spark, data_dir))
    monkeypatch.setattr(census, "MOST_TASKS", 2)
    for module in ("census", "language_model"):
        monkeypatch.setattr(f"vouchercast.llm.{module}.BLOCK_BYTES", 40_000)
    assert collect_row_counts(query(spark, data_dir)) == expected


def test_distributes_files_to_workers_when_storage_is_not_mounted(
    spark, data_root, monkeypatch
):
    jobs = queries.language_model_scores, queries.token_files
    expected = [
        collect_row_counts(query(spark, str(data_root / "sf0.001"))) for query in jobs
    ]
    for module in (hash_arrays, staging):
        monkeypatch.setattr(module, "mounted_path", lambda uri: None)
    assert [
        collect_row_counts(query(spark, str(data_root / "sf0.001"))) for query in jobs
    ] == expected
    assert list(Path(SparkFiles.getRootDirectory()).glob("3-grams-*/*.hashes"))
