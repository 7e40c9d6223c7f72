"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.support.brute_force import ReferencePipeline
from tests.support.odd_rows import copy_with_edge_cases
from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import build_session
from vouchercast.sources.schemas import TABLE_DDLS
from vouchercast.sources.tables import ParquetTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of sf0.001 with edge-case rows, unless TEST_TABLES overrides it."""
    if override_dir := os.environ.get("TEST_TABLES"):
        return str(data_root / override_dir)
    return str(
        copy_with_edge_cases(data_root / "sf0.001", tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> ParquetTables:
    return ParquetTables(Location(spark, data_dir))


@pytest.fixture(scope="module")
def db(data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLE_DDLS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


@pytest.fixture(scope="module")
def brute(db) -> ReferencePipeline:
    return ReferencePipeline(db)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))
