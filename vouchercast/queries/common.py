"""Setup helpers shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vouchercast.operators.features import LookupTables, build_receipt_features
from vouchercast.plans.outputs import Outputs
from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import run_concurrently, apply_performance_defaults
from vouchercast.runtime.workspace import materialise, new_workspace_folder
from vouchercast.sources.tables import ParquetTables, Tables, union_receipts

IS_TRAINING = "source = 'training'"
IS_SCORING = "source = 'scoring'"


def open_tables(spark: SparkSession, data_dir: str) -> ParquetTables:
    """Open the Parquet input tables in ``data_dir``."""
    return ParquetTables(Location(apply_performance_defaults(spark), str(data_dir)))


def new_outputs(spark: SparkSession) -> Outputs:
    """Return the layout of a new, empty output folder in the application's workspace."""
    return Outputs(new_workspace_folder(spark, "outputs"))


def training_rows(tables: Tables, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Build deduplicated training features with copy counts and checkpoint the given columns."""
    receipts_df, lookups = run_concurrently(
        lambda: tables["training_receipts"], lambda: LookupTables.of(tables)
    )
    return materialise(build_receipt_features(receipts_df, lookups).select(*columns))


def build_features_by_source(tables: Tables, labels: Sequence[str] = ()) -> DataFrame:
    """Build and checkpoint deduplicated training and scoring features, reading the logs once."""
    receipts_df, lookups = run_concurrently(
        lambda: union_receipts(tables, labels), lambda: LookupTables.of(tables)
    )
    return materialise(build_receipt_features(receipts_df, lookups, by=["source"]))
