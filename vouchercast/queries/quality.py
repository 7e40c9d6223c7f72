"""Data quality checks on the inputs, labels and features."""

from pyspark.sql import DataFrame, SparkSession

from vouchercast.operators import audits, events
from vouchercast.operators.features import (
    LookupTables,
    build_receipt_features,
    expand_receipt_copies,
)
from vouchercast.plans.ingest import validate_inputs
from vouchercast.queries.common import open_tables, build_features_by_source
from vouchercast.runtime.workspace import new_workspace_folder
from vouchercast.sources.tables import union_receipts

QUANTILE_PERCENTS = [1, 25, 50, 75, 99]


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation and count them per table and rule."""
    return validate_inputs(
        open_tables(spark, data_dir), new_workspace_folder(spark, "quarantine")
    )


def receipt_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which joins in the feature build drop receipts, per receipt table and promotion."""
    tables = open_tables(spark, data_dir)
    return audits.count_receipt_attrition(union_receipts(tables), tables)


def lag_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the anchors and lags whose logs are missing and should be re-exported."""
    tables = open_tables(spark, data_dir)
    return audits.find_lag_log_gaps(union_receipts(tables), tables["view_logs"])


def lag_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and day, flagging days with conflicting counts across lag logs."""
    return events.reconcile_daily_counts(
        events.lag_sums(open_tables(spark, data_dir)["view_logs"])
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's class balance and the labels that contradict the order history."""
    tables = open_tables(spark, data_dir)
    return audits.audit_labels(tables["training_receipts"], tables["order_history"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every feature's range, mean and spread between training and scoring rows."""
    return audits.compute_feature_drift(
        expand_receipt_copies(build_features_by_source(open_tables(spark, data_dir)))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles per training feature to show where outliers distort scaling."""
    tables = open_tables(spark, data_dir)
    features_df = build_receipt_features(
        tables["training_receipts"], LookupTables.of(tables)
    )
    return audits.compute_feature_quantiles(features_df, QUANTILE_PERCENTS)


def approx_event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each event's distinct users per day to detect tracking outages."""
    return audits.estimate_event_reach(open_tables(spark, data_dir)["view_logs"])
