"""Feature queries for receipts, users and anchors."""

from pyspark.sql import DataFrame, SparkSession

from vouchercast.layout import ANCHOR_KEY, LABELS, LAGS, RECEIPT_KEY
from vouchercast.operators import events, features, orders
from vouchercast.plans.feature_build import (
    build_lag_store,
    build_scoring_table,
    build_training_table,
    export_feature_tables,
    pivot_with_saved_vocabulary,
)
from vouchercast.queries.common import new_outputs, open_tables, training_rows
from vouchercast.runtime.session import get_parallelism, run_concurrently
from vouchercast.runtime.workspace import new_workspace_folder
from vouchercast.sources.csv_files import write_lag_logs
from vouchercast.sources.feature_tables import read_feature_export, read_feature_rows
from vouchercast.sources.tables import write_table


def lag_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five known events per anchor and lag, write them partitioned by lag and read back."""
    outputs = new_outputs(spark)
    build_lag_store(open_tables(spark, data_dir), outputs)
    return outputs.lag_store.read()


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the 196 features of the unlabelled receipts, using stored event sums."""
    tables = open_tables(spark, data_dir)
    outputs = new_outputs(spark)
    build_lag_store(tables, outputs)
    build_scoring_table(tables, outputs)
    return read_feature_rows(outputs.scoring_table)


def bucketed_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring features from event sums bucketed by anchor to avoid shuffling them."""
    tables = open_tables(spark, data_dir)
    outputs = new_outputs(spark)
    build_lag_store(tables, outputs)
    outputs.lag_store.bucket(get_parallelism(spark))
    build_scoring_table(tables, outputs)
    return read_feature_rows(outputs.scoring_table)


def feature_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feature tables as wide CSV with a row index, and return the exported rows."""
    tables = open_tables(spark, data_dir)
    outputs = new_outputs(spark)
    build_lag_store(tables, outputs)
    run_concurrently(
        lambda: build_training_table(tables, outputs),
        lambda: build_scoring_table(tables, outputs),
    )
    export_feature_tables(outputs)
    training_df = read_feature_export(outputs.training_csv)
    scoring_df = read_feature_export(outputs.scoring_csv, labelled=False)
    return training_df.selectExpr("'training' AS source", "*").unionByName(
        scoring_df.selectExpr("'scoring' AS source", "*"), allowMissingColumns=True
    )


def gap_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features with missing lag logs zero-filled, and count the missing lags."""
    tables = open_tables(spark, data_dir)
    lookups = features.LookupTables.of(tables)
    features_df = features.build_receipt_features(
        tables["scoring_receipts"], lookups, fill_gaps=True
    )
    return features.expand_receipt_copies(features_df).select(
        *RECEIPT_KEY, "missing_lags", "features"
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features with spend from prior orders only, to prevent target leakage."""
    tables = open_tables(spark, data_dir)
    features_df = features.with_point_in_time_spend(
        training_rows(tables), tables["order_history"]
    )
    return features.expand_receipt_copies(features_df).select(
        *RECEIPT_KEY, *LABELS, "features"
    )


def same_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's same-day activity and lifetime spend for each training receipt."""
    tables = open_tables(spark, data_dir)
    return features.build_same_day_features(
        tables["training_receipts"],
        tables["user_profiles"],
        events.lag_sums(tables["view_logs"]),
        orders.order_totals(tables["order_history"]),
    )


def anchor_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 155 event counts of each anchor in the logs, and whether all lags are present."""
    histories_df = events.build_anchor_histories(
        events.lag_sums(open_tables(spark, data_dir)["view_logs"])
    )
    complete_expr = f"lags_present = {len(LAGS)} AS complete"
    return histories_df.selectExpr(*ANCHOR_KEY, "lags_present", complete_expr, "counts")


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the event names in each lag log to reveal inconsistent column order across logs."""
    return events.rank_events_by_lag(open_tables(spark, data_dir)["view_logs"])


def event_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts per anchor and lag on all event names in the logs, and save that vocabulary."""
    logs_df = open_tables(spark, data_dir)["view_logs"]
    return pivot_with_saved_vocabulary(
        logs_df, new_workspace_folder(spark, "vocabulary")
    )


def lag_logs_from_events(
    spark: SparkSession, data_dir: str, anchor_event: str = "signup"
) -> DataFrame:
    """Build lag logs from raw events and export them in the format the feature build expects."""
    output_dir = new_workspace_folder(spark, "lag-logs")
    logs_df = events.build_lag_logs(
        open_tables(spark, data_dir)["events"], anchor_event
    )
    stored_df = write_table(
        logs_df.hint("rebalance", "lag_days"), output_dir / "by_lag", ["lag_days"]
    )
    write_lag_logs(stored_df, output_dir / "exports")
    return stored_df


def profile_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's registration time and birthday as epoch seconds."""
    profiles_df = features.with_epochs(open_tables(spark, data_dir)["user_profiles"])
    return profiles_df.select("userid", "registration_epoch", "birthday_epoch")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's order count, spend, and orders with a voucher code or a promotion."""
    return orders.order_totals(open_tables(spark, data_dir)["order_history"])


def order_totals_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time order totals from the orders placed before each training receipt."""
    tables = open_tables(spark, data_dir)
    receipts_df = tables["training_receipts"].select(*RECEIPT_KEY)
    totals_df = orders.with_totals_at_receipt(receipts_df, tables["order_history"])
    return totals_df.select(*RECEIPT_KEY, *orders.MEASURES)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five ground-truth labels of each scoring receipt from subsequent orders."""
    tables = open_tables(spark, data_dir)
    receipts_df = tables["scoring_receipts"].select(*RECEIPT_KEY)
    return orders.with_outcomes(receipts_df, tables["order_history"]).select(
        *RECEIPT_KEY, "outcome.*"
    )
