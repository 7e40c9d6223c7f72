"""Data quality reports on rows dropped by the feature build, labels and feature distributions."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.dates import readable_date, receipt_date
from vouchercast.functions.values import total
from vouchercast.layout import (
    ANCHOR_KEY,
    EVENTS,
    FEATURES,
    LABEL_BY_TARGET,
    RECEIPT_KEY,
)
from vouchercast.operators.events import (
    ALL_LAGS_MASK,
    all_lags,
    with_anchor_date,
    compute_lag_masks,
)
from vouchercast.operators.ordering import aggregate_preceding, assign_range_slices
from vouchercast.operators.orders import with_outcomes
from vouchercast.operators.skew import HotKeys, deduplicate_with_counts
from vouchercast.runtime.frames import build_aggregate_report
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.tables import Tables

# 2**15 HyperLogLog registers give distinct counts with a standard error of about 0.6%.
SKETCH_BITS = 15

_STATISTICS = {"min": "min", "max": "max", "mean": "avg", "stddev": "stddev_pop"}


def count_receipt_attrition(receipts: DataFrame, tables: Tables) -> DataFrame:
    """Count receipts per ``source`` and promotion by the first join that would drop them."""

    def flag_existing_keys(table: str, join_key: list[str], flag_col: str) -> DataFrame:
        return (
            tables[table].select(*join_key).distinct().withColumn(flag_col, F.lit(True))
        )

    hot_users = HotKeys(receipts, ["userid"])
    user_key = ["userid"]
    promotion_key = ["promotionid_received"]
    dated_receipts = receipts.select(
        "source", *RECEIPT_KEY, receipt_date().alias("anchor_date")
    )
    df = deduplicate_with_counts(dated_receipts, dated_receipts.columns)
    df = df.join(
        flag_existing_keys("voucher_mechanics", promotion_key, "has_terms"),
        promotion_key,
        "left",
    )
    df = df.join(
        flag_existing_keys("receipt_activity", RECEIPT_KEY, "has_activity"),
        RECEIPT_KEY,
        "left",
    )
    df = hot_users.join(
        df,
        flag_existing_keys("user_profiles", user_key, "has_profile"),
        user_key,
        "left",
    )
    df = hot_users.join(
        df, compute_lag_masks(with_anchor_date(tables["view_logs"])), ANCHOR_KEY, "left"
    )
    outcome = F.expr(f"""CASE
            WHEN has_profile IS NULL THEN 'no_profile'
            WHEN has_terms IS NULL THEN 'no_terms'
            WHEN has_activity IS NULL THEN 'no_activity'
            WHEN anchor_date IS NULL THEN 'bad_date'
            WHEN lag_mask IS DISTINCT FROM {ALL_LAGS_MASK} THEN 'missing_lags'
            ELSE 'kept'
        END AS outcome""")
    return df.groupBy("source", *promotion_key, outcome).agg(
        F.sum("copies").alias("receipts")
    )


def find_lag_log_gaps(receipts: DataFrame, logs: DataFrame) -> DataFrame:
    """Return anchors with incomplete logs, along with their missing lags and receipt counts."""
    anchors = (
        receipts.groupBy("userid", receipt_date().alias("anchor_date"))
        .agg(F.count("*").alias("receipts"))
        .dropna(subset=ANCHOR_KEY)
    )
    lag_masks = anchors.join(
        compute_lag_masks(with_anchor_date(logs)), ANCHOR_KEY, "left"
    ).fillna(0, ["lag_mask"])
    missing_lags = F.filter(all_lags(), lambda lag: F.getbit("lag_mask", lag) == 0)
    incomplete_anchors = lag_masks.where(F.col("lag_mask") != ALL_LAGS_MASK)
    return incomplete_anchors.select(
        *ANCHOR_KEY, missing_lags.alias("missing_lags"), "receipts"
    )


def audit_labels(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Report each target's class balance and count the labels that disagree with the orders."""

    def build_report_row(target: str, label: str) -> dict[str, str]:
        conditions = {
            "positives": f"{label} = 1",
            "negatives": f"{label} = 0",
            "unlabelled": f"{label} IS NULL",
            "unsupported": f"{label} = 1 AND outcome.{label} = 0",
            "overlooked": f"{label} = 0 AND outcome.{label} = 1",
        }
        count_exprs = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
        return {"target": f"'{target}'", **count_exprs}

    return build_aggregate_report(
        with_outcomes(receipts, orders),
        starmap(build_report_row, LABEL_BY_TARGET.items()),
    )


def compute_feature_drift(df: DataFrame) -> DataFrame:
    """Compare each feature's statistics between the ``training`` and ``scoring`` sources."""
    feature_values = _explode_features(df)
    stat_exprs = [
        F.expr(
            f"{function}(value) FILTER (WHERE source = '{source}') AS {source}_{name}"
        )
        for source in ("training", "scoring")
        for name, function in _STATISTICS.items()
    ]
    # One row per feature, so it is safe to broadcast.
    feature_stats = materialise(
        feature_values.groupBy("feature_index").agg(*stat_exprs)
    )
    out_of_range_counts = (
        feature_values.where("source = 'scoring'")
        .join(F.broadcast(feature_stats), "feature_index")
        .groupBy("feature_index")
        .agg(
            total("1", where="value < training_min").alias("below_range"),
            total("1", where="value > training_max").alias("above_range"),
        )
    )
    all_features = df.sparkSession.range(len(FEATURES)).selectExpr(
        "int(id) AS feature_index"
    )
    report = all_features.join(feature_stats, "feature_index", "left")
    return report.join(out_of_range_counts, "feature_index", "left").fillna(
        0, ["below_range", "above_range"]
    )


def compute_feature_quantiles(
    weighted_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each feature's quantiles, both raw and min-max scaled.

    Features are counts, days, seconds and cents, so they have low cardinality. Counting each
    distinct value is exact and several times faster than a quantile sketch.
    """
    feature_key = ["feature_index"]
    value_counts = (
        _explode_features(weighted_df)
        .groupBy(*feature_key, "value")
        .agg(F.sum("copies").alias("rows"))
    )
    sliced_counts = assign_range_slices(value_counts, feature_key, "value")
    feature_stats = sliced_counts.groupBy(*feature_key).agg(
        F.sum("rows").alias("all_rows"),
        F.min("value").alias("feature_min"),
        F.max("value").alias("feature_max"),
    )
    cumulative_counts = aggregate_preceding(
        sliced_counts, feature_key, "value", ["rows"]
    ).fillna(0, ["rows_before"])
    matching_percentiles = f"""filter(array({", ".join(map(str, percentiles))}), percent ->
        percent * all_rows BETWEEN 100 * rows_before + 1 AND 100 * (rows_before + rows))"""
    # One row per feature, so it is safe to broadcast.
    return cumulative_counts.join(F.broadcast(feature_stats), feature_key).selectExpr(
        *feature_key,
        f"explode({matching_percentiles}) AS percent",
        "value AS estimate",
        "feature_min",
        "feature_max",
        "zeroifnull(try_divide(value - feature_min, feature_max - feature_min)) AS scaled_estimate",
    )


def estimate_event_reach(logs: DataFrame) -> DataFrame:
    """Count the log rows and estimate the distinct users of each known event per day."""
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("userid", SKETCH_BITS))
    return (
        logs.where(F.col("event_name").isin(EVENTS))
        .withColumn("activity_date", readable_date(F.col("activity_date")))
        .dropna(subset=["userid", "activity_date"])
        .groupBy("activity_date", "event_name")
        .agg(F.count("*").alias("log_rows"), approx_users.alias("approx_users"))
    )


def detect_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Add a ``change`` column marking each row of ``after`` as inserted, updated or unchanged."""
    value_struct = F.struct(*(name for name in after.columns if name not in key))
    joined_df = after.join(
        before.select(*key, value_struct.alias("_before")), key, "left"
    )
    change_type = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == value_struct, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*after.columns, change_type.alias("change"))


def _explode_features(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode("features").alias("feature_index", "value"))
