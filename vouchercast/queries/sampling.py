"""Queries for dataset splits, nearest-neighbour search and class rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchercast.layout import LABELS, RARE_TARGETS, RECEIPT_KEY, TARGETS
from vouchercast.operators import rebalancing, splits
from vouchercast.operators.features import unpivot_labels
from vouchercast.operators.neighbours import EXACT_RECALL, find_nearest_neighbours
from vouchercast.plans.model_inputs import (
    rebalance_training_rows,
    build_train_test_examples,
)
from vouchercast.queries.common import open_tables, training_rows

# Minimum recall of the approximate nearest-neighbour searches.
OVERSAMPLING_RECALL, CLEANING_RECALL = 0.9, 0.95

_NEIGHBOUR_KEY = [
    "neighbour.userid AS neighbour_userid",
    "neighbour.promotionid_received AS neighbour_promotionid",
    "neighbour.voucher_code_received AS neighbour_code",
    "neighbour.voucher_received_time AS neighbour_time",
]


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows 50/50 into train and test sets shared by all targets."""
    return splits.assign_holdout_split(_load_examples(spark, data_dir)).select(
        *splits.key_columns(), "split"
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the train set further into 95% for fitting and 5% for validation."""
    split_df = splits.assign_holdout_split(_load_examples(spark, data_dir))
    train_df = split_df.where("split = 'train'").withColumn("target", F.lit("any"))
    flagged_df, _ = splits.assign_validation_split(train_df)
    train_val_df = flagged_df.selectExpr(
        "id", "if(monitored, 'validation', 'fit') AS split"
    )
    all_splits_df = train_val_df.unionByName(
        split_df.where("split = 'test'").select("id", "split")
    )
    return all_splits_df.select(*splits.key_columns(), "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all training rows to five stratified folds for each target."""
    folds_df = splits.assign_stratified_folds(
        unpivot_labels(_load_examples(spark, data_dir), TARGETS)
    )
    return folds_df.select("target", *splits.key_columns(), "label", "fold")


def minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float = EXACT_RECALL
) -> DataFrame:
    """Find each minority receipt's five nearest minority-class neighbours, per rare target."""
    minority_df, _ = rebalancing.select_minority_rows(
        unpivot_labels(_receipts(spark, data_dir), RARE_TARGETS)
    )
    neighbours_df = rebalancing.find_neighbours_by_target(
        minority_df, rebalancing.SMOTE_NEIGHBOURS, recall
    )
    return neighbours_df.selectExpr(
        "target",
        *splits.key_columns(),
        "rank AS neighbour_rank",
        *_NEIGHBOUR_KEY,
        "distance",
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five minority-class neighbours per minority receipt by NN-descent, at 90% recall."""
    return minority_neighbours(spark, data_dir, OVERSAMPLING_RECALL)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE rows that balance the distinct receipts' classes for each rare target."""
    synthetic_df = rebalancing.oversample(
        unpivot_labels(_receipts(spark, data_dir), RARE_TARGETS)
    )
    return synthetic_df.selectExpr(
        "target",
        "synthetic_no",
        "label",
        "parent.*",
        *_NEIGHBOUR_KEY,
        "gap",
        "features",
    )


def tomek_clean(
    spark: SparkSession, data_dir: str, recall: float = EXACT_RECALL
) -> DataFrame:
    """Flag Tomek links: mutual nearest neighbours with opposite labels for a rare target.

    Neighbours do not depend on labels, so one search is reused for both targets.
    """
    receipts_df = _receipts(spark, data_dir)
    points_df = receipts_df.withColumn("scope", F.lit("all"))
    nearest_df = find_nearest_neighbours(points_df, 1, recall)
    pairs_df = unpivot_labels(
        receipts_df.select("id", *LABELS).join(nearest_df, "id", "left"), RARE_TARGETS
    )
    return pairs_df.select(
        "target",
        *splits.key_columns(),
        "label",
        F.col("distance").alias("nearest_distance"),
        rebalancing.is_tomek_link().alias("removed"),
    )


def approx_tomek_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Tomek links using an approximate nearest-neighbour search tuned for 95% recall."""
    return tomek_clean(spark, data_dir, CLEANING_RECALL)


def rebalance_targets(
    spark: SparkSession, data_dir: str, recall: float = EXACT_RECALL
) -> DataFrame:
    """Return the train split per target, applying SMOTE and Tomek-link cleaning to rare targets."""
    examples_df = build_train_test_examples(training_rows(open_tables(spark, data_dir)))
    rebalanced_df = rebalance_training_rows(examples_df, recall=recall)
    synthetic_expr = f"{splits.IS_SYNTHETIC} AS synthetic"
    return rebalanced_df.selectExpr(
        "target", *splits.key_columns(), synthetic_expr, "label", "features", "removed"
    )


def approx_rebalance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the train split using both approximate searches, to scale to large campaigns.

    Every original row is returned and the classes are exactly balanced. Only the neighbours used
    for SMOTE and Tomek links may differ from the exact result, and their recall is at least 95%.
    """
    return rebalance_targets(spark, data_dir, CLEANING_RECALL)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example per copy of each training row, with labels but no features."""
    labels_df = training_rows(
        open_tables(spark, data_dir), [*RECEIPT_KEY, *LABELS, "copies"]
    )
    return splits.expand_to_examples(labels_df)


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct training receipt, with the receipt key as its ``id``."""
    features_df = training_rows(open_tables(spark, data_dir))
    return features_df.select(F.struct(*RECEIPT_KEY).alias("id"), *LABELS, "features")
