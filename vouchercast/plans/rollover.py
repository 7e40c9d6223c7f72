"""Append scoring receipts to the training table once all their outcomes are known."""

from calendar import timegm
from datetime import date

from pyspark.sql import functions as F

from vouchercast.functions.dates import SECONDS_PER_DAY
from vouchercast.layout import RECEIPT_KEY, REPURCHASE_DAYS
from vouchercast.operators.orders import with_outcomes
from vouchercast.plans.feature_build import build_features_from_store
from vouchercast.plans.outputs import Outputs
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.feature_tables import (
    append_to_feature_table,
    uses_prior_orders_only,
    read_feature_rows,
    read_table_additions,
)
from vouchercast.sources.tables import Tables

OUTCOME_WINDOW_SECONDS = max(REPURCHASE_DAYS) * SECONDS_PER_DAY


def append_matured_receipts(tables: Tables, outputs: Outputs, as_of: date) -> int:
    """Append the scoring receipts whose longest outcome window closed before ``as_of`` 00:00 UTC.

    Each receipt is added once, with features built using the table's own settings and labels
    derived from subsequent orders. Existing rows are never rewritten and the append is atomic and
    idempotent, so a run can be interrupted or retried. Returns the number of receipts added.
    """
    table = outputs.training_table
    as_of_epoch = timegm(as_of.timetuple())
    is_mature = F.col("voucher_received_time") < as_of_epoch - OUTCOME_WINDOW_SECONDS
    mature_df = tables["scoring_receipts"].where(is_mature).dropDuplicates(RECEIPT_KEY)
    existing_keys_df = read_feature_rows(table).select(*RECEIPT_KEY).distinct()
    feature_settings = uses_prior_orders_only(table), read_table_additions(table)
    new_receipts_df = mature_df.join(existing_keys_df, RECEIPT_KEY, "left_anti")
    features_df = build_features_from_store(
        new_receipts_df, tables, outputs, *feature_settings
    )
    new_df = materialise(features_df.withColumn("copies", F.lit(1)))
    if added_count := new_df.count():
        labelled_df = with_outcomes(new_df, tables["order_history"]).select(
            *new_df.columns, "outcome.*"
        )
        append_to_feature_table(labelled_df, table, as_of)
    return added_count
