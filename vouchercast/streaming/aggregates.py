"""Streaming jobs that maintain aggregates by running the batch operators statefully."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vouchercast.layout import ANCHOR_KEY, LAG_KEY
from vouchercast.operators.events import (
    ALL_LAGS_MASK,
    with_anchor_date,
    compute_lag_masks,
    lag_sums,
)
from vouchercast.operators.orders import sum_orders_by_user
from vouchercast.operators.skew import deduplicate_within_batches
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.stores import LagStore, OrderTotalsStore
from vouchercast.streaming.running import write_stream_to_table


def keep_lag_sums(
    logs: DataFrame, store: LagStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the lag sums changed by each micro-batch. The stream must be the only writer."""
    # Materialise each batch, or sampling for range partitioning would run the state update twice.
    return write_stream_to_table(lag_sums(logs), store.table, interval, materialise)


def keep_order_totals(
    orders: DataFrame, store: OrderTotalsStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the user totals changed by each micro-batch. The stream must be the only writer."""
    return write_stream_to_table(sum_orders_by_user(orders), store.table, interval)


def announce_complete_anchors(
    logs: DataFrame, announced: LedgerTable, interval: str | None = None
) -> StreamingQuery:
    """Append each anchor exactly once, in the micro-batch that contains its last missing lag.

    Rows are deduplicated by anchor and lag before they update the anchor's bitmask. A complete
    mask is therefore never updated again, and no micro-batch has to read the output table.
    """
    lags_df = deduplicate_within_batches(
        with_anchor_date(logs).select(*LAG_KEY)
    ).dropDuplicates(LAG_KEY)
    complete_df = (
        compute_lag_masks(lags_df)
        .where(f"lag_mask = {ALL_LAGS_MASK}")
        .select(*ANCHOR_KEY)
    )
    return write_stream_to_table(complete_df, announced, interval)
