"""Persisted aggregates shared across feature builds, so that raw data is scanned only once."""

from pyspark.sql import DataFrame

from vouchercast.functions.dates import receipt_date
from vouchercast.layout import ANCHOR_KEY, EVENTS, LAG_KEY
from vouchercast.operators.events import lag_sums
from vouchercast.operators.orders import apply_zero_spend_rule, sum_orders_by_user
from vouchercast.runtime.folders import Location
from vouchercast.sources.buckets import BucketedTable
from vouchercast.sources.ledger import LedgerTable, filter_to_range


class LagStore:
    """Event sums per anchor and lag, partitioned by lag and clustered by date for data skipping."""

    def __init__(self, folder: Location):
        self.table = LedgerTable(
            folder, LAG_KEY, "anchor_date", partition_by=["lag_days"]
        )

    def rebuild(self, logs_df: DataFrame) -> None:
        """Overwrite the store with sums computed from ``logs_df``."""
        self.table.replace(lag_sums(logs_df))

    def merge(self, batch_id: str, logs_df: DataFrame) -> bool:
        """Add new or late-arriving logs to the sums. Return false if already merged."""
        return self.table.accumulate(batch_id, lag_sums(logs_df))

    def read(self) -> DataFrame:
        """Return the sums, failing if the store was never built."""
        return self.table.read().select(*LAG_KEY, *EVENTS)

    def read_for(self, receipts_df: DataFrame) -> DataFrame:
        """Return the sums for the receipts' date range, using the bucketed copy if it exists."""
        dates_df = receipts_df.select(receipt_date().alias("anchor_date"))
        bucketed_table = self._by_anchor()
        # Use a sort-merge join: buckets are sorted by anchor and may be too large for a hash join.
        sums_df = (
            bucketed_table.read().hint("merge")
            if bucketed_table.exists()
            else self.read()
        )
        return filter_to_range(sums_df, dates_df, "anchor_date")

    def bucket(self, num_buckets: int) -> bool:
        """Write a copy bucketed by anchor, unless one exists. Return whether it was written.

        The sums are by far the largest input, and feature builds join and group them by anchor.
        Bucketing avoids that shuffle. The next merge or rebuild invalidates the copy.
        The bucket key includes the date to spread a bot's history over all buckets and avoid skew.
        """
        if (bucketed_table := self._by_anchor()).exists():
            return False
        bucketed_table.write(self.read(), ANCHOR_KEY[::-1], num_buckets)
        return True

    def _by_anchor(self) -> BucketedTable:
        return BucketedTable(
            self.table.folder / "by_anchor" / f"{self.table.version():08d}"
        )


class OrderTotalsStore:
    """Order totals per user.

    Raw sums are stored and the zero-spend rule is applied on read, so a user's promotion count is
    not lost when their total spend is temporarily 0.
    """

    def __init__(self, folder: Location):
        self.table = LedgerTable(folder, ["userid"])

    def rebuild(self, orders_df: DataFrame) -> None:
        """Overwrite the store with totals computed from ``orders_df``."""
        self.table.replace(sum_orders_by_user(orders_df))

    def merge(self, batch_id: str, orders_df: DataFrame) -> bool:
        """Add new or late-arriving orders to the totals. Return false if already merged."""
        return self.table.accumulate(batch_id, sum_orders_by_user(orders_df))

    def read(self) -> DataFrame:
        """Return the totals, failing if the store was never built."""
        return apply_zero_spend_rule(self.table.read())
