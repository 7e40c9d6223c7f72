"""Streaming jobs that join receipts to their activity, predict labels and monitor accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchercast.layout import ACTIVITY_FEATURES, RECEIPT_KEY, TERM_FEATURES
from vouchercast.models.scoring import score_ensemble_by_target
from vouchercast.operators.features import expand_receipt_copies
from vouchercast.operators.metrics import accuracy, confusion
from vouchercast.operators.skew import deduplicate_within_batches
from vouchercast.plans.prediction import Labeller
from vouchercast.runtime.folders import Location
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.schemas import RECEIPT_KEY_DDL
from vouchercast.streaming.running import write_stream_to_table, start


def enrich_receipts(
    receipts: DataFrame, activity: DataFrame, terms: DataFrame
) -> DataFrame:
    """Join receipts to their activity rows and voucher terms, filling null features with 0.

    Duplicates are collapsed into counts before the join and expanded after it to limit state size.
    """
    activity_exprs = ", ".join(f"coalesce({name}, 0)" for name in ACTIVITY_FEATURES)
    activity_df = deduplicate_within_batches(activity).selectExpr(
        *RECEIPT_KEY,
        f"array({activity_exprs}) AS activity",
        "copies AS activity_copies",
    )
    matched_df = deduplicate_within_batches(receipts.select(*RECEIPT_KEY)).join(
        activity_df, RECEIPT_KEY
    )
    enriched_df = matched_df.join(
        terms.fillna(0, TERM_FEATURES), "promotionid_received"
    )
    counted_df = enriched_df.withColumn("copies", F.expr("copies * activity_copies"))
    return expand_receipt_copies(counted_df).select(
        *RECEIPT_KEY, *TERM_FEATURES, "activity"
    )


def match_receipt_activity(
    receipts: DataFrame,
    activity: DataFrame,
    terms: DataFrame,
    output: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a stream-stream join of receipts and activity, appending each match once both arrive."""
    enriched_df = enrich_receipts(receipts, activity, terms)
    writer = enriched_df.writeStream.format("parquet").option("path", output.path)
    return start(writer, output, interval)


def read_matches(output: Location) -> DataFrame:
    """Read the joined rows from all committed micro-batches."""
    schema = f"{RECEIPT_KEY_DDL}, discount int, max_value double, activity array<int>"
    return output.spark.read.schema(schema).parquet(output.path)


def label_arriving_receipts(
    receipts: DataFrame,
    labeller: Labeller,
    labelled: LedgerTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming receipt with its five predicted labels. The stream is stateless."""
    return write_stream_to_table(receipts, labelled, interval, labeller.label)


class AccuracyMonitor:
    """Tracks the ensemble's confusion matrix counts per target and receipt date."""

    def __init__(self, folder: Location):
        self.table = LedgerTable(folder, ["target", "receipt_date"])

    def watch(
        self, receipts: DataFrame, labeller: Labeller, interval: str | None = None
    ) -> StreamingQuery:
        """Score labelled receipts as they arrive and update the counts for their receipt dates."""

        def compute_updated_counts(batch_df: DataFrame) -> DataFrame:
            features_df = labeller.features(batch_df).withColumnRenamed(
                "anchor_date", "receipt_date"
            )
            counts_df = confusion(
                score_ensemble_by_target(features_df, labeller.models), self.table.key
            )
            return self.table.added_to_stored(counts_df)

        return write_stream_to_table(
            receipts, self.table, interval, compute_updated_counts
        )

    def read(self) -> DataFrame:
        """Return the cumulative counts with a derived ``accuracy`` column."""
        return self.table.read().select("*", accuracy())
