"""Stream incoming Parquet files and write each micro-batch exactly once.

None of the streams uses a watermark, because rows can arrive weeks late and must not be dropped.
State is therefore kept off-heap in RocksDB, unless the session configures another state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import set_defaults
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.schemas import get_table_schema

# A stream stores its checkpoint inside its output folder, so the two stay in sync.
CHECKPOINT_FOLDER = "_stream"
STREAM_BATCH_PREFIX = "stream"

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    input_folder: Location, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the table's declared schema."""
    set_defaults(input_folder.spark, STATE_STORE_SETTINGS)
    reader = input_folder.spark.readStream.schema(get_table_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        input_folder.path
    )


def start(
    writer: DataStreamWriter, output: Location, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. Without an ``interval``, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = (output / CHECKPOINT_FOLDER).path
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def write_stream_to_table(
    stream_df: DataFrame,
    table: LedgerTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Write each micro-batch's new or updated rows to a table, skipping replayed batches."""
    if table.exists() and table.deliveries() != [STREAM_BATCH_PREFIX]:
        raise ValueError(
            f"{table.folder.path} holds rows that this stream's state does not know"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_delivery(STREAM_BATCH_PREFIX, batch_id):
            # The rows are already written, but the batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.deliver(STREAM_BATCH_PREFIX, transform(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(writer, table.folder, interval)
