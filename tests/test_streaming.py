"""Streams neither lose nor duplicate records when a micro-batch is replayed after a restart."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.samples import make_input_df
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.stores import LagStore
from vouchercast.streaming import aggregates, receipts
from vouchercast.streaming.running import read_parquet_stream


def append_to_stream(source_dir, table: str, *rows: dict):
    """Append a Parquet file to the table's source directory and return a stream over all its files."""
    make_input_df(source_dir.spark, table, *rows).coalesce(1).write.parquet(
        (source_dir / table).path, "append"
    )
    return read_parquet_stream(source_dir / table, table)


def make_log_rows(lags) -> list[dict]:
    """Return one search event per lag, all with an anchor date of 31 January."""
    row = {"userid": 1, "event_name": "search", "event_count": 1}
    return [
        row | {"lag_days": lag, "activity_date": f"2024-1-{31 - lag}"} for lag in lags
    ]


def test_batch_committed_before_crash_is_counted_once(folder, monkeypatch):
    store = LagStore(folder / "store")
    original_deliver = LedgerTable.deliver

    def deliver_then_crash(*args):
        original_deliver(*args)
        raise RuntimeError("power cut")

    logs_df = append_to_stream(folder, "view_logs", *make_log_rows([0, 0]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(LedgerTable, "deliver", deliver_then_crash)
        aggregates.keep_lag_sums(logs_df, store).awaitTermination()
    aggregates.keep_lag_sums(
        append_to_stream(folder, "view_logs", *make_log_rows([0])), store
    ).awaitTermination()
    assert [row.search for row in store.read().collect()] == [3]


def test_stream_rejects_store_built_by_batch_job(spark, folder):
    store = LagStore(folder / "store")
    store.rebuild(make_input_df(spark, "view_logs", *make_log_rows([0])))
    with pytest.raises(ValueError, match="does not know"):
        aggregates.keep_lag_sums(
            append_to_stream(folder, "view_logs", *make_log_rows([0])), store
        )


def test_anchor_is_emitted_once_when_all_lags_have_arrived(folder):
    sink = LedgerTable(folder / "announced")
    for lags, expected_count in [([*range(1, 31), 30], 0), ([0], 1), (range(31), 1)]:
        logs_df = append_to_stream(folder, "view_logs", *make_log_rows(lags))
        aggregates.announce_complete_anchors(logs_df, sink).awaitTermination()
        assert sink.read().count() == expected_count


def test_duplicate_join_keys_fan_out_regardless_of_arrival_order(spark, folder):
    key = {
        "userid": 1,
        "promotionid_received": 2,
        "voucher_code_received": "CODE",
        "voucher_received_time": 3,
    }
    null_code_key = key | {"voucher_code_received": None}
    terms_df = make_input_df(spark, "voucher_mechanics", key)
    output_dir = folder / "matches"
    for num_receipts, num_activity_rows, expected_matches in [(2, 0, 0), (1, 2, 6)]:
        streams = (
            append_to_stream(
                folder, "scoring_receipts", null_code_key, *[key] * num_receipts
            ),
            append_to_stream(
                folder, "receipt_activity", null_code_key, *[key] * num_activity_rows
            ),
        )
        receipts.match_receipt_activity(
            *streams, terms_df, output_dir
        ).awaitTermination()
        matched_rows = receipts.read_matches(output_dir).collect()
        assert [row.activity for row in matched_rows] == [[0] * 31] * expected_matches
