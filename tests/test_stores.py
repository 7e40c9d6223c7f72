"""Table stores apply each batch exactly once and write atomically."""

from datetime import datetime
from decimal import Decimal

import pytest
from tests.support.samples import make_counted_df, random_features, make_input_df
from vouchercast.operators import events, skew
from vouchercast.plans.feature_build import (
    pivot_with_saved_vocabulary,
)
from vouchercast.plans.model_inputs import ModelInputs
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.sources import ledger
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.stores import LagStore, OrderTotalsStore
from vouchercast.sources.tables import write_table


def make_key_value_df(spark, **values):
    return create_small_dataframe(spark, values.items(), "key string, value bigint")


def make_view_logs_df(spark, *event_names: str):
    row = {
        "userid": 1,
        "lag_days": 3,
        "activity_date": "2024-02-27",
        "event_count": 200,
    }
    return make_input_df(
        spark, "view_logs", *(row | {"event_name": name} for name in event_names)
    )


def test_upserts_replace_by_key_and_survive_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_FOLDERS", 4)
    table = LedgerTable(folder, ["key"])
    table.replace(make_key_value_df(spark, a=1, b=2))
    snapshot_df = table.read()
    assert table.deliver("monday", make_key_value_df(spark, b=3, c=4))
    assert table.deliver("tuesday", make_key_value_df(spark, c=None))
    assert dict(table.read().collect()) == {"a": 1, "b": 3, "c": None}
    assert table.deliver("wednesday", make_key_value_df(spark))
    assert len(table.unused_folders()) == 4
    assert not table.deliver("monday", make_key_value_df(spark, b=9))
    assert dict(table.read().collect()) == {"a": 1, "b": 3, "c": None}
    assert table.deliveries() == ["monday", "tuesday", "wednesday"]
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 2}


def test_appends_are_compacted_by_generation(spark, folder, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_FOLDERS", 2)
    writer = LedgerTable(folder)
    reader = LedgerTable(folder)
    for batch_id in range(5):
        assert writer.deliver("stream", make_key_value_df(spark, a=batch_id), batch_id)
        assert reader.has_delivery("stream", batch_id)
    assert sorted(row.value for row in reader.read().collect()) == [0, 1, 2, 3, 4]
    assert len(folder.glob("data/*")) - len(reader.unused_folders()) == 2


def test_failed_table_write_can_be_retried(spark, folder):
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('executor lost'), id) AS id"
    )
    with pytest.raises(Exception, match="executor lost"):
        write_table(failing_df, folder / "table")
    assert write_table(spark.range(8), folder / "table").count() == 8


def test_model_inputs_write_is_idempotent(spark, folder):
    inputs = ModelInputs.prepare(
        make_counted_df(spark, random_features(8), [0, 1] * 4), ["repur90"]
    )
    assert inputs.write(folder).count() == inputs.write(folder).count() == 8


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = LedgerTable(folder, ["key"])
    table.replace(make_key_value_df(spark, a=1))
    failing_expr = "if(id = 7, raise_error('executor lost'), id) AS value"
    with pytest.raises(Exception, match="executor lost"):
        table.deliver(
            "monday", spark.range(8).selectExpr("string(id) AS key", failing_expr)
        )
    assert dict(table.read().collect()) == {"a": 1}
    assert table.accumulate("monday", make_key_value_df(spark, a=2))
    assert dict(table.read().collect()) == {"a": 3}


def test_promotion_order_count_is_restored_when_spend_becomes_nonzero(spark, folder):
    store = OrderTotalsStore(folder)
    order = {"userid": 1, "promotionid_used": 0, "order_time": datetime(2024, 1, 1)}
    for day, (price, expected_count) in enumerate([(5, 1), (-5, 0), (2, 3)]):
        batch_df = make_input_df(
            spark, "order_history", order | {"total_price": Decimal(price)}
        )
        store.merge(f"day-{day}", batch_df)
        assert store.read().first().promotion_orders == expected_count


def test_empty_lag_store_accepts_batches_and_prunes_lag_partitions(
    spark, folder, capsys
):
    store = LagStore(folder)
    store.rebuild(make_view_logs_df(spark))
    assert store.read().count() == 0
    store.merge("night", make_view_logs_df(spark, "search", "search", "unknown"))
    single_lag_df = store.read().where("lag_days = 3")
    assert [(row.search, row.view_item) for row in single_lag_df.collect()] == [
        (400, 0)
    ]
    single_lag_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(lag_days" in capsys.readouterr().out


def test_lag_store_pushes_down_receipt_date_filter(spark, folder, capsys):
    store = LagStore(folder)
    store.rebuild(make_view_logs_df(spark, "search"))
    for day, expected_count in [("unknown", 0), ("2024-3-2", 0), ("2024-3-1", 1)]:
        sums_df = store.read_for(
            make_input_df(spark, "scoring_receipts", {"voucher_received_date": day})
        )
        assert sums_df.count() == expected_count
    sums_df.explain("formatted")
    assert "GreaterThanOrEqual(anchor_date,2024-03-01)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "most_sums, most_bytes",
    [(1, 999), (64, 999), (64, 0)],
    ids=["sparse", "dense", "salted"],
)
def test_saved_vocabulary_keeps_pivot_columns_stable(
    spark, folder, monkeypatch, most_sums, most_bytes
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(events, "MAX_VOCABULARY_BYTES", most_bytes)
    monkeypatch.setattr(events, "MAX_PIVOT_SUMS", most_sums)
    pivoted_df = pivot_with_saved_vocabulary(
        make_view_logs_df(spark, "c", "b", "b"), folder
    )
    assert pivoted_df.first().counts == [400, 200]
    assert pivot_with_saved_vocabulary(
        make_view_logs_df(spark, "a", "c"), folder
    ).first().counts == [0, 200]
