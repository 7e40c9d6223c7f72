"""Tests that CSV ingestion preserves values and rejects or quarantines invalid input."""

from datetime import date
from pathlib import Path

import pytest
from vouchercast.layout import LAGS
from vouchercast.plans.ingest import ingest_exports, ingest_lag_logs
from vouchercast.runtime.frames import get_partition_count
from vouchercast.sources.csv_files import CsvExports, log_date_column
from vouchercast.sources.schemas import (
    EXPORTED_TABLES,
    SchemaMismatchError,
    get_table_schema,
)
from vouchercast.sources.tables import ParquetTables

TERMS_HEADER = "promotionid_received,discount,max_value"


@pytest.fixture
def empty_exports(tmp_path) -> Path:
    for table in EXPORTED_TABLES:
        (tmp_path / f"{table}.csv").write_text(
            ",".join(get_table_schema(table).names) + "\n"
        )
    for lag in LAGS:
        header = f"userid,{log_date_column(lag)},event_name,count\n"
        (tmp_path / f"view_log_{lag}.csv").write_text(header)
    return tmp_path


def append_lines(path: Path, *lines: str) -> None:
    path.write_text(path.read_text() + "".join(f"{line}\n" for line in lines))


def test_reads_file_with_bom_crlf_and_custom_name(folder, tmp_path):
    (tmp_path / "Terms.csv").write_bytes(f"﻿{TERMS_HEADER}\r\n7,,2.5\r\n".encode())
    exports = CsvExports(folder, {"voucher_mechanics": "Terms.csv"})
    assert [tuple(row) for row in exports["voucher_mechanics"].collect()] == [
        (7, None, 2.5)
    ]


def test_splittable_file_is_read_into_multiple_partitions(folder, tmp_path):
    (tmp_path / "voucher_mechanics.csv").write_text(
        f"{TERMS_HEADER}\n" + "7,5,2.5\n" * 200_000
    )
    terms_df = CsvExports(folder, splittable=["voucher_mechanics"])["voucher_mechanics"]
    assert get_partition_count(terms_df) > 1
    assert terms_df.where("discount = 5").count() == 200_000


def test_rejects_missing_files_and_mismatched_headers(folder, empty_exports):
    with pytest.raises(FileNotFoundError, match="elsewhere.csv"):
        CsvExports(folder, {"view_log_30": "elsewhere.csv"}).read("view_logs")
    (empty_exports / "view_log_4.csv").write_text(
        "userid,5_day_before,event_name,count\n"
    )
    with pytest.raises(SchemaMismatchError, match="view_log_4"):
        CsvExports(folder).read("view_logs")
    (empty_exports / "voucher_mechanics.csv").write_text(
        "promotionid_received,discount\n"
    )
    with pytest.raises(SchemaMismatchError, match="max_value"):
        CsvExports(folder).read("voucher_mechanics")


@pytest.mark.parametrize("splittable", [[], ["voucher_mechanics", "view_logs"]])
def test_columns_can_be_read_by_name(folder, empty_exports, splittable):
    terms_path = empty_exports / "voucher_mechanics.csv"
    terms_path.write_text(
        ',max_value,a.note,promotionid_received,discount\n0,2.5,"x,y",7,\n'
    )
    (empty_exports / "view_log_3.csv").write_text(
        "count,event_name,3_day_before,userid\n4,search,2024-02-27,1\n"
    )
    with pytest.raises(SchemaMismatchError):
        CsvExports(folder).read("voucher_mechanics")

    exports = CsvExports(folder, splittable=splittable, by_name=True)
    assert exports["voucher_mechanics"].collect() == [(7, None, 2.5)]
    assert exports.read("voucher_mechanics", lenient=True).first()[:4] == (
        7,
        None,
        2.5,
        None,
    )
    assert exports["view_logs"].collect() == [(1, 3, "2024-02-27", "search", 4)]
    for header in ("discount,promotionid_received", f"{TERMS_HEADER},discount"):
        terms_path.write_text(f"{header}\n")
        with pytest.raises(SchemaMismatchError):
            exports.read("voucher_mechanics")


@pytest.mark.parametrize("splittable", [[], ["voucher_mechanics"]])
def test_columns_are_resolved_per_file_header(folder, tmp_path, splittable):
    parts_dir = tmp_path / "voucher_mechanics.csv"
    parts_dir.mkdir()
    (parts_dir / "a.csv").write_text(f"{TERMS_HEADER}\n1,5,2.5\n")
    (parts_dir / "b.csv").write_text("discount,promotionid_received,max_value\n6,2,\n")
    (parts_dir / "c.csv").write_text(
        f'x,x,Discount,"two\tparts",{TERMS_HEADER}\na,b,c,d,3,7,1\n'
    )
    exports = CsvExports(folder, splittable=splittable, by_name=True)
    assert sorted(exports["voucher_mechanics"].collect()) == [
        (1, 5, 2.5),
        (2, 6, None),
        (3, 7, 1),
    ]
    for header in (
        "discount,max_value",
        f"{TERMS_HEADER},discount",
        TERMS_HEADER + ",x" * 9_000,
    ):
        (parts_dir / "b.csv").write_text(f"{header}\n")
        with pytest.raises(SchemaMismatchError, match="b.csv"):
            exports.read("voucher_mechanics")


def test_rejects_mismatched_header_in_any_part_file(folder, tmp_path):
    parts_dir = tmp_path / "voucher_mechanics.csv"
    parts_dir.mkdir()
    for index in range(5):
        header = (
            "promotionid_received,max_value,discount" if index == 2 else TERMS_HEADER
        )
        (parts_dir / f"part-{index}.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(Exception, match="part-2"):
        CsvExports(folder)["voucher_mechanics"].collect()


def test_malformed_lines_are_quarantined_with_source_file(spark, folder, empty_exports):
    # Synthetic lines; all but the first are deliberately malformed.
    append_lines(
        empty_exports / "voucher_mechanics.csv", "1,5,2.5", "2,five,1", "3,5", "4,5,6,7"
    )
    ingested = ingest_exports(
        CsvExports(folder), folder / "tables", folder / "quarantine"
    )
    assert [tuple(row) for row in ingested["voucher_mechanics"].collect()] == [
        (1, 5, 2.5)
    ]
    quarantined = spark.read.parquet(
        (folder / "quarantine/voucher_mechanics").path
    ).collect()
    lines = sorted(row.malformed_line.strip() for row in quarantined)
    assert lines == ["2,five,1", "3,5", "4,5,6,7"]
    assert all(row.source_file.endswith("voucher_mechanics.csv") for row in quarantined)
    with pytest.raises(Exception, match="voucher_mechanics.csv"):
        CsvExports(folder)["voucher_mechanics"].collect()


def test_log_lines_get_anchor_date_or_are_quarantined_with_reason(
    spark, folder, empty_exports
):
    # Synthetic lines; all but the first are deliberately invalid.
    lines = ["1,2024-2-27, search,300", ",2024-02-27,,", "1,soon,,", "x,2024-02-27,,"]
    append_lines(empty_exports / "view_log_3.csv", *lines)
    (row,) = ingest_lag_logs(
        CsvExports(folder), folder / "logs", folder / "quarantine"
    ).collect()
    assert tuple(row) == (1, 3, date(2024, 2, 27), date(2024, 3, 1), " search", 300)
    quarantined = spark.read.parquet((folder / "quarantine").path).collect()
    assert sorted(row.reason for row in quarantined) == [
        "bad_date",
        "malformed",
        "no_user",
    ]


def test_rejects_parquet_table_with_mismatched_schema(spark, folder):
    mismatched_df = spark.range(1).selectExpr(
        "id AS promotionid_received", "'5' AS discount"
    )
    mismatched_df.write.parquet((folder / "voucher_mechanics.parquet").path)
    with pytest.raises(
        SchemaMismatchError, match="discount should be int.*max_value.*missing"
    ):
        ParquetTables(folder)["voucher_mechanics"]
