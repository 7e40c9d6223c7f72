"""Append synthetic edge-case rows to a small copy of the input tables."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vouchercast.layout import RECEIPT_KEY
from vouchercast.queries.sql import load_statement
from vouchercast.sources.schemas import TABLE_DDLS

# Synthetic, deliberately malformed dates and strings.
INVALID_DATES = [
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00",
    "2024-01",
    "٢٠٢٤-01-05",
    "0000-1-1",
]
EDGE_CASE_STRINGS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    'back\\slash\\"',
    "#hash",
    " ",
    '""',
    "￮",
    "😀",
    "null",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-1-5 03:04:05",
    "2024-03-10 02:30:00",
    "2024-01-05 24:00:00",
    "2024-01-05 3:04:05",
]

EPOCH = datetime(1970, 1, 1)
LATE_TIMESTAMP = datetime(2024, 4, 20)


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLE_DDLS
    }
    for name, rows in _build_edge_case_rows(tables).items():
        edge_cases = pa.Table.from_pylist(rows, tables[name].schema)
        tables[name] = pa.concat_tables([tables[name], edge_cases])
    for name, table in tables.items():
        pq.write_table(table, target_dir / f"{name}.parquet")
    return target_dir


def _build_edge_case_rows(tables: dict[str, pa.Table]) -> dict[str, list[dict]]:
    training_receipt, training_activity = _find_receipt_with_features(
        tables, "training"
    )
    scoring_receipt, scoring_activity = _find_receipt_with_features(tables, "scoring")
    # Receipts that differ only in their voucher code have identical features.
    code_variants = [{"voucher_code_received": f"TWIN-{i}"} for i in range(70)]
    edge_case_codes = [{"voucher_code_received": text} for text in EDGE_CASE_STRINGS]
    invalid_dates = [
        {"voucher_code_received": f"UNDATED-{i}", "voucher_received_date": text}
        for i, text in enumerate(INVALID_DATES)
    ]
    promotions = [{"promotionid_received": None}, {"promotionid_received": 1}]
    overrides = edge_case_codes + invalid_dates + promotions

    received_at = EPOCH + timedelta(seconds=scoring_receipt["voucher_received_time"])
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=15)
    boundary_offsets = [-epsilon, timedelta(0), epsilon, window, window + epsilon]
    base_order = {
        "orderid": 1,
        "order_time": received_at,
        "loaded_at": LATE_TIMESTAMP,
        "promotionid_used": 0,
    }
    base_log = {
        "userid": scoring_receipt["userid"],
        "lag_days": 0,
        "activity_date": scoring_receipt["voucher_received_date"],
        "event_name": "search",
        "event_count": 3,
        "loaded_at": LATE_TIMESTAMP,
    }
    return {
        "training_receipts": [training_receipt] * 5
        + [
            training_receipt | variant | {"used": int(i % 5 == 0)}
            for i, variant in enumerate(code_variants)
        ]
        + [training_receipt | override for override in overrides]
        + [
            training_receipt | scoring_receipt | {"userid": user_id}
            for user_id in range(len(boundary_offsets))
        ],
        "scoring_receipts": [scoring_receipt] * 2
        + [scoring_receipt | override for override in overrides]
        + [
            scoring_receipt | {"userid": user_id}
            for user_id in range(len(boundary_offsets))
        ],
        "receipt_activity": [training_activity, scoring_activity]
        + [training_activity | override for override in code_variants + overrides]
        + [scoring_activity | override for override in overrides],
        "voucher_mechanics": [{"promotionid_received": 1, "max_value": float("nan")}],
        "user_profiles": [
            {"userid": i, "birthday": day} for i, day in enumerate(INVALID_DATES)
        ]
        + [
            {"userid": 20 + i, "registration_time": time}
            for i, time in enumerate(EDGE_CASE_TIMESTAMPS)
        ],
        "view_logs": [base_log | {"event_name": text} for text in EDGE_CASE_STRINGS]
        + [base_log | {"activity_date": text} for text in INVALID_DATES]
        + [base_log | {"lag_days": lag} for lag in (-1, 31, 2**31 - 1)]
        + [base_log | {"event_count": count} for count in (None, 2, -2)],
        "order_history": [
            base_order
            | {
                "userid": user_id,
                "order_time": received_at + offset,
                "total_price": Decimal("1.25"),
            }
            | {"voucher_code_used": scoring_receipt["voucher_code_received"]}
            for user_id, offset in enumerate(boundary_offsets)
        ]
        + [
            base_order | {"userid": 30, "voucher_code_used": text}
            for text in EDGE_CASE_STRINGS
        ]
        + [
            base_order | {"userid": 31, "total_price": Decimal(price)}
            for price in (5, -5)
        ]
        + [base_order | {"userid": 32, "total_price": Decimal("9999999999999999.99")}]
        * 2,
        "events": [
            {"user_id": 1, "ts": LATE_TIMESTAMP, "event_type": kind}
            for kind in ("signup", "", None)
        ],
    }


def _find_receipt_with_features(
    tables: dict[str, pa.Table], source: str
) -> tuple[dict, dict]:
    """Return a receipt that is retained by every feature join, along with its activity row."""
    with duckdb.connect() as db:
        for name, table in tables.items():
            db.register(name, table)
        join_key = ", ".join(RECEIPT_KEY)
        subquery = f"(FROM ({load_statement(f'{source}_features')}) ORDER BY {join_key} DESC LIMIT 1 OFFSET 30)"
        receipt, activity = (
            db.sql(f"FROM {name} SEMI JOIN {subquery} USING ({join_key})")
            .to_arrow_table()
            .to_pylist()[0]
            for name in (f"{source}_receipts", "receipt_activity")
        )
    return receipt, activity
