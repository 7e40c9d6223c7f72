"""End-to-end tests with synthetic extra profile and promotion columns, from exports to predictions."""

from datetime import date

import numpy as np
import pytest
from vouchercast.plans.feature_build import (
    build_training_features,
)
from vouchercast.plans.outputs import Outputs
from vouchercast.plans.rollover import append_matured_receipts
from vouchercast.runtime.folders import Location
from vouchercast.sources.csv_files import (
    CsvExports,
    read_csv_with_inferred_schema,
    write_csv,
)
from vouchercast.sources.schemas import EXPORTED_TABLES, SchemaMismatchError

EXTRA_COLUMN_EXPRS = {
    "user_profiles": [
        "nullif(userid % 7, 0) AS `age (y.)`",
        "'gold' AS tier",
        "0.5 AS discount",
    ],
    "voucher_mechanics": ["promotionid_received * 2 AS copies"],
}


@pytest.fixture(scope="module")
def wider(spark, tables, tmp_path_factory) -> dict:
    folder = Location(spark, str(tmp_path_factory.mktemp("exports")))
    for name, columns in EXTRA_COLUMN_EXPRS.items():
        write_csv(tables[name].selectExpr("*", *columns), folder / f"{name}.csv")
    exports = CsvExports(folder, extra_columns=True)
    table_names = [*EXPORTED_TABLES, "view_logs"]
    return {
        name: (exports if name in EXTRA_COLUMN_EXPRS else tables)[name]
        for name in table_names
    }


@pytest.fixture(scope="module")
def outputs(spark, wider, tmp_path_factory) -> Outputs:
    layout = Outputs(Location(spark, str(tmp_path_factory.mktemp("outputs"))))
    build_training_features(wider, layout, extra_columns=True)
    assert append_matured_receipts(wider, layout, date(2024, 6, 1))
    return layout


def test_schema_inference_uses_all_rows_and_preserves_values(folder, tmp_path):
    lines = [
        "whole,late,huge,text,day,suffix,blank,padded",
        *["9007199254740993,1,1,007,2024-01-05,1,,1"] * 5_000,
        '-3,2.5e1,9223372036854775808,"a,\nb",2024-01-06,1d,, 1',
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    df = read_csv_with_inferred_schema(folder / "any.csv")
    expected_dtypes = "bigint double double string string string double string"
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes.split()
    assert set(df.collect()) == {
        (9007199254740993, 1, 1, "007", "2024-01-05", "1", None, "1"),
        (-3, 25, 2**63, "a,\nb", "2024-01-06", "1d", None, " 1"),
    }
    with pytest.raises(SchemaMismatchError, match="userid"):
        CsvExports(folder, {"user_profiles": "any.csv"}, extra_columns=True)[
            "user_profiles"
        ]
