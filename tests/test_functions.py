"""Tests for date parsing, epoch conversion and label thresholds against hand-computed values."""

from datetime import date

from pyspark.sql import functions as F

from tests.support.odd_rows import INVALID_DATES
from vouchercast.functions.dates import (
    birthday_epoch,
    readable_date,
    readable_time_epoch,
)
from vouchercast.functions.values import predicted_label
from vouchercast.layout import FEATURES, timestep_indices
from vouchercast.runtime.frames import create_small_dataframe


def assert_evaluates_to(spark, column_fn, cases: dict, dtype: str = "string") -> None:
    input_df = create_small_dataframe(
        spark, [[value] for value in cases], f"value {dtype}"
    )
    actual = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_parses_only_valid_year_month_day_dates(spark):
    valid = {"2024-1-5": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)}
    invalid = [
        None,
        "2023-02-29",
        "2024-13-01",
        "17/01/2024",
        "12024-1-5",
        *INVALID_DATES,
    ]
    assert_evaluates_to(spark, readable_date, valid | dict.fromkeys(invalid))


def test_converts_timestamps_to_utc_epoch_seconds(spark):
    # The last valid timestamp falls in a DST gap in the test session's time zone.
    valid = {
        "2017-01-02 03:04:05": 1483326245,
        "2017-1-2 03:04:05": 1483326245,
        "2024-03-10 02:30:00": 1710037800,
    }
    invalid = [
        None,
        "2017-01-02",
        "2017-01-02 24:00:00",
        "2017-02-30 03:04:05",
        "pending",
    ]
    assert_evaluates_to(spark, readable_time_epoch, valid | dict.fromkeys(invalid))


def test_unknown_and_early_birthdays_map_to_sentinel_values(spark):
    unknown = dict.fromkeys([None, "unknown"], 2145916800)
    early = dict.fromkeys(["1965-05-05", "1970-01-02", "1970-01-03"], 172800)
    assert_evaluates_to(
        spark, birthday_epoch, unknown | early | {"1990-06-15": 645408000}
    )


def test_predicted_label_is_positive_only_above_threshold(spark):
    assert_evaluates_to(
        spark, predicted_label, {0.0: 0, 0.5: 0, 0.500001: 1, float("nan"): 0}, "double"
    )


def test_timesteps_are_ordered_oldest_to_newest():
    static_indices = [0, 1, 2, 3, 4, 5, 6, 193, 194, 195]
    assert len(set(FEATURES)) == 196
    assert timestep_indices(196)[0] == [37, 188, 189, 190, 191, 192, *static_indices]
    assert timestep_indices(196)[30] == [7, 38, 39, 40, 41, 42, *static_indices]
    assert timestep_indices(197)[30] == [
        8,
        39,
        40,
        41,
        42,
        43,
        *range(8),
        194,
        195,
        196,
    ]
