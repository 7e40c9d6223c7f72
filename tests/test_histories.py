"""Tests for aggregating per-lag event sums into one array per user and anchor date."""

import re

from vouchercast.layout import EVENTS, LAGS
from vouchercast.operators.events import build_anchor_histories
from vouchercast.runtime.frames import create_small_dataframe

USER_LAGS = [LAGS, [0], [30], [7, 8, 24], range(8, 16)]


def make_event_counts(lag: int) -> list[int]:
    return [lag + 1, -lag, 0, 2**40 + lag, 7]


def test_histories_are_collected_by_block_and_preserve_lag_positions(spark, capsys):
    rows = [
        (user, lag, *make_event_counts(lag))
        for user, lags in enumerate(USER_LAGS)
        for lag in lags
    ]
    schema = ", ".join(
        ["userid long, lag_days int", *(f"{name} long" for name in EVENTS)]
    )
    sums_df = create_small_dataframe(spark, rows[::-1], schema).selectExpr(
        "*", "DATE '2024-01-31' anchor_date"
    )
    histories_df = build_anchor_histories(sums_df.repartition(3))
    for history, lags in zip(
        histories_df.orderBy("userid").collect(), USER_LAGS, strict=True
    ):
        assert history.lags_present == len(lags)
        assert history.counts == [
            count * (lag in lags) for lag in LAGS for count in make_event_counts(lag)
        ]

    histories_df.explain()
    assert set(re.findall(r"collect_list\(struct\((\w+)", capsys.readouterr().out)) == {
        "block"
    }
