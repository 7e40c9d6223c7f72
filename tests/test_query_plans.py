"""Tests that feature query plans avoid Python UDFs, unnecessary reads and single-partition stages."""

import re

import pytest

from vouchercast.operators import audits, orders, skew
from vouchercast.operators.features import LookupTables, build_receipt_features
from vouchercast.sources.tables import union_receipts

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "Python",
    "MapInArrow",
]

QUERY_BUILDERS = {
    "features": lambda tables: build_receipt_features(
        tables["training_receipts"], LookupTables.of(tables)
    ),
    "totals": lambda tables: orders.with_totals_at_receipt(
        union_receipts(tables), tables["order_history"]
    ),
    "outcomes": lambda tables: orders.with_outcomes(
        union_receipts(tables), tables["order_history"]
    ),
    "attrition": lambda tables: audits.count_receipt_attrition(
        union_receipts(tables), tables
    ),
}


@pytest.fixture
def explain(spark, tables, capsys):
    """Yield a function that returns a query's plan, with auto-broadcast disabled to mimic large tables."""

    def explain_query(name: str) -> str:
        QUERY_BUILDERS[name](tables).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_query
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def iter_scan_nodes(plan, ancestors: tuple[str, ...] = ()):
    """Yield the description of each scan node in a physical plan, with those of its ancestors."""
    children = plan.children()
    if children.isEmpty():
        yield plan.toString(), ancestors
    for index in range(children.size()):
        yield from iter_scan_nodes(
            children.apply(index), (plan.simpleString(10), *ancestors)
        )


def test_rows_with_few_duplicates_are_expanded_without_shuffle(spark):
    counted_df = spark.range(4).selectExpr("id", "id + 1 AS copies")
    plan = (
        skew.expand_copies(counted_df, ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
    )
    high_count_branch, low_count_branch = (
        " ".join(ancestors) for _, ancestors in iter_scan_nodes(plan)
    )
    assert (
        "Exchange" in high_count_branch
        and f">= {skew.COPIES_PER_CHUNK}" in high_count_branch
    )
    assert "Exchange" not in low_count_branch
