"""Tests that salted joins and duplicate counting preserve results while reducing partition skew."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from vouchercast.operators import skew
from vouchercast.queries import features
from vouchercast.runtime.session import get_parallelism


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3_000, numPartitions=8).selectExpr(key_expr, "'same' AS note")


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(200).selectExpr("int(id / 2) AS key", "id AS value")
    hot_keys = skew.HotKeys(facts, ["key"])
    assert list(hot_keys.salts.values()) == [min(10, get_parallelism(spark))] * 2
    assert_same_rows(
        hot_keys.join(facts, lookup_df, ["key"], how), facts.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, facts, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(1).toDF("key").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert max_partition_size(facts.join(lookup_df, "key")) == 1_000
        salted_df = skew.join_lookup(facts, lookup_df, ["key"], "inner")
        assert max_partition_size(salted_df) == 125
        salted_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_expansion_restores_duplicates_across_partitions(facts, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 16)
    expanded_df = skew.expand_copies(
        skew.deduplicate_with_counts(facts, ["key"]).repartition(8), ["key"]
    )
    assert_same_rows(expanded_df.drop("copy_no"), facts)
    assert expanded_df.distinct().count() == 3_000
    assert max_partition_size(expanded_df) < 600


def test_deduplicates_within_batches_without_shuffle(facts):
    counted_df = skew.deduplicate_within_batches(facts)
    assert counted_df.where("key = 0").count() == 8
    assert_same_rows(skew.expand_copies(counted_df, ["key"]).drop("copy_no"), facts)
