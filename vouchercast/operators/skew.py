"""Mitigate data skew by spreading hot keys and large groups of duplicates across tasks."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.runtime.session import get_parallelism

HOT_KEY_ROWS = 5_000
ROWS_PER_SALT = 500
MAX_HOT_KEYS = 1_000
COPIES_PER_CHUNK = 4_096


class HotKeys:
    """The most frequent keys of a fact table, used to salt its joins.

    Only the ``MAX_HOT_KEYS`` most frequent are salted. Any other key holds less than a thousandth
    of the rows and is joined as usual. Without hot keys, :meth:`join` is a plain join.
    """

    def __init__(self, facts: DataFrame, keys: list[str]):
        self._types = {key: facts.schema[key].dataType for key in keys}
        counts = facts.groupBy(self._fingerprint().alias("key")).count()
        hot_keys = counts.where(F.col("count") > HOT_KEY_ROWS).orderBy(
            F.desc("count"), "key"
        )
        self._tasks = get_parallelism(facts.sparkSession)
        self.salts = {
            key: min(math.ceil(row_count / ROWS_PER_SALT), self._tasks)
            for key, row_count in hot_keys.limit(MAX_HOT_KEYS).collect()
        }

    def join(
        self, facts: DataFrame, lookup: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Run a salted join (inner, left, semi or anti). ``on`` must include the tracked keys.

        A hot key's fact rows are spread across its salts, and its lookup rows replicated to each.
        """
        if not self.salts:
            return facts.join(lookup, on, how)
        key_hash = self._fingerprint()
        map_entries = ", ".join(
            f"{hot_key}L, {count}L" for hot_key, count in self.salts.items()
        )
        num_salts = F.when(
            key_hash.isin(*self.salts), F.expr(f"map({map_entries})")[key_hash]
        ).otherwise(1)
        # Add the partition id to separate exact duplicates, which a hash of their values cannot do.
        row_hash = F.hash(*facts.columns).cast("long") + F.spark_partition_id()
        salted_facts = facts.withColumn("_salt", F.pmod(row_hash, num_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # Assign a key's salts to consecutive partitions. Hashing them could cause collisions.
        partition_id = (
            (F.pmod(key_hash, self._tasks) + F.col("_salt")) % self._tasks
        ).cast("int")
        left, right = (
            side.withColumn("_salt", partition_id).repartitionById(self._tasks, "_salt")
            for side in (salted_facts, replicated_lookup)
        )
        return left.join(right, [*on, "_salt"], how).drop("_salt")

    def _fingerprint(self) -> Column:
        return F.xxhash64(
            *(F.col(key).cast(data_type) for key, data_type in self._types.items())
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join facts to a lookup that has few rows per key, salting the facts' hot keys."""
    return HotKeys(facts, on).join(facts, lookup, on, how)


def deduplicate_with_counts(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key, with the row count in ``copies``. Rows sharing a key must be identical."""
    first_values = [
        F.first(name).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*first_values, F.count("*").alias("copies"))


def expand_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``copy_no``.

    Large groups are split into chunks and repartitioned so that different tasks expand them. Other
    rows skip the shuffle, except in a stream, whose state must not be read twice.
    """
    last_copy_no = F.col("copies") - 1
    chunk_start = F.col("_first")
    chunk_offsets = F.sequence(F.lit(0), last_copy_no, F.lit(COPIES_PER_CHUNK))
    needs_shuffle = (
        F.lit(True) if rows.isStreaming else last_copy_no >= COPIES_PER_CHUNK
    )
    chunks = rows.where(needs_shuffle).withColumn("_first", F.explode(chunk_offsets))
    chunks = chunks.repartition(get_parallelism(rows.sparkSession), *key, chunk_start)
    if not rows.isStreaming:
        chunks = chunks.unionByName(
            rows.where(~needs_shuffle).withColumn("_first", F.lit(0))
        )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + COPIES_PER_CHUNK - 1, last_copy_no)
    )
    return chunks.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "_first", "copies"
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate the rows within each Arrow batch, with the row count in ``copies``.

    This needs no shuffle and no state, so it can pre-aggregate a hot key before a streaming join.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            counted = grouped.aggregate([([], "count_all")])
            yield from counted.rename_columns({"count_all": "copies"}).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema.toNullable().add("copies", "long"))
