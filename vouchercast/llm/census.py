"""Aggregate values by hash across the corpus and return the totals to each block of documents.

A block sends each distinct hash once, to the bucket that owns its hash range. The bucket
aggregates the values and responds in request order, so neither positions nor document ids are
shuffled with them. Even a hot hash that makes up a third of the corpus costs one entry per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from vouchercast.llm.arrays import KeyGroups, from_binary_array, to_binary_array
from vouchercast.llm.staging import choose_task_count
from vouchercast.operators.skew import deduplicate_with_counts

BLOCK_BYTES = 6 << 20
HASHES_PER_BLOCK = 1 << 20
# 100 TB is 16 million blocks, far more than the number of partitions one shuffle can track.
MOST_TASKS = 100_000


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets by their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def pack_by_bucket(
    hashes: np.ndarray, buckets: int, /, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack columns aligned with the ascending ``hashes`` into one row per bucket."""
    bucket_ids, sizes = np.unique(assign_buckets(hashes, buckets), return_counts=True)
    packed = {name: to_binary_array(values, sizes) for name, values in columns.items()}
    return {"bucket": pa.array(bucket_ids, pa.int32()), **packed}


def partition_by_group(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group rows by the zero-based id column ``number``, with one partition per group.

    Above ``MOST_TASKS`` groups, each task processes several, holding one in memory at a time.
    """
    return rows.repartitionById(min(groups, MOST_TASKS), number).groupBy(number)


def prepare_text_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of ``doc_id``, ``text``, ``text_hash`` and ``copies``, and the block count.

    Rows with the same id and text land in the same block. If duplicates would skew a block, the
    rows are deduplicated first; otherwise that shuffle is skipped and ``copies`` is 1.
    """
    dedup_keys = ["doc_id", "text_hash"]
    rows = docs.selectExpr(
        "CAST(doc_id AS long)", "text", "xxhash64(text) AS text_hash"
    )
    sizes = rows.groupBy(
        *dedup_keys, F.expr("nvl(octet_length(text), 0) + 32L AS bytes")
    ).count()
    total_bytes, max_dup_bytes = sizes.selectExpr(
        "sum(bytes * count)", "max(bytes * (count - 1))"
    ).first()
    n_blocks = choose_task_count(docs.sparkSession, total_bytes or 0, BLOCK_BYTES)
    if (max_dup_bytes or 0) > BLOCK_BYTES:
        return deduplicate_with_counts(rows, dedup_keys), n_blocks
    return rows.withColumn("copies", F.lit(1).cast("long")), n_blocks


@dataclass(frozen=True)
class HashAggregator:
    """Aggregates values by hash. With 32-bit keys, about 1 in 4,000 hashes has a collision."""

    blocks: int
    combine: np.ufunc = np.add
    value_type: DTypeLike = np.float32
    key_type: DTypeLike = np.uint64

    def run(
        self,
        rows: DataFrame,
        extract_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        apply_totals: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Partition rows into blocks by ``doc_id`` and ``text_hash`` and map each with its totals.

        ``extract_hashes`` returns a block's distinct hashes in ascending order and a value for
        each. ``apply_totals`` receives the same block, possibly in a different row order, and the
        totals for those hashes, and returns the output rows.
        """

        def build_requests(block: pa.Table) -> pa.Table:
            hashes, values = extract_hashes(block)
            keys = hashes.astype(self.key_type)
            values = values.astype(np.dtype(self.value_type).base)
            packed = pa.table(
                pack_by_bucket(hashes, self.blocks, keys=keys, values=values)
            )
            return packed.add_column(
                0, "asker", pa.repeat(block["block"][0], len(packed))
            )

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            keys, sizes = from_binary_array(bucket["keys"], self.key_type)
            values, _ = from_binary_array(bucket["values"], self.value_type)
            groups = KeyGroups(keys)
            totals = to_binary_array(
                groups.spread(groups.reduce(self.combine, values)), sizes
            )
            return bucket.select(["asker", "bucket"]).append_column("totals", totals)

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            totals, _ = from_binary_array(
                responses.sort_by("bucket")["totals"], self.value_type
            )
            return apply_totals(block, totals)

        row_hash = F.xxhash64("doc_id", "text_hash")
        with_block_id = rows.withColumn(
            "block", F.pmod(row_hash, F.lit(self.blocks)).cast("int")
        )
        blocks = partition_by_group(with_block_id, "block", self.blocks)
        requests = blocks.applyInArrow(
            build_requests, "asker int, bucket int, keys binary, values binary"
        )
        buckets = partition_by_group(requests, "bucket", self.blocks)
        responses = buckets.applyInArrow(
            aggregate_bucket, "asker int, bucket int, totals binary"
        )
        cogrouped = blocks.cogroup(partition_by_group(responses, "asker", self.blocks))
        return cogrouped.applyInArrow(apply_responses, schema)
