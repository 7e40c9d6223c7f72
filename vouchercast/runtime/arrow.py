"""Convert between Arrow batches and NumPy, and merge per-partition summaries."""

import operator
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.runtime.frames import get_partition_count

# Maximum number of summaries per key that a single process merges.
FAN_IN = 32

_SUMMARY_SCHEMA = "key string, slot int, payload binary"


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length arrays as a NumPy matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Split each batch by the distinct values of a non-null column, in order of appearance."""
    for batch in batches:
        values = pc.unique(batch[column])
        for value in values:
            sub_batch = (
                batch
                if len(values) == 1
                else batch.filter(pc.equal(batch[column], value))
            )
            yield value.as_py(), sub_batch


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[Any, pa.Table]]:
    """Group consecutive rows with the same column value. The caller must bound the group size."""
    for value, group in groupby(split_by(batches, column), key=operator.itemgetter(0)):
        yield value, pa.Table.from_batches([sub_batch for _, sub_batch in group])


def sum_by_key(
    summaries: Iterable[tuple[Hashable, Any]],
) -> Iterator[tuple[Hashable, Any]]:
    """Yield the sum of the summaries for each key."""
    totals = {}
    for key, summary in summaries:
        totals[key] = totals[key] + summary if key in totals else summary
    yield from totals.items()


def aggregate_summaries(
    rows: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[Hashable, Any]]],
    finalise: Callable[[Hashable, Any], Any] | None = None,
) -> dict:
    """Tree-aggregate a stored or checkpointed DataFrame into one small NumPy summary per key.

    ``partial`` maps a partition to at most one summary per key. Summaries are summed on the
    executors, ``FAN_IN`` at a time, until few enough remain to collect. They are always summed
    in partition order, so floating-point results are deterministic. ``finalise`` reduces each
    key's fully merged summary on the executors, for summaries that are too large to collect.
    """

    def serialise_summary(slot: int, key: Hashable, summary: Any) -> pa.RecordBatch:
        payload = cloudpickle.dumps((key, summary))
        slot_array = pa.array([slot], pa.int32())
        return pa.record_batch(
            {"key": [repr(key)], "slot": slot_array, "payload": [payload]}
        )

    def merge_summaries(table: pa.Table) -> dict:
        payloads = table.sort_by("slot")["payload"]
        return dict(
            sum_by_key(cloudpickle.loads(payload.as_buffer()) for payload in payloads)
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, summary in partial(batches):
            yield serialise_summary(TaskContext.get().partitionId(), key, summary)

    def merge_slots(table: pa.Table) -> pa.Table:
        parent_slot = table["slot"][0].as_py() // FAN_IN
        return pa.table(
            serialise_summary(parent_slot, *merge_summaries(table).popitem())
        )

    def finalise_group(table: pa.Table) -> pa.Table:
        key, summary = merge_summaries(table).popitem()
        return pa.table(serialise_summary(0, key, finalise(key, summary)))

    summaries = rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    num_slots = get_partition_count(rows)
    while num_slots > FAN_IN:
        merge_groups_df = summaries.withColumn(
            "bundle", F.floor(F.col("slot") / FAN_IN)
        )
        summaries = merge_groups_df.groupBy("key", "bundle").applyInArrow(
            merge_slots, _SUMMARY_SCHEMA
        )
        num_slots = -(-num_slots // FAN_IN)
    if finalise:
        summaries = summaries.groupBy("key").applyInArrow(
            finalise_group, _SUMMARY_SCHEMA
        )
    return merge_summaries(summaries.toArrow())
