"""Exact ranks and running totals that never sort a whole group in one task.

Each function range-partitions the sort order into slices, processes the slices in parallel, and
carries one subtotal per slice forward to the later slices.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vouchercast.functions.values import RANDOM_BITS, draw
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.session import get_parallelism
from vouchercast.runtime.workspace import materialise

MAX_SLICE_BITS = 15
# Above this many rows per task, use more tasks regardless of the session's partition count.
ROWS_PER_TASK = 250_000


def assign_shuffled_positions(
    rows: DataFrame, id_cols: Sequence[str], salt: str, class_cols: Sequence[str] = ()
) -> tuple[DataFrame, Counter]:
    """Number the rows of each class from 0, in a deterministic pseudo-random order.

    Returns the rows with a ``position`` column, and the row count of each class keyed by its tuple
    of values. The order depends only on ``salt`` and ``id_cols``, which must uniquely identify a
    row within its class. ``class_cols`` must have a small, fixed set of non-null values, such as
    targets and labels, because one count per class and slice is collected and broadcast.
    """
    spark = rows.sparkSession
    order = draw(salt, *id_cols)
    slice_key = [*class_cols, "_slice"]

    def slice_and_count(num_tasks: int) -> tuple[DataFrame, DataFrame, list[Row]]:
        slice_bits = min((8 * num_tasks).bit_length(), MAX_SLICE_BITS)
        sliced = rows.withColumn(
            "_slice", F.shiftright(order, RANDOM_BITS - slice_bits)
        )
        counts = sliced.groupBy(*slice_key).agg(F.count("*").alias("_offset"))
        return sliced, counts, sorted(counts.collect())

    sliced, counts, count_rows = slice_and_count(get_parallelism(spark))
    num_tasks = math.ceil(sum(count for *_, count in count_rows) / ROWS_PER_TASK)
    if num_tasks > 2 * get_parallelism(spark):
        sliced, counts, count_rows = slice_and_count(num_tasks)
    if num_tasks > get_parallelism(spark):
        sliced = sliced.repartition(num_tasks, "_slice")

    class_sizes, offsets = Counter(), []
    for *class_values, slice_id, count in count_rows:
        offsets.append((*class_values, slice_id, class_sizes[tuple(class_values)]))
        class_sizes[tuple(class_values)] += count
    offsets_df = F.broadcast(
        create_small_dataframe(spark, offsets, counts.schema.toDDL())
    )

    row_in_slice = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(order, *id_cols)
    )
    position = (F.col("_offset") + row_in_slice - 1).alias("position")
    return (
        sliced.join(offsets_df, slice_key).select(*rows.columns, position),
        class_sizes,
    )


def assign_range_slices(
    rows: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Range-partition the rows evenly and add a ``slice`` column that follows the sort order."""
    partitioned = rows.repartitionByRange(*group_cols, order)
    return materialise(partitioned.withColumn("slice", F.spark_partition_id()))


def aggregate_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: str,
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<measure>_before``: the aggregate of each measure over the group's preceding rows.

    ``rows`` must have one row per group and non-null ``order`` value, and a ``slice`` column that
    is non-decreasing in ``order``. ``agg_func`` must be able to merge its own partial results, as
    sum, min and max can. The result is null where there are no preceding rows.
    """
    frame = (Window.unboundedPreceding, -1)
    across_slices = Window.partitionBy(*group_cols).orderBy("slice").rowsBetween(*frame)
    within_slice = (
        Window.partitionBy(*group_cols, "slice").orderBy(order).rowsBetween(*frame)
    )

    subtotals = rows.groupBy(*group_cols, "slice").agg(
        *(agg_func(m).alias(m) for m in measures)
    )
    carry_rows = subtotals.withColumns(
        {m: agg_func(m).over(across_slices) for m in measures}
    )
    # A carry row has a null order value, so it sorts first in its slice.
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({f"{m}_before": agg_func(m).over(within_slice) for m in measures})
        .where(F.col(order).isNotNull())
        .drop("slice")
    )
