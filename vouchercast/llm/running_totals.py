"""Running totals over a globally ordered table, without shuffling it to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.llm.staging import checkpoint_to_table
from vouchercast.runtime.frames import create_small_dataframe


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **weights: Column
) -> DataFrame:
    """Add a column per integer weight, named by its keyword, with its sum over all preceding rows.

    Rows are range-partitioned and one subtotal per partition is collected to the driver.
    ``order_by`` must be unique per row so that ties cannot skew a partition. The column name
    ``slice`` is reserved.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    checkpointed = checkpoint_to_table(partitioned, "ordered")
    subtotals = sorted(
        checkpointed.groupBy("slice").agg(*map(F.sum, weights.values())).collect()
    )
    offsets = []
    cumulative = np.zeros(len(weights), np.int64)
    for partition_id, *sums in subtotals:
        offsets.append((partition_id, *cumulative.tolist()))
        cumulative += sums
    schema = ", ".join(["slice int", *(f"{name} long" for name in weights)])
    offsets_df = F.broadcast(create_small_dataframe(df.sparkSession, offsets, schema))

    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(weight).over(window) - weight
        for name, weight in weights.items()
    }
    repartitioned = checkpointed.repartitionById(max(1, len(offsets)), "slice")
    return repartitioned.join(offsets_df, "slice").withColumns(totals).drop("slice")
