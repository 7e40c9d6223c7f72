"""Order totals per user, totals as of a receipt, and outcomes after a receipt."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.dates import SECONDS_PER_DAY, decimal_epoch_seconds
from vouchercast.functions.values import total
from vouchercast.layout import REPURCHASE_DAYS
from vouchercast.operators.ordering import aggregate_preceding
from vouchercast.operators.skew import HotKeys, join_lookup

# Additive order measures and their data types.
MEASURES = {
    "orders": "bigint",
    "total_price": "decimal(28,2)",
    "voucher_orders": "bigint",
    "promotion_orders": "bigint",
}

# Each user's timeline is split into slices of 2**20 seconds, about twelve days. A timeline has at
# most one row per second, which bounds the slice size however many orders the user has.
SLICE_BITS = 20

_RECEIPT_TIME_KEY = ["userid", "voucher_received_time"]


def sum_orders_by_user(orders: DataFrame) -> DataFrame:
    """Sum the order measures per user. The results are additive across sets of orders."""
    sums = [total(name).cast(dtype).alias(name) for name, dtype in MEASURES.items()]
    return _with_order_measures(orders).groupBy("userid").agg(*sums)


def apply_zero_spend_rule(sums: DataFrame) -> DataFrame:
    """Zero ``promotion_orders`` where ``total_price`` is 0. Apply last, as it is not additive."""
    promotion_orders = F.when(F.col("total_price") == 0, 0).otherwise(
        F.col("promotion_orders")
    )
    return sums.withColumn("promotion_orders", promotion_orders)


def order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate each user's full order history and apply the zero-spend rule."""
    return apply_zero_spend_rule(sum_orders_by_user(orders))


def with_totals_at_receipt(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add to each receipt row the totals of the user's orders placed strictly before it."""
    order_second = F.floor(decimal_epoch_seconds(F.col("order_time"))).cast("long")
    prior_sums = _aggregate_as_of(
        _with_order_measures(orders).select(
            "userid", order_second.alias("second"), *MEASURES
        ),
        receipts.select("userid", F.col("voucher_received_time").alias("second")),
        F.sum,
    )
    totals = prior_sums.select(
        "userid",
        F.col("second").alias("voucher_received_time"),
        *(
            F.coalesce(name, F.lit(0)).cast(dtype).alias(name)
            for name, dtype in MEASURES.items()
        ),
    )
    return join_lookup(
        receipts, apply_zero_spend_rule(totals), _RECEIPT_TIME_KEY, "left"
    )


def with_outcomes(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add to each receipt row an ``outcome`` struct of five labels derived from later orders."""
    received_time = F.col("voucher_received_time")
    user_orders = orders.where(F.col("userid").isNotNull()).withColumn(
        "placed", F.ceil(decimal_epoch_seconds(F.col("order_time"))).cast("long")
    )
    # Negate the timestamps so that the as-of aggregation covers the orders after each receipt.
    next_orders = _aggregate_as_of(
        user_orders.select("userid", (-F.col("placed")).alias("second"), "placed"),
        receipts.select("userid", (-received_time).alias("second")),
        F.min,
    ).select("userid", (-F.col("second")).alias("voucher_received_time"), "placed")
    last_uses = (
        user_orders.where(F.col("voucher_code_used").isNotNull())
        .groupBy("userid", F.col("voucher_code_used").alias("voucher_code_received"))
        .agg(F.max("placed").alias("last_use"))
    )

    with_next_order = join_lookup(receipts, next_orders, _RECEIPT_TIME_KEY, "left")
    voucher_key = ["userid", "voucher_code_received"]
    joined = HotKeys(receipts, voucher_key).join(
        with_next_order, last_uses, voucher_key, "left"
    )
    conditions = {"used": F.col("last_use") > received_time} | {
        f"repurchase_{days}": F.col("placed") - days * SECONDS_PER_DAY <= received_time
        for days in REPURCHASE_DAYS
    }
    outcome = F.struct(
        *(F.when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items())
    )
    return joined.select(*receipts.columns, outcome.alias("outcome"))


def _with_order_measures(orders: DataFrame) -> DataFrame:
    """Drop guest orders and add the per-order measure columns."""
    return orders.where(F.col("userid").isNotNull()).withColumns(
        {
            "orders": F.lit(1),
            "voucher_orders": F.col("voucher_code_used").isNotNull().cast("int"),
            "promotion_orders": F.col("promotionid_used").isNotNull().cast("int"),
        }
    )


def _aggregate_as_of(
    facts: DataFrame, cutoffs: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """For each distinct ``userid`` and ``second`` in ``cutoffs``, aggregate the earlier facts.

    Facts and cutoffs are unioned into one timeline, which avoids a range join between each user's
    receipts and orders.
    """
    measures = [name for name in facts.columns if name not in cutoffs.columns]
    timeline = (
        facts.unionByName(
            cutoffs.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("userid", "second")
        .agg(
            F.max("wanted").alias("wanted"),
            *(agg_func(name).alias(name) for name in measures),
        )
        .withColumn("slice", F.shiftright("second", SLICE_BITS))
    )
    cumulative = aggregate_preceding(timeline, ["userid"], "second", measures, agg_func)
    result_cols = [F.col(f"{name}_before").alias(name) for name in measures]
    return cumulative.where("wanted").select("userid", "second", *result_cols)
