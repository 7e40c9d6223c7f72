"""Aggregate view-log rows into per-lag event sums and per-anchor histories.

Raw rows are only aggregated with sums and bit masks, which Spark partially aggregates before the
shuffle. A bot account therefore costs one row per anchor and lag, however many rows it logged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.dates import readable_date
from vouchercast.functions.values import total
from vouchercast.layout import ANCHOR_KEY, EVENTS, LAG_KEY, LAGS
from vouchercast.operators.ordering import aggregate_preceding, assign_range_slices
from vouchercast.operators.skew import join_lookup
from vouchercast.runtime.workspace import materialise

ALL_LAGS_MASK = 2 ** len(LAGS) - 1
# Number of lags pivoted into one row while building an anchor's history. Spark can generate code
# for an aggregate over this many lags' columns, but not for one over all lags.
LAGS_PER_BLOCK = 8

# Maximum vocabulary size to broadcast.
MAX_VOCABULARY_BYTES = 32 << 20
# Maximum number of event names to pivot with one conditional sum each, which saves a shuffle.
MAX_PIVOT_SUMS = 64


def all_lags() -> Column:
    """Return an array of all lags in ascending order."""
    return F.sequence(F.lit(LAGS[0]), F.lit(LAGS[-1]))


def has_known_lag() -> Column:
    """Check whether a log row's lag is in the range used by the features."""
    return F.col("lag_days").between(LAGS[0], LAGS[-1])


def with_anchor_date(logs: DataFrame) -> DataFrame:
    """Add ``anchor_date``, keeping only rows with a user id, a parseable date and a known lag."""
    anchor_date = F.date_add(readable_date(F.col("activity_date")), F.col("lag_days"))
    valid_logs = logs.where(has_known_lag() & F.col("userid").isNotNull())
    # Use a generator so that predicate pushdown does not repeat the date parsing in every filter.
    anchored_logs = valid_logs.withColumn(
        "anchor_date", F.explode(F.array(anchor_date))
    )
    return anchored_logs.where(F.col("anchor_date").isNotNull())


def lag_sums(logs: DataFrame) -> DataFrame:
    """Sum each known event per anchor and lag. Unknown events only mark their lag as present."""
    sums = [
        total("event_count", where=f"event_name = '{name}'").alias(name)
        for name in EVENTS
    ]
    return with_anchor_date(logs).groupBy(*LAG_KEY).agg(*sums)


def reconcile_daily_counts(sums: DataFrame) -> DataFrame:
    """Reduce :func:`lag_sums` to one row per user and day, which up to 31 logs may report.

    ``versions`` is the number of distinct reports. Each event takes its maximum across them, since
    the logs describe the same day and summing would double count.
    """
    activity_date = F.date_sub("anchor_date", F.col("lag_days")).alias("activity_date")
    version_count = F.size(F.collect_set(F.array(*EVENTS)))
    return sums.groupBy("userid", activity_date).agg(
        F.sort_array(F.collect_list("lag_days")).alias("lags"),
        version_count.alias("versions"),
        (version_count == 1).alias("consistent"),
        *(F.max(name).alias(name) for name in EVENTS),
    )


def compute_lag_masks(rows: DataFrame) -> DataFrame:
    """Compute each anchor's ``lag_mask`` from :func:`with_anchor_date` rows; bit n is lag n."""
    lag_bit = F.expr("shiftleft(1, lag_days)")
    return rows.groupBy(*ANCHOR_KEY).agg(F.bit_or(lag_bit).alias("lag_mask"))


def build_anchor_histories(sums: DataFrame) -> DataFrame:
    """Aggregate each anchor's :func:`lag_sums` rows into ``lags_present`` and a ``counts`` array.

    The array is ordered by lag and zero-filled for missing lags, so one join replaces a join per
    lag. ``collect_list`` costs far more per row than ``sum``, so each block of lags is pivoted with
    conditional sums and only the blocks are collected.
    """
    offsets = range(LAGS_PER_BLOCK)
    blocked_sums = sums.selectExpr(
        "*",
        f"int(lag_days DIV {len(offsets)}) AS block",
        f"lag_days % {len(offsets)} AS place",
    )
    counts = (
        total(name, where=f"place = {offset}") for offset in offsets for name in EVENTS
    )
    blocks = blocked_sums.groupBy(*ANCHOR_KEY, "block").agg(
        F.count("*").alias("lags"), F.array(*counts).alias("counts")
    )
    per_anchor = blocks.groupBy(*ANCHOR_KEY).agg(
        total("lags").cast("int").alias("lags_present"),
        F.map_from_entries(F.collect_list(F.struct("block", "counts"))).alias("blocks"),
    )
    zero_block = F.array_repeat(F.lit(0).cast("long"), LAGS_PER_BLOCK * len(EVENTS))
    block_ids = range(LAGS[-1] // LAGS_PER_BLOCK + 1)
    padded_counts = F.concat(
        *(F.coalesce(F.col("blocks")[i], zero_block) for i in block_ids)
    )
    history = F.slice(padded_counts, 1, len(LAGS) * len(EVENTS))
    return per_anchor.select(*ANCHOR_KEY, "lags_present", history.alias("counts"))


def rank_events_by_lag(logs: DataFrame) -> DataFrame:
    """Count event names per lag and rank them by name, within each lag and across all lags.

    Free-text names can make the vocabulary as large as the logs, so ranking is range-partitioned.
    """
    named_events = logs.where(F.col("event_name").isNotNull())
    per_lag = named_events.groupBy("lag_days", "event_name").agg(
        F.count("*").alias("log_rows"), total("event_count").alias("total_count")
    )
    # Each name also gets a rollup row with a null lag, holding its totals across all lags.
    rollup = per_lag.groupingSets(
        [["lag_days", "event_name"], ["event_name"]], "lag_days", "event_name"
    ).agg(*(F.sum(name).alias(name) for name in ("log_rows", "total_count")))
    sliced = assign_range_slices(rollup, ["lag_days"], "event_name").withColumn(
        "names", F.lit(1)
    )
    ranked = aggregate_preceding(sliced, ["lag_days"], "event_name", ["names"])

    position = F.coalesce("names_before", F.lit(0)).cast("int")
    is_total = F.col("lag_days").isNull()
    shared = ranked.where(is_total).select(
        "event_name", position.alias("shared_position")
    )
    joined = (
        ranked.where(~is_total)
        .withColumn("log_position", position)
        .join(shared, "event_name")
    )
    return joined.select(
        "lag_days",
        "event_name",
        "log_position",
        "shared_position",
        "log_rows",
        "total_count",
    )


def build_event_vocabulary(logs: DataFrame) -> DataFrame:
    """Return each distinct ``event_name`` with its ``position`` in code point order."""
    position = F.col("shared_position").alias("position")
    return rank_events_by_lag(logs).select("event_name", position).distinct()


def pivot_events(logs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sum the events of each anchor and lag into ``counts``, one entry per vocabulary name."""
    width, name_bytes = vocabulary.agg(
        F.count("*"), total("octet_length(event_name)")
    ).first()
    can_broadcast = name_bytes + 32 * width <= MAX_VOCABULARY_BYTES
    if not (can_broadcast and 0 < width <= MAX_PIVOT_SUMS):
        return _pivot_sparse(logs, vocabulary, width, can_broadcast)
    indexed = with_anchor_date(logs).join(F.broadcast(vocabulary), "event_name", "left")
    sums = [
        total("event_count", where=f"position = {position}")
        for position in range(width)
    ]
    return indexed.groupBy(*LAG_KEY).agg(F.array(*sums).alias("counts"))


def _pivot_sparse(
    logs: DataFrame, vocabulary: DataFrame, width: int, can_broadcast: bool
) -> DataFrame:
    """Pivot by shuffling only the event names that occur, then zero-filling to a dense array.

    Rows are heavily skewed to a few names, so the join is salted if it cannot be broadcast.
    """
    sums = (
        with_anchor_date(logs)
        .groupBy(*LAG_KEY, "event_name")
        .agg(total("event_count").alias("events"))
    )
    if can_broadcast:
        indexed = sums.join(F.broadcast(vocabulary), "event_name", "left")
    else:
        indexed = join_lookup(materialise(sums), vocabulary, ["event_name"], "left")
    entry = F.when(F.col("position").isNotNull(), F.struct("position", "events"))
    sparse = indexed.groupBy(*LAG_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )

    def zeros_before(position: Column, index: Column) -> Column:
        previous_position = F.coalesce(
            F.get("entries", index - 1)["position"], F.lit(-1)
        )
        return F.array_repeat(F.lit(0).cast("long"), position - previous_position - 1)

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.concat(
            zeros_before(entry["position"], index), F.array(entry["events"])
        )

    trailing_zeros = zeros_before(F.lit(width), F.size("entries"))
    counts = F.concat(F.flatten(F.transform("entries", pad_entry)), trailing_zeros)
    return sparse.select(*LAG_KEY, counts.alias("counts"))


def build_lag_logs(events: DataFrame, anchor_event: str) -> DataFrame:
    """Build look-back logs from raw events, anchored on each day a user had ``anchor_event``.

    A day without events gets one row with a null event name, so that every anchor has every lag.
    """
    daily_counts = (
        events.dropna(subset=["user_id", "ts", "event_type"])
        .groupBy(
            F.col("user_id").alias("userid"),
            F.col("ts").cast("date").alias("activity_date"),
            F.col("event_type").alias("event_name"),
        )
        .agg(F.count("*").alias("event_count"))
    )
    look_back_days = (
        daily_counts.where(F.col("event_name") == anchor_event)
        .select("userid", "activity_date", F.explode(all_lags()).alias("lag_days"))
        .withColumn("activity_date", F.date_sub("activity_date", F.col("lag_days")))
    )
    return look_back_days.join(
        daily_counts, ["userid", "activity_date"], "left"
    ).select("userid", "lag_days", "activity_date", "event_name", "event_count")
