"""Join receipts to their lookup tables and assemble the 196 features.

Feature rows are kept in *counted* form: deduplicated to one row per receipt, with the number of
rows it represents in ``copies``. Each receipt is joined and scored once, and aggregates use
``copies`` as a weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.dates import (
    birthday_epoch,
    readable_time_epoch,
    receipt_date,
)
from vouchercast.functions.values import zero_filled_array, quoted
from vouchercast.layout import (
    ACTIVITY_FEATURES,
    ANCHOR_KEY,
    EVENT_FEATURES,
    EVENTS,
    LABEL_BY_TARGET,
    LABELS,
    LAGS,
    PROFILES,
    RECEIPT_KEY,
    SPEND_FEATURES,
    TAIL_FEATURES,
    TERM_FEATURES,
    TERMS,
    ExtraFeature,
    static_feature_names,
)
from vouchercast.operators import events
from vouchercast.operators.orders import MEASURES, order_totals, with_totals_at_receipt
from vouchercast.operators.skew import HotKeys, deduplicate_with_counts, expand_copies
from vouchercast.runtime.session import get_initial_partitions, run_concurrently
from vouchercast.sources.schemas import (
    SchemaMismatchError,
    is_numeric,
    get_table_schema,
)
from vouchercast.sources.tables import Tables

# Maximum number of receipts in a batch for its user ids to be broadcast.
MAX_BATCH_ROWS = 2_000_000
# Maximum anchors per partition for an in-memory hash join. Above this, use a sort-merge join,
# which can spill to disk.
MAX_HASHED_ANCHORS = 500_000


@dataclass(frozen=True)
class LookupTables:
    """The tables that receipts are joined to, and the extra columns to use as features."""

    profiles: DataFrame
    terms: DataFrame
    activity: DataFrame
    lag_sums: DataFrame
    totals: DataFrame
    additions: Sequence[ExtraFeature] = ()

    @classmethod
    def of(
        cls,
        tables: Tables,
        lag_sums: DataFrame | None = None,
        totals: DataFrame | None = None,
    ) -> Self:
        """Build the lookups from input tables, reusing precomputed sums or totals if given."""
        return cls(
            *run_concurrently(
                lambda: tables["user_profiles"],
                lambda: tables["voucher_mechanics"],
                lambda: tables["receipt_activity"],
                lambda: (
                    events.lag_sums(tables["view_logs"])
                    if lag_sums is None
                    else lag_sums
                ),
                lambda: (
                    order_totals(tables["order_history"]) if totals is None else totals
                ),
            )
        )

    def for_batch(self, receipts: DataFrame) -> Self:
        """Filter the lookups to rows a receipt batch can match, before any aggregate or shuffle.

        The batch's date and time ranges are pushed down to the scans. A small batch also filters
        by user with a broadcast semi join; a larger batch is joined like a full table.
        """
        day = receipt_date()
        time = F.col("voucher_received_time")
        bounds = (
            F.min(day).cast("string"),
            F.max(day).cast("string"),
            F.min(time),
            F.max(time),
        )
        count, *date_bounds, min_time, max_time = receipts.agg(
            F.count("*"), *bounds
        ).first()
        users = F.broadcast(receipts.select("userid"))

        def filter_by_user(df: DataFrame) -> DataFrame:
            return (
                df.join(users, "userid", "left_semi") if count <= MAX_BATCH_ROWS else df
            )

        in_date_range = F.col("anchor_date").between(
            *(F.lit(d).cast("date") for d in date_bounds)
        )
        return replace(
            self,
            profiles=filter_by_user(self.profiles),
            activity=filter_by_user(
                self.activity.where(time.between(min_time, max_time))
            ),
            lag_sums=filter_by_user(self.lag_sums.where(in_date_range)),
            totals=filter_by_user(self.totals),
        )


def with_epochs(profiles: DataFrame) -> DataFrame:
    """Add ``registration_epoch`` (null if unparseable) and ``birthday_epoch`` to profiles."""
    return profiles.withColumns(
        {
            "registration_epoch": readable_time_epoch(F.col("registration_time")),
            "birthday_epoch": birthday_epoch(F.col("birthday")),
        }
    )


def build_receipt_features(
    receipts: DataFrame,
    lookups: LookupTables,
    fill_gaps: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build counted feature rows for the receipts that have a profile, terms and activity.

    A receipt also needs log rows for every lag, unless ``fill_gaps`` zero-fills the missing lags.
    Order totals cover the full history in the lookups, including orders placed after the receipt.
    ``by`` lists extra deduplication key columns that keep receipts from different sources separate.
    Labels are kept if present.

    Columns: ``by``, the receipt key, labels, ``anchor_date``, ``registration_epoch``,
    ``missing_lags``, ``features`` and ``copies``. Null numeric values are filled with 0.
    """
    labels = [name for name in LABELS if name in receipts.columns]
    anchored = receipts.select(
        *by, *RECEIPT_KEY, *labels, receipt_date().alias("anchor_date")
    )
    activity = deduplicate_with_counts(
        lookups.activity.select(*RECEIPT_KEY, *ACTIVITY_FEATURES), RECEIPT_KEY
    )
    # Spark underestimates the size of the arrays; the merge hint prevents it broadcasting them.
    histories = events.build_anchor_histories(
        _filter_sums_by_anchor(lookups.lag_sums, anchored)
    ).hint("merge")
    if not fill_gaps:
        histories = histories.where(F.col("lags_present") == len(LAGS))

    # Join the wide histories last, so that the earlier shuffles move narrow rows.
    hot_users = HotKeys(receipts, ["userid"])
    df = deduplicate_with_counts(anchored, [*by, *RECEIPT_KEY])
    df = df.join(activity.withColumnRenamed("copies", "activity_copies"), RECEIPT_KEY)
    # Alias extra features by index, since their names could collide with any other column.
    extras = [
        extra._replace(name=f"added_{i}") for i, extra in enumerate(lookups.additions)
    ]
    terms = _select_with_extra_features(
        lookups.terms, TERMS, ["promotionid_received", *TERM_FEATURES], extras
    )
    df = df.join(terms, "promotionid_received")
    users = _build_user_lookup(lookups.profiles, lookups.totals, extras)
    df = hot_users.join(df, users, ["userid"], "inner")
    df = hot_users.join(df, histories, ANCHOR_KEY, "left" if fill_gaps else "inner")

    zero_counts = F.array_repeat(F.lit(0.0), len(EVENT_FEATURES))
    features = F.concat(
        zero_filled_array(static_feature_names(extras) + ACTIVITY_FEATURES),
        F.coalesce(F.col("counts").cast("array<double>"), zero_counts),
        zero_filled_array([*SPEND_FEATURES, "voucher_received_time"]),
    )
    return df.select(
        *by,
        *RECEIPT_KEY,
        *labels,
        "anchor_date",
        "registration_epoch",
        (len(LAGS) - F.coalesce("lags_present", F.lit(0))).alias("missing_lags"),
        features.alias("features"),
        (F.col("copies") * F.col("activity_copies")).alias("copies"),
    ).fillna(0, [*labels, "registration_epoch"])


def with_point_in_time_spend(counted_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace the two spend features of checkpointed rows with totals over earlier orders only."""
    leading_features = F.slice("features", 1, F.size("features") - len(TAIL_FEATURES))
    features = F.concat(
        leading_features, zero_filled_array([*SPEND_FEATURES, "voucher_received_time"])
    )
    with_totals = with_totals_at_receipt(counted_df, orders)
    return with_totals.withColumn("features", features).select(*counted_df.columns)


def expand_receipt_copies(counted_df: DataFrame) -> DataFrame:
    """Expand counted receipt rows back into one row per copy."""
    return expand_copies(counted_df, RECEIPT_KEY).drop("copy_no")


def unpivot_labels(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot the label columns into one row per target, with ``target`` and ``label``."""
    pairs = ", ".join(f"'{target}', {LABEL_BY_TARGET[target]}" for target in targets)
    return df.selectExpr(
        f"stack({len(targets)}, {pairs}) AS (target, label)", "*"
    ).drop(*LABELS)


def build_same_day_features(
    receipts: DataFrame, profiles: DataFrame, lag_sums: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join each receipt row to its user's same-day event counts and total spend."""
    hot_users = HotKeys(receipts, ["userid"])
    df = receipts.select(*RECEIPT_KEY, receipt_date().alias("anchor_date"))
    df = hot_users.join(df, _build_user_lookup(profiles, totals), ["userid"], "inner")
    df = hot_users.join(df, lag_sums.where(F.col("lag_days") == 0), ANCHOR_KEY, "inner")
    spend = [
        F.nvl(name, F.lit(0)).cast(MEASURES[name]).alias(name)
        for name in SPEND_FEATURES
    ]
    return df.select(*RECEIPT_KEY, *EVENTS, *spend)


def _filter_sums_by_anchor(lag_sums: DataFrame, receipts: DataFrame) -> DataFrame:
    """Filter the sums to the receipts' anchors, partitioning by anchor while rows are narrow.

    There are up to 31 sums per anchor, so hashing the anchors is far cheaper than sorting both
    sides of the join.
    """
    fits_in_memory = receipts.count() <= MAX_HASHED_ANCHORS * get_initial_partitions(
        receipts.sparkSession
    )
    # Avoid a semi join: Spark would push it below the aggregation and shuffle the raw log rows.
    anchors = receipts.select(*ANCHOR_KEY).distinct()
    return lag_sums.join(
        anchors.hint("shuffle_hash" if fits_in_memory else "merge"), ANCHOR_KEY
    )


def _build_user_lookup(
    profiles: DataFrame, totals: DataFrame, extras: Sequence[ExtraFeature] = ()
) -> DataFrame:
    """Return one row per user with a profile. Keys are unique on both sides, so there's no skew."""
    selected = _select_with_extra_features(
        profiles, PROFILES, get_table_schema(PROFILES).names, extras
    )
    encoded = with_epochs(selected).drop("registration_time", "birthday")
    return encoded.join(totals.select("userid", *SPEND_FEATURES), "userid", "left")


def _select_with_extra_features(
    df: DataFrame, table: str, columns: list[str], extras: Sequence[ExtraFeature]
) -> DataFrame:
    """Select ``columns`` and the table's extra features; raise on missing or non-numeric extras."""
    numeric_cols = {field.name for field in df.schema if is_numeric(field)}
    table_extras = [extra for extra in extras if extra.table == table]
    if missing := [
        extra.column for extra in table_extras if extra.column not in numeric_cols
    ]:
        raise SchemaMismatchError(
            f"{table} lacks the numeric columns {missing}, which are features"
        )
    return df.select(
        *columns,
        *(F.col(quoted(extra.column)).alias(extra.name) for extra in table_extras),
    )
