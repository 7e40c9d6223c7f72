"""Data quality rules for raw rows that would fail, be dropped from or distort the feature build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.dates import readable_date, readable_time_epoch, receipt_date
from vouchercast.layout import EVENTS, LABELS, RECEIPT_KEY
from vouchercast.operators.events import has_known_lag

# The rule that flags exact duplicates after the first occurrence, and the tables it applies to.
DUPLICATE_RULE = "repeated"
TABLES_WITHOUT_DUPLICATES = [
    "training_receipts",
    "scoring_receipts",
    "receipt_activity",
    "order_history",
]


def get_row_rules() -> dict[str, dict[str, Column]]:
    """Return the row-level violation conditions, keyed by table and rule name."""
    null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in RECEIPT_KEY))
    null_user = F.isnull("userid")
    receipt_rules = {"null_key": null_key, "bad_date": receipt_date().isNull()}
    bad_label = F.expr(
        " OR ".join(f"{name} IS NULL OR {name} NOT IN (0, 1)" for name in LABELS)
    )
    return {
        "training_receipts": {**receipt_rules, "bad_label": bad_label},
        "scoring_receipts": receipt_rules,
        "receipt_activity": {"null_key": null_key},
        "user_profiles": {
            "bad_registration": readable_time_epoch(
                F.col("registration_time")
            ).isNull(),
            "bad_birthday": F.isnotnull("birthday")
            & readable_date(F.col("birthday")).isNull(),
        },
        "view_logs": {
            "bad_date": readable_date(F.col("activity_date")).isNull(),
            "null_user": null_user,
            "bad_lag": ~has_known_lag(),
            "unknown_event": ~F.col("event_name").isin(EVENTS),
            "missing_count": F.isnotnull("event_name") & F.isnull("event_count"),
        },
        "order_history": {
            "null_user": null_user,
            "null_price": F.isnull("total_price"),
        },
    }


def find_invalid_rows(
    df: DataFrame, rules: dict[str, Column], check_duplicates: bool
) -> DataFrame:
    """Return each invalid row once per violated ``rule``, with its row count in ``bad_rows``."""
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    flagged = df.withColumn("rule", F.explode(violations)).where(F.isnotnull("rule"))
    flagged = flagged.withColumn("bad_rows", F.lit(1).cast("long"))
    if not check_duplicates:
        return flagged
    duplicate_counts = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("bad_rows"))
    return flagged.unionByName(
        duplicate_counts.where("bad_rows > 0").withColumn("rule", F.lit(DUPLICATE_RULE))
    )
