"""Exact, deterministic train/test, cross-validation and validation splits.

Rows are put in a pseudo-random order that depends only on their ids, then split at exact
positions. The order is therefore independent of labels, input order and partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.layout import RECEIPT_KEY
from vouchercast.operators.ordering import assign_shuffled_positions
from vouchercast.operators.skew import expand_copies

NUM_FOLDS = 5
# Sentinel for the held-out fold when a fit should use every row.
NO_FOLD = -1
FIT_PERCENT = 95

IS_SYNTHETIC = "id.synthetic_no > 0"


def expand_to_examples(counted: DataFrame) -> DataFrame:
    """Expand counted feature rows to one row per copy, each with a unique ``id``.

    The id is the receipt key, the ``copy_no`` and a ``synthetic_no``, which is 0 for real rows.
    """
    example_id = F.struct(
        *RECEIPT_KEY, "copy_no", F.lit(0).cast("long").alias("synthetic_no")
    )
    examples = expand_copies(counted, RECEIPT_KEY).withColumn("id", example_id)
    return examples.drop(*RECEIPT_KEY, "copy_no")


def key_columns() -> list[str]:
    """Return the paths of the receipt key fields nested in an example's ``id`` struct."""
    return [f"id.{name}" for name in RECEIPT_KEY]


def assign_holdout_split(examples: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` for half of the examples, rounded up, and ``train`` for the rest."""
    shuffled, sizes = assign_shuffled_positions(examples, ["id"], "holdout")
    split = F.when(F.col("position") < sizes[()] // 2, "train").otherwise("test")
    return shuffled.withColumn("split", split).drop("position")


def fit_row_count(num_training_rows: int) -> int:
    """Return how many training rows a network is fitted on; the rest are used for validation."""
    return num_training_rows * FIT_PERCENT // 100


def assign_validation_split(training: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Flag each target's validation rows as ``monitored``; also return its total row count.

    The rows keep their shuffled ``position``, in which the rows used for fitting come first.
    """
    shuffled, sizes = assign_shuffled_positions(
        training, ["id"], "validation", ["target"]
    )
    counts = {target: count for (target,), count in sizes.items()}
    predicates = [
        f"target = '{t}' AND position >= {fit_row_count(n)}" for t, n in counts.items()
    ]
    return (
        shuffled.withColumn("monitored", F.expr(" OR ".join(predicates) or "false")),
        counts,
    )


def assign_stratified_folds(df: DataFrame) -> DataFrame:
    """Assign each target's rows to folds round-robin, stratified by label.

    Adds ``fold`` and ``row_no``, a small number that is unique within the target. Label 1 is
    assigned in reverse order, so that the two classes' remainders go to different folds.
    """
    shuffled, _ = assign_shuffled_positions(df, ["id"], "fold", ["target", "label"])
    fold = F.expr(
        f"int(if(label = 1, {NUM_FOLDS - 1} - position % {NUM_FOLDS}, position % {NUM_FOLDS}))"
    )
    numbered = shuffled.withColumns(
        {"fold": fold, "row_no": F.expr("2 * position + label")}
    )
    return numbered.drop("position")
