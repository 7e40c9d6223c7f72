"""Column expressions for null filling, thresholding and deterministic random values."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchercast.layout import SEED

RANDOM_BITS = 53
THRESHOLD = 0.5


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def zero_filled_array(column_names: list[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing null and NaN with 0."""
    elements_sql = ", ".join(
        f"nanvl(coalesce(double({name}), 0D), 0D)" for name in column_names
    )
    return F.expr(f"array({elements_sql})")


def total(value_expr: str, where: str = "true") -> Column:
    """Sum a SQL expression over the rows matching ``where``; return 0 if there are none."""
    return F.expr(f"coalesce(sum({value_expr}) FILTER (WHERE {where}), 0)")


def literal_array(values: list, element_type: str) -> Column:
    """Build an array literal whose node count in the query plan does not grow with its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def predicted_label(
    probability: Column, threshold: Column | float = THRESHOLD
) -> Column:
    """Return 1 if strictly above the threshold, else 0. NaN gives 0, although Spark sorts it highest."""
    return (~F.isnan(probability) & (probability > threshold)).cast("int")


def draw(salt: str, *key_cols: Column | str) -> Column:
    """Hash the salt and key columns to a pseudo-random integer below ``2**RANDOM_BITS``.

    Unlike ``rand``, the result is deterministic across task retries and repartitioning.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(SEED), F.lit(salt), *key_cols), 64 - RANDOM_BITS
    )


def hash_uniform(salt: str, *key_cols: Column | str) -> Column:
    """Return the result of :func:`draw` scaled to ``[0, 1)``."""
    return draw(salt, *key_cols) / float(2**RANDOM_BITS)
