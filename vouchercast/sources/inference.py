"""Type inference and casting for string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.values import quoted

# Ordered from narrowest to widest. An all-null column is inferred as double.
INFERABLE_TYPES = ["bigint", "double", "string"]

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column in a single pass over all rows.

    Unlike Spark's schema inference, this never parses strings as dates, booleans or suffixed
    numeric literals, so anything other than a plain number is preserved verbatim.
    """
    max_ranks = []
    for column in map(F.col, map(quoted, df.columns)):
        is_bigint = (
            column.rlike(_INTEGER_PATTERN) & column.try_cast("bigint").isNotNull()
        )
        type_rank = (
            F.when(is_bigint, 0)
            .when(column.rlike(_NUMBER_PATTERN), 1)
            .when(column.isNotNull(), 2)
        )
        max_ranks.append(
            F.coalesce(F.max(type_rank), F.lit(INFERABLE_TYPES.index("double")))
        )
    return {
        name: INFERABLE_TYPES[rank]
        for name, rank in zip(df.columns, df.agg(*max_ranks).first())
    }


def cast_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Cast each column to its type in ``column_types``."""
    return df.select(
        *(F.col(quoted(name)).cast(column_types[name]) for name in df.columns)
    )
