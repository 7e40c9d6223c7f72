"""Ingest CSV exports into typed tables and validate the inputs before downstream jobs use them.

Each run writes quarantined rows to a new ``run=`` folder. Typed tables are never overwritten:
completed tables are skipped, so an interrupted run can be retried.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from vouchercast.functions.dates import readable_date
from vouchercast.functions.values import total
from vouchercast.operators.validation import (
    DUPLICATE_RULE,
    TABLES_WITHOUT_DUPLICATES,
    find_invalid_rows,
    get_row_rules,
)
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import create_small_dataframe, union_all
from vouchercast.runtime.session import map_concurrently
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    SOURCE_FILE_COLUMN,
    CsvExports,
)
from vouchercast.sources.schemas import EXPORTED_TABLES
from vouchercast.sources.tables import Tables, write_table


def ingest_exports(
    exports: CsvExports, tables_dir: Location, quarantine_dir: Location
) -> dict[str, DataFrame]:
    """Write each export as ``<table>.parquet`` and return the stored tables.

    Records that do not match the table's schema are quarantined with their source file name.
    """

    def ingest_table(table_name: str) -> DataFrame:
        table_dir = tables_dir / f"{table_name}.parquet"
        if table_dir.exists():
            return table_dir.spark.read.parquet(table_dir.path)
        raw_df = materialise(exports.read(table_name, lenient=True))
        is_valid = F.isnull(CORRUPT_RECORD_COLUMN)
        malformed_df = raw_df.where(~is_valid).select(
            SOURCE_FILE_COLUMN, CORRUPT_RECORD_COLUMN
        )
        write_table(malformed_df, (quarantine_dir / table_name).new_run())
        valid_df = raw_df.where(is_valid).drop(
            SOURCE_FILE_COLUMN, CORRUPT_RECORD_COLUMN
        )
        return write_table(valid_df, table_dir)

    return dict(zip(EXPORTED_TABLES, map_concurrently(ingest_table, EXPORTED_TABLES)))


def ingest_lag_logs(
    exports: CsvExports, table_dir: Location, quarantine_dir: Location
) -> DataFrame:
    """Write the exports of all lags as one long-format table with parsed dates, and return it.

    Records that are malformed or lack a user ID or a parsable date are quarantined with a reason.
    """
    if table_dir.exists():
        return table_dir.spark.read.parquet(table_dir.path)
    parsed_date = readable_date(F.col("activity_date"))
    rejection_reason = (
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "malformed")
        .when(F.isnull("userid"), "no_user")
        .when(F.isnull("day"), "bad_date")
    )
    logs_df = exports.read("view_logs", lenient=True).withColumn("day", parsed_date)
    logs_df = materialise(logs_df.withColumn("reason", rejection_reason))
    valid_df = logs_df.where("reason IS NULL").selectExpr(
        "userid",
        "lag_days",
        "day AS activity_date",
        "date_add(day, lag_days) AS anchor_date",
        "event_name",
        "event_count",
    )
    write_table(
        logs_df.where("reason IS NOT NULL").drop("day"), quarantine_dir.new_run()
    )
    return write_table(valid_df, table_dir)


def validate_inputs(tables: Tables, quarantine_dir: Location) -> DataFrame:
    """Quarantine each table's invalid rows and return the violation counts per table and rule.

    Schemas are checked on read: a missing column or a type mismatch already raises an error.
    """
    rules = get_row_rules()

    def validate_table(table_name: str) -> list[tuple]:
        check_duplicates = table_name in TABLES_WITHOUT_DUPLICATES
        invalid_df = find_invalid_rows(
            tables[table_name], rules[table_name], check_duplicates
        )
        quarantined_df = write_table(
            invalid_df, (quarantine_dir / table_name).new_run()
        )
        bad_counts = dict(quarantined_df.groupBy("rule").sum("bad_rows").collect())
        row_count = tables[table_name].count()
        rule_names = [
            *rules[table_name],
            *([DUPLICATE_RULE] if check_duplicates else []),
        ]
        return [
            (table_name, rule, row_count, bad_counts.get(rule, 0))
            for rule in rule_names
        ]

    report = [row for rows in map_concurrently(validate_table, rules) for row in rows]
    schema = "table_name string, rule string, row_count bigint, bad_rows bigint"
    return create_small_dataframe(quarantine_dir.spark, report, schema)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's rows, nulls and distinct values for reconciliation with its source.

    String columns also get their total ``text_length``, and integer columns their exact sum.
    """

    def build_stack_args(field: StructField) -> str:
        # Adding 0 normalises -0.0 to 0.0, so both cast to the same string.
        value_sql = field.name + " + 0" * isinstance(field.dataType, DoubleType)
        return f"'{field.name}', {isinstance(field.dataType, IntegralType)}, string({value_sql})"

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack = (
            f"stack({len(df.columns)}, {', '.join(map(build_stack_args, df.schema))})"
        )
        return df.selectExpr(
            f"'{name}' AS table_name", f"{stack} AS (column_name, whole, value)"
        )

    key_cols = ["table_name", "column_name"]
    values_df = union_all(unpivot_table(name, df) for name, df in tables.items())
    stats_df = (
        values_df.groupBy(*key_cols, "whole", "value")
        .count()
        .groupBy(*key_cols)
        .agg(
            total("count").alias("row_count"),
            total("count", where="value IS NULL").alias("null_count"),
            F.count("value").alias("distinct_count"),
            total("count * length(value)").alias("text_length"),
            total("count * CAST(if(whole, value, NULL) AS decimal(19, 0))").alias(
                "integer_sum"
            ),
        )
    )
    column_metadata_df = create_small_dataframe(
        values_df.sparkSession,
        [
            (name, field.name, position)
            + (
                isinstance(field.dataType, StringType),
                isinstance(field.dataType, IntegralType),
            )
            for name, df in tables.items()
            for position, field in enumerate(df.schema)
        ],
        "table_name string, column_name string, position int, is_text boolean, is_integer boolean",
    )
    type_specific_stats = {
        "text_length": F.expr("if(is_text, text_length, NULL)"),
        "integer_sum": F.expr("if(is_integer, integer_sum, NULL)"),
    }
    profile_df = column_metadata_df.join(stats_df, key_cols, "left").fillna(0)
    return profile_df.withColumns(type_specific_stats).drop("is_text", "is_integer")
