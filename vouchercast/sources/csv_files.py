"""Read and write CSV exports with headers: one per table, and one view log per lag.

An export ``<name>.csv`` is a file or a folder of files. Quoted values may contain newlines, so each
file is read by one task unless the caller marks it splittable. Split large exports into many files.
"""

import csv
import io
import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vouchercast.layout import EXTENSIBLE_TABLES, LAGS
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import get_partition_count, union_all
from vouchercast.runtime.session import map_concurrently
from vouchercast.sources.inference import infer_column_types, cast_columns
from vouchercast.sources.schemas import (
    OPTIONAL_COLUMN,
    SchemaMismatchError,
    get_table_schema,
)

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MAX_HEADER_BYTES = 16_384

# Columns added by a lenient read: the raw text of a corrupt record, and its source file.
CORRUPT_RECORD_COLUMN = "malformed_line"
SOURCE_FILE_COLUMN = "source_file"


def log_name(lag: int) -> str:
    """Return the name of the view log export for a lag."""
    return f"view_log_{lag}"


def log_date_column(lag: int) -> str:
    """Return the name of the date column in the view log export for a lag."""
    return f"{lag}_day_before" if lag else "voucher_received_date"


class CsvExports:
    """A folder of CSV exports, read with their declared schemas.

    ``file_names`` overrides the default ``<table>.csv`` file name per table. The ``splittable``
    tables have no multiline values, so their files can be split across tasks.
    With ``by_name``, column order may vary between files and undeclared columns are ignored.
    With ``extra_columns``, profiles and promotions keep undeclared columns, with inferred types.
    """

    def __init__(
        self,
        folder: Location,
        file_names: Mapping[str, str] | None = None,
        splittable: Collection[str] = (),
        by_name: bool = False,
        extra_columns: bool = False,
    ):
        self.folder = folder
        self._by_name = by_name
        self._inferred = dict.fromkeys(EXTENSIBLE_TABLES if extra_columns else ())
        self._splittable = set(splittable)
        if "view_logs" in splittable:
            self._splittable.update(map(log_name, LAGS))
        self._file_names = dict(file_names or {})

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table in strict mode, where a malformed record fails the job."""
        if table not in self._inferred:
            return self.read(table)
        if self._inferred[table] is None:
            export = self._export(table)
            line_breaks = table not in self._splittable
            self._inferred[table] = read_csv_with_inferred_schema(
                export, get_table_schema(table), line_breaks
            )
        return self._inferred[table]

    def read(self, table: str, lenient: bool = False) -> DataFrame:
        """Read a table, failing on a missing export or a header mismatch.

        A ``lenient`` read adds ``CORRUPT_RECORD_COLUMN`` (null for valid records) and
        ``SOURCE_FILE_COLUMN``. The ``view_logs`` table is the union of the per-lag exports.
        """
        if table != "view_logs":
            return self._read_export(table, get_table_schema(table), lenient)
        log_dfs = map_concurrently(lambda lag: self._read_log(lag, lenient), LAGS)
        return union_all(log_dfs)

    def _read_log(self, lag: int, lenient: bool) -> DataFrame:
        date_column = f"`{log_date_column(lag)}`"
        ddl = f"userid bigint, {date_column} string, event_name string, count bigint"
        schema = StructType.fromDDL(ddl)
        return self._read_export(log_name(lag), schema, lenient).selectExpr(
            "userid",
            f"{lag} AS lag_days",
            f"{date_column} AS activity_date",
            "event_name",
            "count AS event_count",
            *([CORRUPT_RECORD_COLUMN, SOURCE_FILE_COLUMN] if lenient else []),
        )

    def _export(self, name: str) -> Location:
        return self.folder / self._file_names.get(name, f"{name}.csv")

    def _read_export(self, name: str, schema: StructType, lenient: bool) -> DataFrame:
        export = self._export(name)
        spark = export.spark
        line_breaks = name not in self._splittable
        mode = "PERMISSIVE" if lenient else "FAILFAST"

        def read_files(header: Sequence[str], paths: list[str]) -> DataFrame:
            file_schema, columns = _resolve_header_schema(
                header, paths[0], schema, self._by_name
            )
            if lenient:
                file_schema.add(CORRUPT_RECORD_COLUMN, "string")
                columns += [
                    CORRUPT_RECORD_COLUMN,
                    F.col("_metadata.file_path").alias(SOURCE_FILE_COLUMN),
                ]
            reader = _build_csv_reader(
                spark, mode, line_breaks, check_headers=not self._by_name
            )
            return reader.csv(
                paths if self._by_name else export.path, file_schema
            ).select(*columns)

        return union_all(
            read_files(*group) for group in self._files_by_header(export).items()
        )

    def _files_by_header(self, export: Location) -> dict[tuple[str, ...], list[str]]:
        """Group an export's files by header, so that each distinct header needs only one scan.

        Without ``by_name``, only the first file is inspected here; the tasks validate the rest.
        """
        files = _list_export_files(export, None if self._by_name else 1)
        paths_by_header = defaultdict(list)
        for file, header in zip(
            files, map_concurrently(_read_header, files), strict=True
        ):
            paths_by_header[header].append(file.path)
        return paths_by_header


def write_csv(df: DataFrame, export: Location, mode: str = "errorifexists") -> None:
    """Write a CSV export with headers and no index column."""
    writer = df.write.options(**CSV_OPTIONS, timestampNTZFormat=OUTPUT_TIMESTAMP_FORMAT)
    writer.csv(export.path, mode=mode)


def read_csv(
    export: Location,
    schema: StructType,
    mode: str = "FAILFAST",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV export. The tasks validate each file's header against the schema."""
    return _build_csv_reader(export.spark, mode, line_breaks, check_headers=True).csv(
        export.path, schema
    )


def read_csv_with_inferred_schema(
    export: Location,
    required_fields: Sequence[StructField] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read an export whose files share the same header, inferring column types from all rows.

    The ``required_fields`` must appear in the header and are cast to their declared types.
    """
    header = _read_header(*_list_export_files(export, 1))
    declared_types = {
        field.name: field.dataType.simpleString() for field in required_fields
    }
    if (
        len({name.lower() for name in header if name}) < len(header)
        or declared_types.keys() - header
    ):
        raise SchemaMismatchError(
            f"{export.path} needs different names with {list(declared_types)}: {header}"
        )
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = read_csv(export, string_schema, line_breaks=line_breaks)
    return cast_columns(raw_df, infer_column_types(raw_df) | declared_types)


def write_lag_logs(logs_df: DataFrame, folder: Location) -> None:
    """Write one export per lag. Each lag is a separate scan, so partition the source by lag."""
    files_per_lag = max(1, math.ceil(get_partition_count(logs_df) / len(LAGS)))

    def write_log(lag: int) -> None:
        date_expr = f"activity_date AS `{log_date_column(lag)}`"
        lag_df = logs_df.where(f"lag_days = {lag}").coalesce(files_per_lag)
        write_csv(
            lag_df.selectExpr(
                "userid", date_expr, "event_name", "event_count AS count"
            ),
            folder / f"{log_name(lag)}.csv",
        )

    map_concurrently(write_log, LAGS)


def _build_csv_reader(
    spark: SparkSession, mode: str, line_breaks: bool, check_headers: bool
) -> DataFrameReader:
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=line_breaks, enforceSchema=not check_headers
    )
    return reader.options(mode=mode, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)


def _list_export_files(export: Location, max_files: int | None) -> list[Location]:
    if not export.exists():
        raise FileNotFoundError(f"missing export {export.path}")
    if not (files := list(islice(export.data_files(), max_files))):
        raise FileNotFoundError(f"{export.path} holds no data file")
    return files


def _read_header(file: Location) -> tuple[str, ...]:
    leading_bytes = file.read_bytes(MAX_HEADER_BYTES)
    buffer = io.StringIO(
        leading_bytes.decode("utf-8-sig", errors="replace"), newline=""
    )
    header = next(csv.reader(buffer), [])
    if len(leading_bytes) == MAX_HEADER_BYTES and not buffer.read(1):
        raise SchemaMismatchError(
            f"{file.path} has a header of {MAX_HEADER_BYTES:,} bytes or more"
        )
    return tuple(header)


def _resolve_header_schema(
    header: Sequence[str], file: str, declared_schema: StructType, by_name: bool
) -> tuple[StructType, list[str]]:
    """Return a file's schema and the columns to select, failing if one is missing or duplicated."""
    fields = [
        field
        for field in declared_schema
        if field.name != OPTIONAL_COLUMN or field.name in header
    ]
    expected_fields = {field.name: field for field in fields}
    actual_columns = list(header)
    is_valid = (
        all(actual_columns.count(name) == 1 for name in expected_fields)
        if by_name
        else actual_columns == list(expected_fields)
    )
    if not is_valid:
        raise SchemaMismatchError(
            f"{file} has the columns {actual_columns}, not {declared_schema.names}"
        )
    # Name undeclared columns by position, as their own names may repeat or differ only in case.
    placeholders = (
        StructField(f"ignored_{index}", StringType())
        for index in range(len(actual_columns))
    )
    return StructType(
        list(map(expected_fields.get, actual_columns, placeholders))
    ), list(expected_fields)
