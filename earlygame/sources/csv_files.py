"""CSV I/O with headers that preserves nulls, empty strings, whitespace, quotes and line breaks."""

import csv
import uuid
from collections.abc import Collection, Mapping
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earlygame.functions.columns import any_of, record
from earlygame.sources.csv_records import CsvFile, unquote_field, file_key, read_records
from earlygame.sources.storage import overwrite_writer

_SPLIT_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnError(ValueError):
    """Raised when an input file's header is missing a declared column."""


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV, writing nulls as empty fields and empty strings as two quotes."""
    overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing if a header does not match the schema."""
    has_text = any(isinstance(field.dataType, StringType) for field in schema)
    return _csv_reader(spark, schema, has_text).option("enforceSchema", False).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str,
    aliases: Mapping[str, str] | None = None,
    row_number_column: str | None = None,
    start: int = 1,
) -> DataFrame:
    """Read input CSV files with a declared schema, matching columns by header name.

    Each file is parsed using its own header. Undeclared columns are ignored, and a value that
    cannot be cast fails the read. `aliases` maps alternative header names to declared names. For
    files keyed only by row order, `row_number_column` names a declared column that is generated
    rather than read: it numbers the rows from `start`, ordered by file name and line.

    Every file is split across tasks. Spark's CSV reader can only do that without multiline fields,
    so it handles inputs with only declared numeric columns and `read_records` handles the rest.
    """
    schema = StructType.fromDDL(ddl)
    aliases = aliases or {}
    column_types = {
        f.name: f.dataType.simpleString() for f in schema if f.name != row_number_column
    }
    files, headers = _list_files_and_headers(spark, path, column_types, aliases)
    column_counts = [len(header) for header in headers]
    if (
        not row_number_column
        and "string" not in column_types.values()
        and max(column_counts) == len(column_types)
    ):
        return _read_numeric_csv(spark, files, headers, column_types)

    def parse_record(header_index: Column, fields: Column) -> Column:
        def get_field(name: str) -> Column:
            return unquote_field(
                fields[F.lit([header.index(name) for header in headers])[header_index]]
            )

        return record(
            **{
                name: _strict_cast(get_field(name), dtype)
                for name, dtype in column_types.items()
            }
        )

    columns = {name: F.col("values")[name] for name in column_types}
    if row_number_column:
        columns[row_number_column] = (F.col("number") + start).cast(
            schema[row_number_column].dataType
        )
    records = read_records(spark, files, column_counts, parse_record)
    return records.select(*(columns[name].alias(name) for name in schema.names))


def _read_numeric_csv(
    spark: SparkSession,
    files: list[CsvFile],
    headers: list[tuple],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read files separately per distinct header, because Spark binds CSV columns by position."""
    dfs = []
    for header_index, header in enumerate(headers):
        string_schema = StructType([StructField(name, StringType()) for name in header])
        paths = [file.path for file in files if file.layout == header_index]
        typed_columns = (
            _strict_cast(F.col(f"`{name}`"), dtype).alias(name)
            for name, dtype in column_types.items()
        )
        dfs.append(
            _csv_reader(spark, string_schema, has_text=False)
            .csv(paths)
            .select(*typed_columns)
        )
    return reduce(DataFrame.union, dfs)


def _list_files_and_headers(
    spark: SparkSession,
    path: str,
    required_columns: Collection[str],
    aliases: Mapping[str, str],
) -> tuple[list[CsvFile], list[tuple[str, ...]]]:
    """Return the files under `path`, sorted by name, and their distinct headers."""
    first_column = next(iter(required_columns))
    accepted_names = [
        first_column,
        *(alias for alias, name in aliases.items() if name == first_column),
    ]
    lines = spark.read.text(path)
    line_id = F.monotonically_increasing_id().alias("serial")
    header_lines = (
        lines.where(F.col("_metadata.file_block_start") == 0)
        .where(any_of(F.col("value").contains(name) for name in accepted_names))
        .select("_metadata.file_path", file_key().alias("key"), "value", line_id)
        .groupBy("file_path", "key")
        .agg(F.min_by("value", "serial"))
    )
    # Safe to collect: one row per file, no larger than the listing Spark holds for any read.
    headers_by_path = {
        urlsplit(file).path: (key, line) for file, key, line in header_lines.collect()
    }
    files, header_indices = [], {}
    for file in sorted(lines.inputFiles()):
        key, line = headers_by_path.get(urlsplit(file).path, (None, ""))
        header = tuple(aliases.get(name, name) for name in next(csv.reader([line])))
        if missing := [name for name in required_columns if name not in header]:
            raise MissingColumnError(
                f"{unquote(file)} lacks the columns {', '.join(missing)}"
            )
        files.append(
            CsvFile(
                unquote(file),
                key,
                header_indices.setdefault(header, len(header_indices)),
            )
        )
    if not files:
        raise MissingColumnError(f"{path} holds no file with a header")
    return files, list(header_indices)


def _csv_reader(
    spark: SparkSession, schema: StructType, has_text: bool
) -> DataFrameReader:
    """Build a fail-fast CSV reader. Text columns need multiLine, which makes files unsplittable."""
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs.
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=has_text, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )


def _strict_cast(text: Column, dtype: str) -> Column:
    """Cast a string column to `dtype`, failing the read on an invalid value."""
    if dtype == "string":
        return text
    # Tools such as pandas write integer columns that contain nulls as 3.0, 4.0 and so on.
    integer_fallback = F.regexp_replace(text, "[.]0$", "").try_cast(dtype)
    cast_error = F.raise_error(F.concat(F.lit(f"not of type {dtype}: "), text))
    return F.coalesce(
        text.try_cast(dtype),
        F.when(text != "", F.coalesce(integer_fallback, cast_error)),
    )
