"""Ingestion jobs: load CSV files into typed tables, upsert corrections and write cleaned copies."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from earlygame.functions.columns import explode_structs, record
from earlygame.game import CUTOFF_SECONDS, WEIGHTED_ROLES
from earlygame.operators import deliveries, players, samples
from earlygame.session import run_in_parallel
from earlygame.sources import csv_files
from earlygame.sources.keyed_table import KeyedTable
from earlygame.sources.logs import SCHEMAS, MatchLogs, table_path
from earlygame.sources.storage import checkpointed, resolve_output_folder, materialize

EXPORTED_TABLES = (
    "match_results",
    "players",
    "heroes",
    "player_time",
    "teamfights",
    "teamfight_players",
    "objectives",
    "role_weights",
)
# Header aliases that raw exports may use, mapped to schema column names.
EXPORT_SPELLINGS = {
    "start": "fight_start",
    "end": "fight_end",
    "key": "event_key",
    "time": "event_time",
    "value": "event_value",
    **{role: role.lower() for role in WEIGHTED_ROLES},
}
# Key columns derived from row order when a raw export omits them, as (column, start value).
POSITIONAL_KEYS = {
    "teamfight_players": ("row_ord", 0),
    "role_weights": ("hero_id", 1),
    "heroes": ("hero_id", 1),
}


def ingest_match_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the eight log tables through CSV and return per-column load statistics.

    This verifies that the export format is lossless. To load an existing export, use
    `load_csv_exports`.
    """
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "ingest")
    run_in_parallel(
        spark,
        lambda name: csv_files.write_csv(logs.read(name), f"{folder}/csv/{name}.csv"),
        EXPORTED_TABLES,
    )
    return load_csv_exports(spark, f"{folder}/csv", f"{folder}/tables")


def load_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keyless: Sequence[str] = (),
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV exports into typed tables; return each column's row count, null count and checksum.

    `files` maps any of the eight tables to a file or folder, absolute or relative to `data_dir`;
    other stored tables are left unchanged. By default all eight are expected as `<table>.csv`.

    All headers are validated before anything is written, and each table is fully overwritten, so
    reruns are idempotent. The output folder is a valid input for the other jobs. For tables listed
    in `keyless`, row_ord (0-based) or hero_id (1-based) is derived from row order.
    """
    folder = resolve_output_folder(spark, output_dir, "tables")
    files = (
        {name: f"{name}.csv" for name in EXPORTED_TABLES} if files is None else files
    )
    if not files or not set(files) <= set(EXPORTED_TABLES):
        raise ValueError(
            f"name the files of one or more of {', '.join(EXPORTED_TABLES)}"
        )

    def read_export(name: str) -> DataFrame:
        path = (
            files[name]
            if re.match(r"/|\w+:/", files[name])
            else f"{data_dir}/{files[name]}"
        )
        positional_key = POSITIONAL_KEYS[name] if name in keyless else ()
        return csv_files.read_csv(
            spark, path, SCHEMAS[name], EXPORT_SPELLINGS, *positional_key
        )

    def load_table(name: str) -> DataFrame:
        return _column_report(
            name, materialize(exports[name], table_path(folder, name))
        )

    exports = dict(zip(files, run_in_parallel(spark, read_export, list(files))))
    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, load_table, list(files))
    )


def load_export_columns(
    spark: SparkSession,
    export: str,
    output_dir: str | None = None,
    table: str = "objectives",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Load selected columns (all by default) of one table's CSV export and add a row index.

    `export` is a file or a folder of files. Each file is read in parallel, regardless of its size
    or the contents of the unselected columns. `row_ord` is a contiguous, 0-based record index.
    """
    fields_by_name = {field.name: field for field in StructType.fromDDL(SCHEMAS[table])}
    if unknown_columns := [name for name in columns if name not in fields_by_name]:
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    schema = StructType(
        [
            fields_by_name[name]
            for name in columns or fields_by_name
            if name != "row_ord"
        ]
    )
    ddl = f"row_ord BIGINT, {schema.toDDL()}"
    df = csv_files.read_csv(spark, export, ddl, EXPORT_SPELLINGS, "row_ord", start=0)
    return materialize(
        df, table_path(resolve_output_folder(spark, output_dir, "tables"), table)
    )


def _column_checksum(field: StructField) -> Column:
    """Build a checksum aggregate for a column. Integers are summed as decimals to avoid overflow."""
    if isinstance(field.dataType, DoubleType):
        return F.sum(field.name)
    value = (
        F.length(field.name)
        if isinstance(field.dataType, StringType)
        else F.col(field.name)
    )
    return F.sum(value.cast("decimal(28, 0)")).cast("double")


def _column_report(table_name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        record(
            table_name=F.lit(table_name),
            column_name=F.lit(field.name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(field.name),
            total=_column_checksum(field),
        ).alias(field.name)
        for field in table.schema
    ]
    return table.agg(*column_stats).select(explode_structs(table.columns))


def load_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each line of the incoming result files and return its status and parsed values.

    Valid lines are written to the typed table `accepted`. Invalid lines go to `quarantine` with
    their raw text, so that errors can be reported to the sender.
    """
    folder = resolve_output_folder(spark, output_dir, "match-files")
    lines = deliveries.validate_match_lines(MatchLogs(spark, data_dir).match_files)
    is_valid = F.col("status") == "ok"
    materialize(lines.where(is_valid).drop("text", "status"), f"{folder}/accepted")
    rejected = lines.where(~is_valid).select("file_id", "line_no", "status", "text")
    materialize(rejected, f"{folder}/quarantine")
    return lines.drop("received_at", "text")


def upsert_match_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming corrections into a stored copy of the match results and return that table.

    Each column takes the latest non-null value received in this or any earlier run, falling back
    to the original. `status` is 'inserted', 'updated' or 'unchanged'. New matches in the source
    table are added. Only rows that differ from the stored ones are written, in a single commit.
    """
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "results")
    originals = deliveries.original_results(logs.match_results)
    corrections = deliveries.latest_corrections(
        deliveries.validate_match_lines(logs.match_files)
    )
    initial_rows = deliveries.merge_results(originals, corrections.limit(0))
    table = KeyedTable(
        spark, f"{folder}/match_results", initial_rows.schema, ["match_id"]
    )
    if table.version() < 0:
        table.upsert(initial_rows)
    new_originals = originals.subtract(table.read().select(*originals.columns))
    updates = checkpointed(deliveries.merge_results(new_originals, corrections))
    existing_rows = table.read(updates.select("match_id"))
    table.upsert(
        deliveries.merge_results(existing_rows, updates).subtract(existing_rows)
    )
    return table.read().select(*deliveries.RESULT_COLUMNS, "status")


def prepare_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned hero and player tables with contiguous hero ids, zero-filled nulls and sides.

    The outputs are named differently from the inputs, so a rerun cannot shift the ids twice.
    """
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "players")
    heroes = materialize(
        players.corrected_heroes(logs.heroes), f"{folder}/corrected_heroes"
    )
    return materialize(
        players.clean_players(logs.players, heroes), f"{folder}/corrected_players"
    )


def save_time_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Write the per-minute log up to the cutoff to `time_slice` as CSV, and read it back.

    Restricting a job to this slice prevents post-cutoff data from leaking into its predictions.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'slice')}/time_slice"
    early_samples = samples.time_slice(MatchLogs(spark, data_dir).player_time, cutoff)
    csv_files.write_csv(early_samples, path)
    return csv_files.read_exported_csv(spark, path, early_samples.schema)


def preview_players(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the player table in key order, to spot-check the input data."""
    return players.first_player_rows(MatchLogs(spark, data_dir).players, rows)
