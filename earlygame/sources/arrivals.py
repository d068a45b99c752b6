"""Source file tracking, so that incremental jobs can detect changes since their last run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.sources.logs import SCHEMAS, MatchLogs, table_path
from earlygame.sources.storage import list_committed_tables, materialize


class ChangedSourceError(RuntimeError):
    """Raised when a previously ingested file has been modified or deleted."""


def fingerprint(logs: MatchLogs, tables: Iterable[str]) -> str:
    """Return a hash that changes whenever a file in the tables is added, rewritten or deleted."""
    files = _list_source_files(logs, tables)
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


def arrivals(logs: MatchLogs, table: str, state_dir: str) -> dict[str, DataFrame]:
    """Return the table's rows by stable batch id, with one batch per call that found new files.

    File manifests are stored under `state_dir`. Ingested rows cannot be retracted, so the table
    must be append-only.
    """
    spark = logs.spark
    manifest_dir = f"{state_dir}/seen_files/{table}"
    current_files = _list_source_files(logs, [table])

    def read_manifests(*batch_ids: str) -> DataFrame:
        return spark.read.schema(current_files.schema).parquet(
            *(f"{manifest_dir}/{batch_id}" for batch_id in batch_ids)
        )

    def read_batch(batch_id: str) -> DataFrame:
        # Safe to collect: one row per file, no larger than the listing Spark holds for any read.
        paths = [file.path for file in read_manifests(batch_id).collect()]
        reader = spark.read.schema(SCHEMAS[table])
        if any(f"/{table}.parquet/" in path for path in paths):
            # Set basePath so that partition columns are discovered from the directory names.
            reader = reader.option("basePath", table_path(logs.folder, table))
        return reader.parquet(*paths)

    committed_ids = list_committed_tables(spark, manifest_dir)
    if (
        committed_ids
        and not read_manifests(*committed_ids).subtract(current_files).isEmpty()
    ):
        raise ChangedSourceError(
            f"files of {table} changed since {state_dir} took them in"
        )
    new_files = (
        current_files.subtract(read_manifests(*committed_ids))
        if committed_ids
        else current_files
    )
    if not committed_ids or not new_files.isEmpty():
        materialize(new_files, f"{manifest_dir}/{len(committed_ids):06d}")
    return {
        batch_id: read_batch(batch_id)
        for batch_id in list_committed_tables(spark, manifest_dir)
    }


def _list_source_files(logs: MatchLogs, tables: Iterable[str]) -> DataFrame:
    reader = logs.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(logs.folder, table) for table in tables])
    return files.select("path", "length", "modificationTime")
