"""Parquet file streaming sources for the log tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.sources.arrivals import arrivals
from earlygame.sources.logs import SCHEMAS, MatchLogs
from earlygame.sources.storage import list_committed_tables, overwrite_writer

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_as_stream(
    logs: MatchLogs,
    table_name: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in roughly `num_batches` micro-batches to backfill a live table.

    The table's files are split into `staging_dir` once, without a shuffle. Later calls stage only
    new files, and fail if previously staged source files have changed.
    """
    spark = logs.spark
    input_dir = f"{staging_dir}/inbox/{table_name}"
    staged_arrivals = list_committed_tables(spark, input_dir)
    for arrival, df in arrivals(logs, table_name, staging_dir).items():
        if arrival not in staged_arrivals:
            split_df = df.withColumn(
                "part", F.monotonically_increasing_id() % num_batches
            )
            overwrite_writer(split_df, f"{input_dir}/{arrival}").partitionBy(
                "part"
            ).parquet(f"{input_dir}/{arrival}")
    files = (
        spark.read.schema(SCHEMAS[table_name])
        .parquet(input_dir, recursiveFileLookup=True)
        .inputFiles()
    )
    return read_file_stream(
        spark, table_name, input_dir, math.ceil(len(files) / num_batches)
    )
