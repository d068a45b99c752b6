"""Table I/O and scratch space on the cluster's shared file system.

Intermediate results are written under `spark.checkpoint.dir`, never to executor-local disk, so
losing an executor only affects the tasks it was running.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Everything Spark writes to a table directory: data files, partitions, markers and checksums.
_TABLE_FILES_GLOB = "{part-*,part=*,_*,.*}"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="earlygame-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_folder(spark)}/earlygame/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def resolve_output_folder(
    spark: SparkSession, requested_dir: str | None, purpose: str
) -> str:
    """Return `requested_dir` if set; otherwise fall back to a new scratch path and log it."""
    output_dir = requested_dir or new_scratch_path(spark, purpose)
    if not requested_dir:
        logging.getLogger(__name__).warning(
            "no output_dir given, so tables go to %s", output_dir
        )
    return output_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read several times, truncating its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but Spark output."""
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if fs.exists(hadoop_path):
        _, table_files_glob = _resolve_hadoop_path(
            rows.sparkSession, f"{path}/{_TABLE_FILES_GLOB}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(table_files_glob) or []):
            raise FileExistsError(f"{path} holds more than a table written by Spark")
    return rows.write.mode("overwrite")


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to `path` as Parquet and read it back."""
    overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like `checkpointed`, but backed by Parquet so join planning has accurate size statistics."""
    return materialize(rows, new_scratch_path(rows.sparkSession, "table"))


def save_settings(spark: SparkSession, settings: dict, path: str) -> None:
    """Write model settings as a single line of JSON."""
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings)))
    overwrite_writer(json_df, path).text(path)


def load_settings(spark: SparkSession, path: str) -> dict:
    """Load settings written by `save_settings`."""
    return json.loads(spark.read.text(path).first().value)


def list_committed_tables(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of tables directly under `parent_dir` with a `_SUCCESS` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent_dir}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` if there are more than `limit`."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class IterationStore:
    """Materializes the state of an iterative job as one Parquet table per iteration.

    Unlike a checkpoint, a Parquet table has accurate size statistics, so joins are replanned on
    each iteration. Each state is deleted once the next is written; the store owns these files.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._saved = 0

    def save(self, state_df: DataFrame) -> DataFrame:
        """Materialize and return the next state, deleting the previous one."""
        saved_df = materialize(state_df, f"{self._folder}/{self._saved}")
        if self._saved:
            fs, previous_path = _resolve_hadoop_path(
                self._spark, f"{self._folder}/{self._saved - 1}"
            )
            fs.delete(previous_path, True)
        self._saved += 1
        return saved_df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
