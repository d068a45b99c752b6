"""Merge-on-read upserts on plain Parquet.

Each upsert writes only the changed rows to a versioned directory. A directory becomes visible once
Spark has committed it, so an interrupted write leaves either the old or the new table. Readers take
the latest version of each key. A full snapshot is written periodically to keep reads fast;
directories older than the last two snapshots are no longer read and can be left to the storage
retention policy.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlygame.sources.storage import list_committed_tables, materialize

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table with one row per key. Assumes a single writer."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    key: Sequence[str]
    snapshot_after: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(map(_parse_version, self._parts()), default=-1)

    def read(
        self, keys_df: DataFrame | None = None, as_of: float = math.inf
    ) -> DataFrame:
        """Return the latest row for each key, optionally filtered by a semi join with `keys_df`.

        Upserts after version `as_of` are ignored.
        """
        part_dfs = [
            self.spark.read.schema(self.schema)
            .parquet(f"{self.folder}/{part}")
            .withColumn("_version", F.lit(_parse_version(part)))
            for part in self._parts(as_of)
        ]
        if not part_dfs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = reduce(DataFrame.unionByName, part_dfs)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if len(part_dfs) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(newest_first)).where(
                "_age = 1"
            )
        return df.drop("_version", "_age")

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows. `changes_df` must have at most one row per key.

        An already committed `version` is skipped, so a stream that passes its batch ID can safely
        replay a batch after a restart.
        """
        current_version = self.version()
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        self._write(changes_df, version, _CHANGES)
        if len(self._parts()) > self.snapshot_after:
            self._write(self.read(), version, _SNAPSHOT)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        materialize(df, f"{self.folder}/{version:012d}-{kind}")

    def _parts(self, as_of: float = math.inf) -> list[str]:
        """List the latest snapshot and subsequent change directories, oldest first."""
        committed = list_committed_tables(self.spark, self.folder)
        parts = [part for part in committed if _parse_version(part) <= as_of]
        snapshot_indices = [
            index for index, part in enumerate(parts) if part.endswith(_SNAPSHOT)
        ]
        return parts[max(snapshot_indices, default=0) :]


def _parse_version(part: str) -> int:
    return int(part.partition("-")[0])
