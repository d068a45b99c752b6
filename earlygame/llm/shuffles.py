"""Staging, shuffle and column passthrough helpers for multi-stage operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.session import settings_applied
from earlygame.sources.storage import scratch_table, materialize, working_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage_to_disk(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it."""
    with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch_table(df)


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `stage_to_disk` whose tables are deleted when the context exits."""
    table_ids = count()
    with working_folder(spark, purpose) as folder, settings_applied(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class PassthroughColumns:
    """Aliases the columns an operator does not read to avoid collisions with its temporary columns."""

    def __init__(self, docs: DataFrame, *input_cols: str):
        self._names = docs.columns
        self._inner = [
            name if name in input_cols else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        ]
        self.rows = docs.toDF(*self._inner)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Select the original columns followed by `output_cols`, which replace any of the same name."""
        name_pairs = zip(self._inner, self._names)
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in output_cols
        ]
        return df.select(*original_cols, *output_cols)
