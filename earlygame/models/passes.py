"""Aggregation passes over the training rows that sum one NumPy array per key.

Each task pre-aggregates its own rows. The partial sums are merged by key through shuffles with a
bounded fan-in, and each total is reduced to a small result on the executor that holds it. Only
those results, such as a model's updated weights, are collected to the driver.
"""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
KeyedArrays = Iterable[tuple[int, np.ndarray]]
SummariseFn = Callable[[pa.RecordBatch, range], KeyedArrays]
FinaliseFn = Callable[[int, np.ndarray], np.ndarray]

# Maximum number of partial sums per key that a single task merges.
FAN_IN = 64
_SUMS_SCHEMA = "key INT, sums BINARY"


def freeze_worker_gc() -> None:
    """Exclude this Python worker's loaded libraries from the garbage collection after each task.

    Traversing their objects takes longer than a short pass does.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return a primitive column as a NumPy array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def measure_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the batch's `measures` column as a matrix, filling nulls with 0."""
    values = batch.column("measures").flatten().fill_null(0.0)
    return values.to_numpy().reshape(batch.num_rows, width)


def pick_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every pick in a batch."""
    picks = batch.column("picks")
    row_indices = np.repeat(np.arange(batch.num_rows), picks.value_lengths().to_numpy())
    return row_indices, picks.flatten().to_numpy()


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup rows into batches of `batch_size`; the last batch may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield from pa.Table.from_batches(
                [*buffer, batch[:remaining]]
            ).combine_chunks().to_batches()
            batch = batch[remaining:]
            buffer = []
            remaining = batch_size
        if len(batch):
            buffer = [*buffer, batch]
            remaining = remaining - len(batch)
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


class PassRunner:
    """Runs repeated aggregation passes over a materialised DataFrame.

    If the input has fewer partitions than the cluster has cores, each partition is read by several
    tasks, called lanes, that each handle a range of keys. If `batch_rows` is set, a task summarises
    that many rows at a time, regardless of Spark's Arrow batch size.
    """

    def __init__(
        self, rows: DataFrame, fan_in: int = FAN_IN, batch_rows: int | None = None
    ):
        self._cores = rows.sparkSession.sparkContext.defaultParallelism
        self._fan_in = fan_in
        self._batch_rows = batch_rows
        self._partitions = max(rows.rdd.getNumPartitions(), 1)
        self._lanes = min(max(self._cores // self._partitions, 1), FAN_IN)
        lane_dfs = (rows.withColumn("lane", F.lit(lane)) for lane in range(self._lanes))
        self._rows = reduce(DataFrame.union, lane_dfs)

    def run(
        self, num_keys: int, summarise: SummariseFn, finish: FinaliseFn | None = None
    ) -> dict[int, np.ndarray]:
        """Sum the flattened arrays from `summarise` per key below `num_keys`, then apply `finish`."""
        if self._partitions == 1:
            # No merge is needed, unless Spark planned more partitions this time and keys repeat.
            results = self._scan(num_keys, summarise, finish).collect()
            if len({row.key for row in results}) == len(results):
                return _to_arrays_by_key(results)
        return _to_arrays_by_key(
            self._merged(
                self._scan(num_keys, summarise, None), num_keys, finish
            ).collect()
        )

    def _scan(
        self, num_keys: int, summarise: SummariseFn, finish: FinaliseFn | None
    ) -> DataFrame:
        num_lanes = min(self._lanes, num_keys)
        batch_size = self._batch_rows

        def summarise_batches(batches: Batches) -> KeyedArrays:
            for batch in rebatch(batches, batch_size) if batch_size else batches:
                lane_ids = column(batch, "lane")
                for lane in np.unique(lane_ids).tolist():
                    key_range = range(
                        num_keys * lane // num_lanes, num_keys * (lane + 1) // num_lanes
                    )
                    yield from summarise(batch.filter(lane_ids == lane), key_range)

        active_df = self._rows.where(F.col("lane") < num_lanes)
        return active_df.mapInArrow(
            lambda batches: _sum_by_key(summarise_batches(batches), finish),
            _SUMS_SCHEMA,
        )

    def _merged(
        self, sums_df: DataFrame, num_keys: int, finish: FinaliseFn | None
    ) -> DataFrame:
        sums_per_key = self._partitions
        while sums_per_key > self._fan_in:
            sums_per_key = -(-sums_per_key // self._fan_in)
            branch = (F.spark_partition_id() % sums_per_key).alias("branch")
            num_partitions = min(num_keys * sums_per_key, self._partitions)
            shuffled_df = sums_df.select("*", branch).repartition(
                num_partitions, "key", "branch"
            )
            sums_df = shuffled_df.mapInArrow(_merge_partial_sums, _SUMS_SCHEMA)
        by_key_df = sums_df.repartitionById(min(num_keys, self._cores), F.col("key"))
        return by_key_df.mapInArrow(
            partial(_merge_partial_sums, finish=finish), _SUMS_SCHEMA
        )


def _to_arrays_by_key(results: list[Row]) -> dict[int, np.ndarray]:
    return {row.key: np.frombuffer(row.sums) for row in results}


def _merge_partial_sums(batches: Batches, finish: FinaliseFn | None = None) -> Batches:
    partial_sums = (
        (key.as_py(), np.frombuffer(sums.as_buffer()))
        for batch in batches
        for key, sums in zip(batch.column("key"), batch.column("sums"))
    )
    return _sum_by_key(partial_sums, finish)


def _sum_by_key(partial_sums: KeyedArrays, finish: FinaliseFn | None) -> Batches:
    """Sum the arrays by key and emit one row per key."""
    freeze_worker_gc()
    totals: dict[int, np.ndarray] = {}
    for key, partial_sum in partial_sums:
        totals[key] = totals.get(key, 0.0) + partial_sum.ravel()
    for key, total in totals.items():
        result = np.asarray(finish(key, total) if finish else total, np.float64)
        yield pa.record_batch(
            {"key": pa.array([key], pa.int32()), "sums": [result.tobytes()]}
        )
