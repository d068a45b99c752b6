"""Partition a corpus into ordered shards of nearly equal byte size using histogram sort.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993): all partitions
count the exact bytes between probe keys, the probes are refined wherever a splitter is not yet
within tolerance, and the full rows are then shuffled only once.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.llm.arrays import count_not_above, long_array
from earlygame.llm.corpus import text_or_empty
from earlygame.llm.shuffles import (
    PassthroughColumns,
    get_shuffle_partitions,
    stage_to_disk,
)

RECORD_OVERHEAD_BYTES = 16
PROBES_PER_RANGE = 32
_ID_BITS = 22


@dataclass(frozen=True)
class _KeyRange:
    """Key bounds, byte size and row count of the rows between two adjacent probes."""

    first_key: int
    last_key: int
    size: int
    rows: int


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent, ordered by ID hash."""
    text_bits = F.shiftleft(F.xxhash64(text_or_empty()), _ID_BITS)
    return text_bits.bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.002,
    key: Column | None = None,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 16), `shard` and `slot` (consecutive from 0).

    Shards and slots are ordered by `key`, any integer column (null is treated as 0). Each boundary
    is within `tolerance` times the shard size of its target, or else as close as the keys allow:
    rows with the same key, such as duplicates, stay together in consecutive slots. A text larger
    than a shard can leave shards empty. With the default key, identical texts share a shard unless
    balancing requires a boundary between them.

    The shuffle partitions by key ranges much smaller than a shard, whose starting slots are known
    from the histogram, so no task has to hold a whole shard.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    sort_key = F.coalesce(
        (content_key() if key is None else key).cast("long"), F.lit(0)
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    df = docs.select("*", sort_key).toDF(*passthrough.rows.columns, "key")
    df = df.withColumn(
        "size", F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    )
    key_ranges = _refine_key_ranges(
        stage_to_disk(df.select("key", "size")), num_shards, tolerance
    )
    shard_ids, first_slots = _assign_ranges_to_shards(key_ranges, num_shards)

    range_idx = F.col("cell")
    rank = (
        F.row_number().over(
            Window.partitionBy(range_idx).orderBy("key", "doc_id", "size")
        )
        - 1
    )
    sharded_df = (
        df.withColumn(
            "cell", count_not_above([r.first_key for r in key_ranges[1:]], F.col("key"))
        )
        .withColumn("shard", F.get(long_array(shard_ids), range_idx).cast("int"))
        .withColumn("slot", F.get(long_array(first_slots), range_idx) + rank)
    )
    return passthrough.restore(sharded_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_key_ranges(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> list[_KeyRange]:
    """Split key ranges until all splitters are within tolerance and no range overloads a task.

    The number of ranges depends on the shard and shuffle partition counts, not on the row count.
    """
    key_ranges = _compute_histogram(keys_df, [])
    total_bytes = sum(key_range.size for key_range in key_ranges)
    max_range_bytes = total_bytes / (2 * get_shuffle_partitions(keys_df))
    while True:
        byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
        ranges_to_split = {
            i
            for i, key_range in enumerate(key_ranges)
            if key_range.size > max_range_bytes
        }
        for target in _splitter_targets(total_bytes, num_shards):
            if (
                abs(byte_offsets[_find_nearest_boundary(byte_offsets, target)] - target)
                > tolerance * total_bytes / num_shards
            ):
                ranges_to_split.add(bisect_right(byte_offsets, target) - 1)
        probes = {
            probe for i in ranges_to_split for probe in _generate_probes(key_ranges[i])
        }
        if not probes:
            return key_ranges
        key_ranges = _compute_histogram(
            keys_df,
            sorted(probes.union(key_range.first_key for key_range in key_ranges)),
        )


def _compute_histogram(keys_df: DataFrame, probes: list[int]) -> list[_KeyRange]:
    histogram_df = keys_df.groupBy(
        count_not_above(probes, F.col("key")).alias("cell")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    return [_KeyRange(*row[1:]) for row in sorted(histogram_df.collect())]


def _generate_probes(key_range: _KeyRange) -> set[int]:
    """Return evenly spaced probe keys that each split the range into two non-empty parts."""
    width = key_range.last_key - key_range.first_key
    probes = {
        key_range.last_key - width * k // PROBES_PER_RANGE
        for k in range(1, PROBES_PER_RANGE)
    }
    return probes - {key_range.first_key}


def _splitter_targets(total_bytes: int, num_shards: int) -> list[float]:
    """Return the target byte offset of each splitter."""
    return (
        [total_bytes * shard / num_shards for shard in range(1, num_shards)]
        if total_bytes
        else []
    )


def _find_nearest_boundary(byte_offsets: list[int], target: float) -> int:
    upper = bisect_right(byte_offsets, target)
    return min(upper - 1, upper, key=lambda i: abs(byte_offsets[i] - target))


def _assign_ranges_to_shards(
    key_ranges: list[_KeyRange], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return the shard ID and starting slot of each key range."""
    byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
    row_offsets = [0, *accumulate(key_range.rows for key_range in key_ranges)]
    shard_starts = [
        0,
        *(
            _find_nearest_boundary(byte_offsets, target)
            for target in _splitter_targets(byte_offsets[-1], num_shards)
        ),
    ]
    shard_ids = [bisect_right(shard_starts, i) - 1 for i in range(len(key_ranges))]
    return shard_ids, [
        row_offsets[i] - row_offsets[shard_starts[shard_id]]
        for i, shard_id in enumerate(shard_ids)
    ]
