"""Salted and broadcast joins for skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1 / 200
SALTS = 64
MAX_BROADCAST_CELLS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of all key values that occur in more than `HOT_SHARE` of the rows (at most 200)."""

    key: str
    hashes: Sequence[int]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys in one pass with `freqItems`, which may return false positives."""
        hashed = rows.select(F.xxhash64(key).alias("hash"))
        return cls(key, sorted(hashed.freqItems(["hash"], HOT_SHARE).first()[0]))

    def join(
        self, rows: DataFrame, lookup: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with one row per key, salting hot keys by a hash of column `by`."""
        hashes_sql = ", ".join([*(f"{key_hash}L" for key_hash in self.hashes), "NULL"])
        num_salts = F.expr(f"if(xxhash64({self.key}) IN ({hashes_sql}), {SALTS}, 1)")
        salted = rows.withColumn("salt", F.pmod(F.xxhash64(by), num_salts).cast("int"))
        replicated = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self.key, "salt"], how).drop("salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Detect and salt the hot keys of `rows`, then join. `rows` should be cheap to scan twice."""
    return HotKeys.find(rows, key).join(rows, lookup, by, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized table of short values, or use a salted join if it is too big."""
    if lookup.count() * len(lookup.columns) <= MAX_BROADCAST_CELLS:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, by, how)
