"""Deterministic train/test splits and cross-validation folds for labelled matches.

Assignment uses a seeded hash of the match id, never row order, so it is unaffected by input
partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 10
# Matches are ranked within this many hash buckets per label, so no task sorts an entire class.
HASH_RANGES = 16_384


def _draw(salt: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), "match_id")


def with_split(
    matches: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column that is 'test' with probability `test_fraction`, otherwise 'train'."""
    is_test = F.shiftrightunsigned(_draw("split", seed), 32) < test_fraction * 2**32
    return matches.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_folds(matches: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a `fold` column, stratified by label and assigned round-robin in pseudorandom order.

    Fold sizes differ by at most one within each label, and also overall, because the round-robin
    continues from one label to the next.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    bucketed = matches.withColumn("draw", _draw("fold", seed)).withColumn(
        "pile", F.col("label") * HASH_RANGES + F.pmod("draw", F.lit(HASH_RANGES))
    )
    # At most 2 * HASH_RANGES rows, which bounds both this unpartitioned window and the broadcast.
    bucket_offset = F.sum("count").over(Window.orderBy("pile")) - F.col("count")
    offsets = (
        bucketed.groupBy("pile")
        .count()
        .select("pile", bucket_offset.alias("dealt_before"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("pile").orderBy("draw", "match_id")) - 1
    )
    fold = ((F.col("dealt_before") + index_in_bucket) % folds).cast("int")
    return bucketed.join(F.broadcast(offsets), "pile").select(
        *matches.columns, fold.alias("fold")
    )
