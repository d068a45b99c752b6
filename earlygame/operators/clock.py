"""Window operations over match time that avoid processing a long match in a single task.

Merged samples have at most one row per second, so a time bucket (`era`) of 2 ** 16 seconds has a
bounded size. Each bucket is processed independently, with a one-row summary carried over from the
preceding buckets. Every real match fits in one bucket; only corrupt logs span more.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_BUCKET_BITS = 16
HALF_TIME_BUCKET = 2 ** (TIME_BUCKET_BITS - 1)

_FORWARD_OPS = F.asc, F.max, F.greatest
_BACKWARD_OPS = F.desc, F.min, F.least


def with_running_max(
    df: DataFrame,
    exprs: Mapping[str, Column],
    inclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add the running maximum of each expression over the match's earlier rows.

    `df` must have match_id and times columns. For a struct whose first field is the time, the
    maximum is the latest struct. `inclusive` also includes rows from the same second. `backwards`
    takes the minimum over later rows instead. If `exprs` reference every column read downstream,
    the bucket summaries reuse the shuffle that merged the rows, and the log is scanned only once.
    """
    sort_order, agg_fn, combine_fn = _BACKWARD_OPS if backwards else _FORWARD_OPS
    keys = ["match_id", "era"]
    # With a nullable bucket, Spark would add a filter to one side's scan, preventing its reuse.
    bucket = F.shiftright(
        F.coalesce("times", F.lit(0)).cast("long") + HALF_TIME_BUCKET, TIME_BUCKET_BITS
    )
    # Sorting samples takes many times their shuffle size, so fix the count to prevent coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("era", bucket).repartition(num_partitions, *keys)
    row_window = Window.partitionBy(*keys).orderBy(sort_order("times"))
    if not inclusive:
        row_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy("match_id").orderBy(sort_order("era"))
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    summary_cols = (
        agg_fn(agg_fn(expr)).over(preceding_buckets).alias(name)
        for name, expr in exprs.items()
    )
    carryover_df = df.groupBy(*keys).agg(F.struct(*summary_cols).alias("handed_on"))
    running_cols = {
        n: combine_fn(agg_fn(v).over(row_window), f"handed_on.{n}")
        for n, v in exprs.items()
    }
    return (
        df.join(carryover_df, keys).withColumns(running_cols).drop("era", "handed_on")
    )


def with_previous(samples: DataFrame, columns: Sequence[str], cutoff: int) -> DataFrame:
    """Add the preceding sample's columns as a `previous` struct, dropping each match's first sample.

    `samples` must have one row per match_id and times, none after the cut-off. Buckets are numbered
    backwards from the cut-off, and each earlier bucket's last sample is carried over to the next.
    Real matches have nothing to carry over, so they pass through one window and no join.
    """
    bucket, sample = F.col("era"), F.col("sample")
    bucketed_df = samples.select(
        "match_id",
        F.shiftright(cutoff - F.col("times").cast("long"), TIME_BUCKET_BITS).alias(
            "era"
        ),
        F.struct("times", *columns).alias("sample"),
    )
    next_bucket = F.lag(bucket, 1, 0).over(
        Window.partitionBy("match_id").orderBy(bucket)
    )
    # A filter on the bucket would be pushed down to the scan, causing a second read of the log.
    carryover_df = (
        bucketed_df.withColumn("sample", F.explode(F.when(bucket > 0, F.array(sample))))
        .groupBy("match_id", bucket)
        .agg(F.max(sample).alias("sample"))
        .withColumn("era", next_bucket)
    )
    row_window = Window.partitionBy("match_id", bucket).orderBy("times")
    return (
        bucketed_df.union(carryover_df)
        .select("*", "sample.*")
        .select(
            "match_id",
            "times",
            *columns,
            F.lag(sample).over(row_window).alias("previous"),
        )
        .where(F.col("previous").isNotNull())
    )
