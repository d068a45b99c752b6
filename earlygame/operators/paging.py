"""Running totals per key, computed in buckets so that a hot key is split across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(
    rows: DataFrame,
    key: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's running total per key, including the current row, and the bucket as `page`.

    `bucket` must split the ordering into ranges of bounded size and be non-decreasing in
    `order_by`. Each bucket is summed independently, then offset by the totals of earlier buckets.
    """
    rows = rows.withColumn("page", bucket)
    prior_buckets = (
        Window.partitionBy(key)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy(key, "page").orderBy(*order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_totals = (
        F.zeroifnull(F.sum(F.sum(v)).over(prior_buckets)).alias(name)
        for name, v in values.items()
    )
    offsets = rows.groupBy(key, "page").agg(F.struct(*prior_totals).alias("handed_on"))
    running_totals = {
        n: F.col(f"handed_on.{n}") + F.sum(v).over(running_window)
        for n, v in values.items()
    }
    return (
        rows.join(offsets, [key, "page"]).withColumns(running_totals).drop("handed_on")
    )
