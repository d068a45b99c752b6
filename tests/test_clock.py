"""Check the time-bucketed window operations against a simple per-match sort."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from earlygame.operators.clock import TIME_BUCKET_BITS, with_running_max, with_previous

SAMPLES_SCHEMA = "match_id BIGINT, times INT, gold INT"


@pytest.mark.parametrize("cutoff", [600, -5, 2**31 - 1])
def test_with_previous_finds_prior_sample_across_time_buckets(spark, cutoff):
    rng = random.Random(cutoff)
    boundaries = [
        cutoff - (bucket << TIME_BUCKET_BITS) + offset
        for bucket in (1, 2, 5)
        for offset in (-1, 0, 1)
    ]
    times = [
        second
        for second in {-(2**31), -60, 0, 60, cutoff, *boundaries}
        if second <= cutoff
    ]
    rows = [
        (match_id, second, rng.choice([None, rng.randrange(1000)]))
        for match_id in range(60)
        for second in sorted(rng.sample(times, rng.randint(1, len(times))))
    ]
    actual = with_previous(
        spark.createDataFrame(rows[::-1], SAMPLES_SCHEMA), ["gold"], cutoff
    ).collect()
    expected = [
        (*row, previous[1:])
        for previous, row in pairwise(rows)
        if previous[0] == row[0]
    ]
    assert sorted(actual) == expected


def test_with_previous_plan_has_no_join(spark):
    result_df = with_previous(spark.createDataFrame([], SAMPLES_SCHEMA), ["gold"], 600)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.isEmpty()


def test_with_running_max_uses_all_shuffle_partitions(spark, spark_settings):
    spark_settings({"spark.sql.shuffle.partitions": "24"})
    samples_df = spark.range(5000).selectExpr(
        "id div 10 AS match_id", "int(id % 10 * 30000) AS times"
    )
    result_df = with_running_max(samples_df, {"previous": F.col("times")})
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(
        row.previous == (row.times - 30000 if row.times else None) for row in rows
    )
    assert len(rows) == 5000 and len({row.task for row in rows}) == 24
