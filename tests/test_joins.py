"""Tests for joins on a skewed key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from earlygame.operators import joins


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salts_join_when_lookup_is_too_large_to_broadcast(
    spark, spark_settings, monkeypatch, how
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 10)
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id, 9), 0) AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", by="id", how=how)
    rows = joined_df.select("*", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3
