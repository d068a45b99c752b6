"""Test histogram-sort sharding against a full sort."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlygame.llm.sharding import assign_shards, write_shards
from tests.llm import made_up_corpus as corpus


def assert_slots_are_contiguous(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_zero_tolerance_boundaries_match_full_sort(spark):
    rng = np.random.default_rng(0)
    skewed_ids = (rng.pareto(0.3, 300) % 2**60).astype(int).tolist()
    ids = sorted({-(2**63), 2**63 - 1, *range(200), *skewed_ids})
    rows = [(doc_id, "é" * int(rng.integers(0, 400)), "en", "web", 0) for doc_id in ids]
    actual = sorted(
        assign_shards(corpus.documents(spark, rows), 7, 0, F.col("doc_id")).collect()
    )
    byte_offsets = np.cumsum([0, *(len(row[1].encode()) + 16 for row in rows)])
    shard_starts = [
        np.abs(byte_offsets - byte_offsets[-1] * shard / 7).argmin()
        for shard in range(7)
    ]
    shards = np.searchsorted(shard_starts, np.arange(len(ids)), "right") - 1
    expected = [(shard, i - shard_starts[shard]) for i, shard in enumerate(shards)]
    assert [(row.shard, row.slot) for row in actual] == expected


def test_spreads_hot_key_across_shards_and_colocates_duplicate_pairs(spark, tmp_path):
    texts = [corpus.prose(20, "flood")] * 2000 + [
        corpus.prose(20, n // 2) for n in range(4000)
    ]
    write_shards(
        assign_shards(corpus.documents(spark, corpus.make_rows(texts)), 10),
        f"{tmp_path}/s",
    )
    actual = spark.read.parquet(f"{tmp_path}/s").collect()
    sizes = np.bincount([row.shard for row in actual], [row.size for row in actual])
    assert sizes == pytest.approx(sizes.sum() / 10, rel=0.005)
    assert len({(row.text, row.shard) for row in actual if row.doc_id >= 2000}) == 2000
    assert_slots_are_contiguous(actual)


def test_edge_case_rows_with_more_shards_than_rows(spark):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.edge_case_rows()), "size", "Shard", "slot"
    )
    actual = assign_shards(docs, 40).collect()
    expected = [
        (row[0], len((row[1] or "").encode()) + 16) for row in corpus.edge_case_rows()
    ]
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(expected)
    assert all(0 <= row.shard < 40 for row in actual)
    assert_slots_are_contiguous(actual)
    corpus.assert_colliding_columns_unchanged(actual)


def test_plan_has_single_shuffle(spark):
    sharded = assign_shards(corpus.documents(spark, corpus.make_rows("abc")), 2)
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input(spark):
    assert assign_shards(corpus.documents(spark, []), 3).isEmpty()
