"""Test the sampling exponent against a grid search, and the sampled mixture against its weights."""

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pytest
import xxhash

from earlygame.llm import jobs
from earlygame.llm.mixing import MixTarget, mix_sources
from tests.llm import made_up_corpus as corpus


@pytest.mark.parametrize(
    "target",
    [MixTarget(0.9, 100), MixTarget(0.99, 3), MixTarget(0.1), MixTarget(1, 1000, 2)],
)
def test_exponent_matches_grid_search(target):
    shares = np.array([9000, 500, 500, 40]) / 10_040
    exponents = np.linspace(0, 1, 100_001)
    weights = shares ** exponents[:, None]
    weights /= weights.sum(axis=1, keepdims=True)
    meets_entropy = (
        -(weights * np.log(weights)).sum(axis=1) >= target.entropy * np.log(4) - 1e-12
    )
    within_max_epochs = (target.budget * weights / shares).max(
        axis=1
    ) <= target.max_epochs
    expected = exponents[meets_entropy & within_max_epochs].max(
        initial=exponents[within_max_epochs].min()
    )
    actual = target.exponent(np.array([40.0, 500, 9000]), np.array([1, 2, 1]))
    assert actual == pytest.approx(expected, abs=1e-4)


def test_mixture_meets_budgets_and_interleaves_evenly_regardless_of_partitioning(spark):
    rows = []
    for source, n_docs in (("big", 3000), ("middle", 600), (None, 150)):
        texts = [corpus.prose(5 + i % 20, i) for i in range(n_docs)]
        rows += corpus.make_rows(texts, source=source, first_id=len(rows))
    mixed, repartitioned = (
        mix_sources(
            corpus.documents(spark, input_rows, partitions), MixTarget(0.9, 10)
        ).toPandas()
        for input_rows, partitions in ((rows, 1), (rows[::-1], 5))
    )
    weights = mixed.groupby("source", dropna=False).weight.first()
    assert weights.sum() == pytest.approx(1)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * np.log(3))
    total_tokens = sum(len(row[1].split()) for row in rows)
    for _, group in mixed.groupby("source", dropna=False):
        assert abs(group.n_tokens.sum() - group.weight.iloc[0] * total_tokens) <= 13
        assert (
            abs(group.n_tokens[group.position < 0.3].sum() - 0.3 * group.n_tokens.sum())
            <= 17
        )
        assert np.ptp(group.doc_id.value_counts()) <= 1
    block_orders = (
        mixed[mixed.source.isna()]
        .sort_values("position")
        .groupby("epoch")
        .block.unique()
    )
    assert sorted(block_orders[0]) == sorted(block_orders[1]) and list(
        block_orders[0]
    ) != list(block_orders[1])
    assert set(zip(mixed.doc_id, mixed.position)) == set(
        zip(repartitioned.doc_id, repartitioned.position)
    )


def reference_xxhash64(*values: bytes) -> int:
    """Compute Spark's xxhash64, which seeds each value's hash with the hash of the preceding values."""
    unsigned = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_source_schedule(
    source: str, docs: pd.DataFrame, budget: int
) -> Iterator[tuple]:
    """Yield a source's (doc_id, epoch) pairs block by block until its token budget is exhausted."""
    seed = struct.pack("<i", 0)
    blocks = defaultdict(list)
    used_tokens = 0
    for doc_id, text in zip(docs.doc_id, docs.text):
        doc_hash = reference_xxhash64(seed, struct.pack("<q", doc_id), text.encode())
        blocks[doc_hash % math.ceil(math.sqrt(len(docs)))].append(
            (doc_hash, doc_id, len(text.split()))
        )
    for epoch in count():
        keys = (
            (source.encode(), struct.pack("<i", epoch), struct.pack("<q", n))
            for n in blocks
        )
        for _, block in sorted(
            zip((reference_xxhash64(seed, *key) for key in keys), blocks)
        ):
            for _, doc_id, n_tokens in sorted(blocks[block]):
                if used_tokens + n_tokens / 2 > budget:
                    return
                used_tokens += n_tokens
                yield doc_id, epoch


def test_job_matches_reference_schedule_for_each_source(spark, sample_logs):
    docs = pd.read_parquet(f"{sample_logs}/documents.parquet")
    mixed = jobs.temperature_mixture(spark, sample_logs, entropy=0.999).toPandas()
    total_tokens = sum(len(text.split()) for text in docs.text)
    assert mixed.epoch.max() > 0 and set(mixed.source) == set(docs.source)
    for source, group in mixed.sort_values("position").groupby("source"):
        budget = round(group.weight.iloc[0] * total_tokens)
        expected = reference_source_schedule(
            source, docs[docs.source == source], budget
        )
        assert list(zip(group.doc_id, group.epoch)) == list(expected)


def test_full_epochs_sample_all_edge_case_rows_and_skip_sources_without_tokens(spark):
    rows = corpus.edge_case_rows() + corpus.make_rows([None, ""], source="silent")
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "weight", "epoch", "block"
    )
    actual = mix_sources(docs, MixTarget(entropy=0, budget=2)).collect()
    assert Counter(row[:5] for row in actual) == Counter(corpus.edge_case_rows() * 2)
    corpus.assert_colliding_columns_unchanged(actual)


def test_empty_input(spark):
    assert mix_sources(corpus.documents(spark, [])).isEmpty()


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget=3)
