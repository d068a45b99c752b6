"""Test ProbMinHash and near-duplicate clustering against exact all-pairs similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from earlygame.llm import jobs, near_duplicates, probminhash
from earlygame.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import made_up_corpus as corpus


def plain_weights(text: str, width: int = 5) -> dict:
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left: dict, right: dict) -> float:
    x, y = np.array([(left.get(key, 0), right.get(key, 0)) for key in left | right]).T
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = corpus.prose(1, rng.random())
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Return texts on both sides of the similarity threshold, with their all-pairs cluster IDs."""
    rng = random.Random(7)
    edit_counts = (0, 1, 1, 2, 3, 4)
    texts = [
        mutate_text(corpus.prose(120, n % 3), rng.choice(edit_counts), rng)
        for n in range(90)
    ]
    texts.append(corpus.prose(120, "chain"))
    for _ in range(12):
        texts.append(mutate_text(texts[-1], 2, rng))
    rng.shuffle(texts)
    weights = list(map(plain_weights, texts))
    cluster_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        in_different_clusters = cluster_ids[i] != cluster_ids[j]
        if (
            in_different_clusters
            and reference_similarity(weights[i], weights[j]) > 0.79999
        ):
            cluster_ids[np.isin(cluster_ids, cluster_ids[[i, j]])] = cluster_ids[
                [i, j]
            ].min()
    return texts, cluster_ids


def test_exact_and_estimated_similarities_match_reference():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcde", (30, 9, 3, 1, 1), k=n)) for n in (2, 9, 60, 900)
    ]
    shingles = probminhash.weighted_shingles(texts, 2)
    signatures = probminhash.compute_signatures(shingles, 8192)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            plain_weights(texts[i], 2), plain_weights(texts[j], 2)
        )
        actual = probminhash.probability_jaccard(shingles[i], shingles[j])
        assert actual == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.02
        )
    assert np.array_equal(
        probminhash.compute_signatures(shingles[2:3], 8192)[0], signatures[2]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=6, band_size=1, block_texts=3)],
    ids=["whole_buckets", "blocks_of_three"],
)
def test_clusters_match_all_pairs_reference(spark, families, similarity):
    texts, cluster_ids = families
    actual = cluster_near_duplicates(
        corpus.documents(spark, corpus.make_rows(texts)), similarity
    )
    expected = [
        (n, cluster, (cluster_ids == cluster).sum(), n == cluster)
        for n, cluster in enumerate(cluster_ids)
    ]
    assert sorted(actual.drop("digest").collect()) == expected
    assert 10 < len(set(cluster_ids)) < 60


def test_similar_pairs_in_sample_corpus_share_a_cluster(spark, sample_logs):
    docs = pd.read_parquet(f"{sample_logs}/documents.parquet")
    weights = dict(zip(docs.doc_id, map(plain_weights, docs.text)))
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similar = [
        pair
        for pair in candidates
        if reference_similarity(*map(weights.get, pair)) >= 0.8
    ]
    cluster_ids = dict(
        jobs.near_duplicates(spark, sample_logs)["doc_id", "class_id"].collect()
    )
    assert similar and all(
        cluster_ids[left] == cluster_ids[right] for left, right in similar
    )
    assert {n for n, cluster in cluster_ids.items() if cluster != n} <= {
        n for pair in similar for n in pair
    }


def test_keeps_one_document_per_large_exact_or_near_duplicate_cluster(spark):
    base = corpus.prose(100, "near")
    texts = [corpus.prose(30, "exact")] * 1500 + [f"{base} {i}" for i in range(1500)]
    deduplicated = drop_near_duplicates(
        corpus.documents(spark, corpus.make_rows(texts))
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1500]


def test_texts_that_only_share_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    candidate_counts = []
    original_func = near_duplicates._tiles_across_blocks

    def spy_tiles_across_blocks(candidates, similarity):
        candidate_counts.append(candidates.count())
        return original_func(candidates, similarity)

    monkeypatch.setattr(
        near_duplicates, "_tiles_across_blocks", spy_tiles_across_blocks
    )
    texts = [
        f"{corpus.prose(70, 'passage')} {corpus.prose(30, seed)}" for seed in range(300)
    ]
    docs = corpus.documents(spark, corpus.make_rows(texts))
    assert drop_near_duplicates(docs, SimilarityConfig(block_texts=16)).count() == 300
    assert candidate_counts == [0]


def test_edge_case_rows(spark):
    edge_cases = corpus.edge_case_rows()
    duplicates = [
        (None, edge_cases[4][1] + " more", "", "", 0),
        (9100, edge_cases[-1][1].upper(), "", "", 0),
    ]
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, edge_cases + duplicates)
    )
    actual = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in actual) == [9000, 9003, 9004, 9005, 9005, 9100]
    corpus.assert_colliding_columns_unchanged(actual)


def test_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).isEmpty()
