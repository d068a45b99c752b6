"""Test consistent weighted sampling against the reference formula and exact Jaccard similarity."""

import math
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from earlygame.llm import fingerprints
from earlygame.llm.fingerprints import signature_to_hex, fingerprint_texts, likeness
from tests.llm import made_up_corpus as corpus

SPARK_SEED = 42


def reference_min_draw(text: str, sample_index: int) -> float:
    def draw(word: str, weight: int) -> float:
        term_hash = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED)
        keys = (
            struct.pack("<Q", term_hash ^ (2 * sample_index + half)) for half in (0, 1)
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(key, SPARK_SEED) for key in keys], "<u8"
        )
        upper, lower = hashes.view("<u2").reshape(2, 4).astype(float)
        u1, u2, u3, u4 = (upper * 2**16 + lower + 0.5) / 2**32
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        y = math.exp(r * (math.floor(math.log(weight) / r + beta) - beta))
        return c / (y * math.exp(r))

    return min(
        draw(*word_and_count) for word_and_count in Counter(text.split()).items()
    )


def compute_signatures(spark, texts, num_samples) -> np.ndarray:
    docs = corpus.documents(spark, corpus.make_rows(texts))
    return np.array(
        [
            row[1]
            for row in sorted(fingerprint_texts(docs, samples=num_samples).collect())
        ]
    )


def text_with_term_counts(prefix: str, counts) -> str:
    return " ".join(
        f"{prefix}_{term}" for term, count in enumerate(counts) for _ in range(count)
    )


@pytest.mark.parametrize("horizon", [fingerprints.DRAW_HORIZON, 3, 0.01])
def test_collisions_match_reference_implementation(spark, monkeypatch, horizon):
    monkeypatch.setattr(fingerprints, "DRAW_HORIZON", horizon)
    rng = np.random.default_rng(0)
    texts = [text_with_term_counts("w", rng.integers(0, 30, 25)) for _ in range(12)]
    signatures = compute_signatures(spark, texts, 16)
    reference_draws = np.array(
        [[reference_min_draw(text, k) for k in range(16)] for text in texts]
    )
    assert np.array_equal(
        signatures[:, None] == signatures, reference_draws[:, None] == reference_draws
    )


def test_collision_rates_match_generalised_jaccard_similarity(spark):
    cases = [
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((9, 1), (1, 9)),
        ((400, 3), (100, 3)),
        ((5,), (4,)),
    ]
    texts = [
        text_with_term_counts(f"t{n}", counts)
        for pair in cases
        for n in range(150)
        for counts in pair
    ]
    signatures = compute_signatures(spark, texts, 64).reshape(len(cases), 150, 2, 64)
    expected = [np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in cases]
    assert (signatures[:, :, 0] == signatures[:, :, 1]).mean(
        axis=(1, 2)
    ) == pytest.approx(expected, abs=0.02)


def test_handles_edge_case_rows(spark):
    rows = corpus.edge_case_rows() + corpus.make_rows(["b a A", "a\nB  a"])
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows), "signature")
    signatures_df = fingerprint_texts(docs, ("doc_id", "term", "version"), samples=8)
    signature = F.col("signature")
    results = signatures_df.select(
        "doc_id", signature_to_hex(signature), likeness(signature, signature), "term"
    ).collect()
    hex_by_id = {row[0]: row[1] for row in results}
    assert len(results) == len(set(rows))
    assert {(len(row[1]), *row[2:]) for row in results} == {(64, 1.0, "term")}
    assert (
        hex_by_id[9000]
        == hex_by_id[9001]
        == hex_by_id[9002]
        != hex_by_id[0]
        == hex_by_id[1]
        != hex_by_id[None]
    )


def test_handles_empty_input(spark):
    assert fingerprint_texts(corpus.documents(spark, []), samples=2).isEmpty()
