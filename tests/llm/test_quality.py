"""Test text statistics against reference counts, and robust estimates on data with injected outliers."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from earlygame.llm.quality import (
    FEATURE_EXPRESSIONS,
    STATISTICS,
    classify_quality,
    add_text_statistics,
)
from earlygame.llm.robust_covariance import RobustCovariance, chi_square_quantile
from earlygame.llm.shuffles import stage_to_disk
from tests.llm import made_up_corpus as corpus


def reference_statistics(text: str) -> tuple:
    """Return word, word character, symbol, duplicate line and repeated word counts, plus base_failed."""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "C\t", "\n", "\r\n", "#<", "é😀 ", " ", "\x0c", "a b a "]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)] + [
        "a a a",
        "a a a a",
    ]
    docs = corpus.documents(spark, corpus.make_rows(texts) + corpus.edge_case_rows())
    for row in (
        add_text_statistics(docs)
        .select("text", *STATISTICS[:5], "base_failed")
        .collect()
    ):
        assert row[1:] == reference_statistics(row.text or "")


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.975, 2), (0.999, 6))
    ]
    assert actual == pytest.approx([3.841, 7.378, 22.458], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers_per_scope(spark):
    rng = np.random.default_rng(0)
    true_params = {
        "a": ([0, 0], [[1, 0.9], [0.9, 1]]),
        "b": ([5, -2], [[4, -1], [-1, 1]]),
    }
    frames = []
    for scope, (mean, covariance) in true_params.items():
        inliers = rng.multivariate_normal(mean, covariance, 4000)
        outliers = rng.normal(np.add(mean, [-9, 9]), 0.3, (2000, 2))
        frames.append(
            pd.DataFrame([*inliers, *outliers], columns=["x0", "x1"]).assign(
                scope=scope
            )
        )
    points = stage_to_disk(spark.createDataFrame(pd.concat(frames)))
    estimator = RobustCovariance(2, 0.01)
    estimates = estimator.fit(points)
    distances = estimator.with_distance(points, estimates).toPandas()
    for fitted in estimates.collect():
        mean, covariance = true_params[fitted.scope]
        cholesky = np.array([[fitted.l0_0, 0], [fitted.l1_0, fitted.l1_1]])
        assert [fitted.m0, fitted.m1] == pytest.approx(mean, abs=0.1)
        assert cholesky @ cholesky.T == pytest.approx(np.array(covariance), rel=0.2)
        scope_rows = distances[distances.scope == fitted.scope]
        whitened = np.linalg.solve(
            cholesky, (scope_rows[["x0", "x1"]] - [fitted.m0, fitted.m1]).T
        )
        assert scope_rows.distance.to_numpy() == pytest.approx(
            (whitened**2).sum(axis=0)
        )


def test_minimum_determinant_support_matches_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    scopes = {
        name: rng.standard_t(3, (15, 2)) @ rng.normal(size=(2, 2)) for name in "abcdef"
    }
    rows = [
        (name, *point) for name, samples in scopes.items() for point in samples.tolist()
    ]
    points = stage_to_disk(
        spark.createDataFrame(rows, "scope STRING, x0 DOUBLE, x1 DOUBLE")
    )
    actual = RobustCovariance(2, 1e-6, random_starts=200).tightest(points).collect()
    assert len(actual) == len(scopes)
    for fitted in actual:
        supports = map(np.array, combinations(scopes[fitted.scope], 9))
        best_support = min(
            supports, key=lambda support: np.linalg.det(np.cov(support.T))
        )
        cholesky = np.array([[fitted.l0_0, 0], [fitted.l1_0, fitted.l1_1]])
        scale = cholesky @ cholesky.T / np.cov(best_support.T)
        assert [fitted.m0, fitted.m1] == pytest.approx(best_support.mean(axis=0))
        assert scale == pytest.approx(scale[0, 0])


def test_rejects_multivariate_outlier_with_all_features_in_range(spark):
    inliers = [corpus.prose(int(60 * 1.04**i), i) for i in range(80)]
    # The outlier has the word count of a long text but the vocabulary size of a short one.
    outlier = " ".join(random.Random(0).choices(corpus.prose(110, 6).split(), k=700))
    stats_df = add_text_statistics(
        corpus.documents(spark, corpus.make_rows([*inliers, outlier]))
    )
    actual = (
        classify_quality(stats_df)
        .orderBy("doc_id")
        .selectExpr("kept", *FEATURE_EXPRESSIONS)
        .collect()
    )
    kept, *features = np.array(actual).T
    assert all(
        values[:-1].min() < values[-1] < values[:-1].max() for values in features[:3]
    )
    assert kept.tolist() == [1] * 80 + [0] and not np.ptp(features[3:], axis=1).any()


def test_detects_outliers_per_language_and_source(spark):
    def add_pipes(text: str) -> str:
        return text.replace(" ", "| ")

    prose_texts = [corpus.prose(60 + i, i) for i in range(80)]
    # The same texts are inliers in the "tables" source and outliers in the "prose" source.
    groups = {
        (0, "prose", True): prose_texts,
        (100, "tables", True): [add_pipes(text) for text in prose_texts],
        (200, "prose", False): [
            add_pipes(prose_texts[0]),
            prose_texts[1].upper(),
            *[add_pipes(prose_texts[2])] * 300,
        ],
        (600, "tables", False): prose_texts[:2],
    }
    rows, expected = corpus.edge_case_rows(), {}
    for (first_id, source, kept), texts in groups.items():
        rows += corpus.make_rows(texts, "fr", source, first_id)
        expected |= dict.fromkeys(range(first_id, first_id + len(texts)), kept)
    # A source with too few texts falls back to the language-level estimate.
    rows += corpus.make_rows(prose_texts, "en", "web", 700)
    rows += corpus.make_rows([add_pipes(prose_texts[0])], "en", "", 800)
    expected |= {
        800: False,
        9000: False,
        9001: False,
        9002: False,
        9003: False,
        9005: True,
    }
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "kept", "n_words", "distance"
    )
    actual = classify_quality(add_text_statistics(docs)).collect()
    assert {row.doc_id: row.kept for row in actual}.items() >= expected.items()
    assert len(actual) == len(rows)
    assert all(
        row.kept is not None and row.base_failed == (row.distance is None)
        for row in actual
    )
    corpus.assert_colliding_columns_unchanged(actual)


@pytest.mark.parametrize(
    "texts", [[], [corpus.prose(60, 1), corpus.prose(60, 2).upper()]]
)
def test_keeps_texts_when_sample_is_too_small(spark, texts):
    classified = classify_quality(
        add_text_statistics(corpus.documents(spark, corpus.make_rows(texts)))
    )
    assert classified.select("kept", "distance").collect() == [(True, None)] * len(
        texts
    )
