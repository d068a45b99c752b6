"""Check the bucketed nearest-neighbour search against a brute-force comparison of all pairs."""

import re

import numpy as np
import pytest
from earlygame.operators.features import feature_set
from earlygame.plans.heroes import approx_similar_drafts
from earlygame.sources.logs import MatchLogs
from tests.plain_models import compute_hamming_distances, make_synthetic_dataset
from tests.second_opinion import load_feature_matrix


@pytest.fixture(scope="module")
def drafts(spark):
    """Drafts with zero to six of seven picks, so ties, duplicates and empty drafts are common."""
    return make_synthetic_dataset(spark, matches=300, picks=7, measures=0)


def compute_neighbour_precision(neighbours_df, logs_dir: str) -> float:
    match_ids, pick_flags, _ = load_feature_matrix(logs_dir, "features_draft")
    match_ids = match_ids[pick_flags.any(axis=1)]
    pick_flags = pick_flags[pick_flags.any(axis=1)]
    distances = compute_hamming_distances(pick_flags)
    np.fill_diagonal(distances, 999)
    pdf = neighbours_df.toPandas()
    match_idx = np.searchsorted(match_ids, pdf.match_id)
    neighbour_idx = np.searchsorted(match_ids, pdf.neighbour_id)
    assert len(set(zip(match_idx, neighbour_idx))) == len(pdf) == 5 * len(match_ids)
    assert np.array_equal(pdf.distance, distances[match_idx, neighbour_idx])
    return (pdf.distance <= np.sort(distances)[match_idx, 4]).mean()


def test_approximate_search_finds_most_neighbours(spark, sample_logs):
    assert (
        compute_neighbour_precision(
            approx_similar_drafts(spark, sample_logs), sample_logs
        )
        > 0.85
    )


def test_approximate_search_on_small_dataset(spark, tiny_logs):
    assert (
        compute_neighbour_precision(approx_similar_drafts(spark, tiny_logs), tiny_logs)
        > 0.85
    )
