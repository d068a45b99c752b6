"""Test that chunking very long texts preserves results and limits peak memory."""

import tracemalloc

import numpy as np
import pytest

from earlygame.llm import characters
from earlygame.llm.probminhash import weighted_shingles
from earlygame.llm.text_cnn import TrainingConfig
from tests.llm import made_up_corpus as corpus
from tests.llm.test_toxicity import LABELS, TEXTS

EDGE_CASE_TEXTS = [
    "",
    " " * 90,
    "x" * 90,
    "ΟΔΟΣ\u2003İki, üç!\r\n😀 " * 9,
    " a b",
    *TEXTS[:6],
]


@pytest.fixture(scope="module")
def network():
    return TrainingConfig(steps=20).fit(TEXTS[:100], LABELS[:100])


@pytest.mark.parametrize("size", [1, 7, 50])
def test_results_are_independent_of_chunk_size(network, monkeypatch, size):
    scores = network.scores(EDGE_CASE_TEXTS)
    shingles = weighted_shingles(EDGE_CASE_TEXTS, 5)
    monkeypatch.setattr(characters, "PIECE_CHARS", size)
    assert [
        "".join(characters.pieces(text)) for text in EDGE_CASE_TEXTS
    ] == EDGE_CASE_TEXTS
    assert network.scores(EDGE_CASE_TEXTS) == pytest.approx(scores, abs=1e-6)
    np.testing.assert_equal(weighted_shingles(EDGE_CASE_TEXTS, 5), shingles)


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_is_bounded_for_two_million_words(network):
    text = f"{corpus.prose(10_000, 'long')} " * 200
    assert measure_peak_memory(lambda: network.scores([text])) < 32 << 20
    assert measure_peak_memory(lambda: weighted_shingles([text], 5)) < 64 * 2_000_000
