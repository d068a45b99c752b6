"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018). Without repeated shingles, the similarity
reduces to the standard Jaccard index.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from earlygame.llm.characters import (
    CharacterBuffer,
    combine_hashes,
    pieces,
    separate_long_texts,
)

_COLUMN_CHUNK_SIZE = 4096


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles, with weights that sum to one."""

    keys: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: Sequence[str], width: int) -> list[Shingles]:
    """Build case-insensitive shingles of `width` words, weighted by 1 + ln(count) and normalized.

    A text with fewer than `width` words, or none at all, yields a single shingle. Very long texts
    are hashed in chunks, so memory scales with word count rather than character count.
    """
    short_texts, long_indices = separate_long_texts(texts)
    result = _build_shingles(*_hash_words(short_texts), width)
    for i in long_indices:
        hashes = np.concatenate([_hash_words([chunk])[0] for chunk in pieces(texts[i])])
        (result[i],) = _build_shingles(hashes, np.array([len(hashes)]), width)
    return result


def _hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    characters = CharacterBuffer(texts)
    starts, ends = characters.words()
    return characters.hashes(starts, ends), characters.per_text(starts)


def _build_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> list[Shingles]:
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), width), 0)
    windows = combine_hashes(
        [padded[i : len(padded) - width + 1 + i] for i in range(width)]
    )
    result = []
    for start, count in zip(np.cumsum(counts + width) - counts - width, counts):
        text_windows = windows[start : start + max(count - width + 1, 1)]
        keys, frequencies = np.unique(text_windows, return_counts=True)
        weights = 1 + np.log(frequencies)
        result.append(Shingles(keys, weights / weights.sum()))
    return result


def compute_signatures(texts: Sequence[Shingles], n_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures: the earliest-arriving shingle for each text and register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A process stops once its latest arrival is later than
    every register minimum for its text, so long texts cost little more than one arrival per shingle.
    """
    keys, rates, text_ids = _flatten_shingles(texts)
    min_times = np.full(len(texts) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    elapsed, n_drawn = np.zeros(len(keys)), 0
    while len(keys):
        arrival_ids = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        bits = combine_hashes([keys[:, None], arrival_ids])
        unscaled_times = elapsed[:, None] - np.cumsum(
            np.log(((bits >> 32) + 0.5) * 2.0**-32), axis=1
        )
        times = unscaled_times / rates[:, None]
        slots = text_ids[:, None] * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = times == min_times[slots]
        signatures[slots[is_min]] = keys[np.nonzero(is_min)[0]]
        active = times[:, -1] < min_times.reshape(-1, n_registers).max(axis=1)[text_ids]
        keys = keys[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = unscaled_times[active, -1]
        n_drawn += len(arrival_ids)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    With shingles sorted by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_indices] / right.weights[right_indices])
    x = left.weights[left_indices[order]]
    y = right.weights[right_indices[order]]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def find_spanning_edges(
    texts: Sequence[Shingles], cluster_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of verified index pairs that connects clusters containing similar texts."""
    cluster_ids = cluster_ids.copy()
    candidates = np.triu(_may_reach_threshold(texts, threshold), 1)
    for i in np.flatnonzero(candidates.any(axis=1)):
        for j in np.flatnonzero(candidates[i] & (cluster_ids != cluster_ids[i])):
            disconnected = cluster_ids[j] != cluster_ids[i]
            if (
                disconnected
                and probability_jaccard(texts[i], texts[j]) >= threshold - 1e-9
            ):
                cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                yield i, j


def _may_reach_threshold(texts: Sequence[Shingles], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose similarity upper bound reaches the threshold.

    If the shared shingles have total weight a in one text and b in the other, J <= ab / (a + b - ab).
    """
    keys, weights, text_ids = _flatten_shingles(texts)
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    shared = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    columns = np.cumsum(keys[shared] != np.roll(keys[shared], 1))
    splits = np.flatnonzero(np.diff(columns // _COLUMN_CHUNK_SIZE)) + 1
    overlap = np.zeros((len(texts), len(texts)))
    for entries, chunk_columns in zip(
        np.split(shared, splits), np.split(columns % _COLUMN_CHUNK_SIZE, splits)
    ):
        chunk = np.zeros((len(texts), chunk_columns.max(initial=0) + 1), np.float32)
        chunk[text_ids[entries], chunk_columns] = weights[entries]
        overlap += chunk @ np.sign(chunk).T
    product = overlap * overlap.T
    return product > (threshold - 1e-3) * (overlap + overlap.T - product)


def _flatten_shingles(
    texts: Sequence[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, weights = map(np.concatenate, zip(*texts))
    return (
        keys,
        weights,
        np.repeat(np.arange(len(texts)), [len(text.keys) for text in texts]),
    )
