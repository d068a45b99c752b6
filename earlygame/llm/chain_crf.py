"""A linear-chain conditional random field (Lafferty et al., 2001) over hashed token features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass
class SequenceBatch:
    """A batch of concatenated token sequences, described by their lengths."""

    lengths: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Return, per time step t, the index of each sequence's t-th token, longest sequence first.

        This lets all sequences be processed together: those still active at a step are a prefix of
        those active at the previous step.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        starts = (np.cumsum(self.lengths) - self.lengths)[longest_first]
        positions = np.arange(self.lengths.max(initial=0))
        active_counts = np.searchsorted(-self.lengths[longest_first], -positions)
        return [starts[:count] + step for step, count in enumerate(active_counts)]


@dataclass(frozen=True)
class TaggedBatch:
    """Tagged sequences. `features` has one row per feature template and one column per token."""

    features: np.ndarray
    chains: SequenceBatch
    tags: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission and transition weights. Tag 0 also serves as the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(
        self, features: Sequence[np.ndarray], sequences: SequenceBatch
    ) -> np.ndarray:
        """Return the most probable tag path for each sequence.

        Most tokens favour tag 0 by a margin that no transition scores can overcome, so the best
        path must assign them tag 0. Viterbi only runs on the short segments between such tokens.
        """
        scores = self.emissions(features)
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None]
        max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
        ambiguous = np.unique(
            np.nonzero(scores[:, 1:] + max_gain[1:] >= scores[:, :1])[0]
        )
        is_sequence_end = np.isin(ambiguous + 1, np.cumsum(sequences.lengths))
        is_segment_end = is_sequence_end | (np.diff(ambiguous, append=-1) != 1)
        exit_scores = np.outer(is_segment_end & ~is_sequence_end, transitions[:, 0])
        segments = SequenceBatch(np.diff(np.flatnonzero(is_segment_end), prepend=-1))
        tags = np.zeros(len(scores), int)
        tags[ambiguous] = self._viterbi(scores[ambiguous] + exit_scores, segments)
        return tags

    def _viterbi(self, scores: np.ndarray, sequences: SequenceBatch) -> np.ndarray:
        incoming = np.tile(self.transitions[0], (len(sequences.lengths), 1))
        for tokens in sequences.steps:
            scores[tokens] = step_scores = scores[tokens] + incoming[: len(tokens)]
            incoming = (step_scores.T[:, :, None] + self.transitions[:, None]).max(
                axis=0
            )
        tags = scores.argmax(axis=1)
        for tokens in sequences.steps[:0:-1]:
            prev_tokens = tokens - 1
            tags[prev_tokens] = (
                scores[prev_tokens] + self.transitions.T[tags[tokens]]
            ).argmax(axis=1)
        return tags

    def gradients(self, batch: TaggedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights and the transitions.

        Each is the expected minus the observed counts, computed with forward-backward.
        """
        scores = self.emissions(batch.features).astype(float)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        observed = np.eye(len(exp_trans))[batch.tags]
        forward = np.zeros_like(exp_emit)
        backward = np.ones_like(exp_emit)
        prev_forward = np.zeros_like(exp_emit)
        prev_observed = np.roll(observed, 1, axis=0)
        starts = batch.chains.steps[0]
        prev_forward[starts] = prev_observed[starts] = np.eye(len(exp_trans))[0]
        for step, tokens in enumerate(batch.chains.steps):
            if step:
                prev_forward[tokens] = forward[tokens - 1]
            forward[tokens] = _normalise_rows(
                prev_forward[tokens] @ exp_trans * exp_emit[tokens]
            )
        for tokens in batch.chains.steps[:0:-1]:
            backward[tokens - 1] = _normalise_rows(
                exp_emit[tokens] * backward[tokens] @ exp_trans.T
            )

        weighted_backward = exp_emit * backward
        weighted_backward /= (prev_forward @ exp_trans * weighted_backward).sum(
            axis=1, keepdims=True
        )
        emission_grads = prev_forward @ exp_trans * weighted_backward - observed
        feature_grads = np.tile(emission_grads.T, len(batch.features))
        buckets = batch.features.ravel()
        weight_grads = [
            np.bincount(buckets, tag_grads, len(self.weights))
            for tag_grads in feature_grads
        ]
        return (
            np.stack(weight_grads, axis=1),
            prev_forward.T @ weighted_backward * exp_trans - prev_observed.T @ observed,
        )


def fit(
    batches: Sequence[TaggedBatch],
    num_buckets: int,
    num_tags: int,
    epochs: int = 5,
    rate: float = 0.5,
) -> ChainCrf:
    """Train a CRF by maximum likelihood using AdaGrad."""
    model = ChainCrf(
        np.zeros((num_buckets, num_tags), np.float32), np.zeros((num_tags, num_tags))
    )
    params = (model.weights, model.transitions)
    squared_grad_sums = [np.ones(param.shape) for param in params]
    for batch in list(batches) * epochs:
        for param, squared_grad_sum, grad in zip(
            params, squared_grad_sums, model.gradients(batch)
        ):
            squared_grad_sum += grad**2
            param -= rate * grad / np.sqrt(squared_grad_sum)
    return model


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
