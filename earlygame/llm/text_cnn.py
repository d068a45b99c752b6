"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so unseen
inflections of a known word are recognised. K-max pooling keeps each filter's top responses
(Kalchbrenner et al., 2014), which distinguishes pervasive abuse from a single isolated mention.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from earlygame.llm.characters import (
    CharacterBuffer,
    pieces,
    splitmix64,
    separate_long_texts,
)

BUCKETS = 1 << 22
PREFIXES = (3, 4, 5, 6, 7)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAXIMA = 4
_REACH = max(WIDTHS)
_PADDING = _REACH + MAXIMA - 1
_WINDOWS_AT_ONCE = 1 << 14
# All filters are stored at the maximum width; this mask selects the offsets each one uses.
_FILTER_MASK = np.arange(_REACH)[:, None, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)


@dataclass(frozen=True)
class Words:
    """Texts encoded as sequences of indexes into `buckets`, which has one row per distinct word.

    Index 0 is padding. Every text is right-padded so that even an empty one has windows to pool.
    """

    buckets: np.ndarray
    texts: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize and hash a batch of texts."""
        characters = CharacterBuffer(texts)
        starts, ends = characters.tokens()
        text_ends = np.cumsum(characters.per_text(starts))
        hashes, word_ids = np.unique(
            characters.hashes(starts, ends), return_inverse=True
        )
        representative_idx = np.zeros(len(hashes), int)
        representative_idx[word_ids] = np.arange(len(word_ids))
        starts, ends = starts[representative_idx], ends[representative_idx]
        prefix_hashes = (
            characters.hashes(starts, np.minimum(starts + n, ends)) for n in PREFIXES
        )
        feature_hashes = [hashes, *prefix_hashes]
        salted = np.stack(feature_hashes, axis=1) + np.arange(
            len(feature_hashes), dtype=np.uint64
        )
        buckets = np.pad(
            1 + splitmix64(salted) % (BUCKETS - 1), ((1, 0), (0, 0))
        ).astype(np.int32)
        padded = np.insert(
            (word_ids + 1).astype(np.int32), np.repeat(text_ends, _PADDING), 0
        )
        return cls(
            buckets,
            np.split(padded, text_ends[:-1] + _PADDING * np.arange(1, len(texts))),
        )


@dataclass
class TextCnn:
    """Model weights. `rows` maps buckets to embedding rows; unknown buckets use the all-zero row 0."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        short_texts, long_indexes = separate_long_texts(texts)
        peaks = np.array(
            [self.strongest(vectors)[0] for vectors in self._word_vectors(short_texts)]
        )
        for i in long_indexes:
            peaks[i] = self._strongest_in_pieces(texts[i])
        return self.probabilities(self.activate(peaks))

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Return each word's vector by summing the embedding rows of the word and its prefixes."""
        return sum(
            self.embeddings.take(feature_rows, axis=0) for feature_rows in rows.T
        )

    def strongest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and k-max pool one text, returning each filter's top responses and positions."""
        kernel = self.filters.reshape(-1, len(self.filter_bias)).T
        num_windows = len(vectors) - _REACH + 1
        filter_idx = np.arange(len(kernel))
        peaks, positions = [], []
        for start in range(0, num_windows, _WINDOWS_AT_ONCE):
            end = min(start + _WINDOWS_AT_ONCE, num_windows)
            windows = np.hstack(
                [vectors[start + offset : end + offset] for offset in range(_REACH)]
            )
            responses = kernel @ windows.T
            for _ in range(MAXIMA):
                max_idx = responses.argmax(axis=1)
                peaks.append(responses[filter_idx, max_idx])
                positions.append(start + max_idx)
                responses[filter_idx, max_idx] = -np.inf
        top_k = np.argsort(np.negative(peaks), axis=0, kind="stable")[:MAXIMA]
        return (
            np.array(peaks)[top_k, filter_idx],
            np.array(positions)[top_k, filter_idx],
        )

    def activate(self, peaks: np.ndarray) -> np.ndarray:
        """Add the bias and apply ReLU; both commute with pooling."""
        return np.maximum(peaks + self.filter_bias, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer."""
        logits = (pooled * self.output).sum(axis=(1, 2)) + self.output_bias
        return (1 + np.tanh(logits / 2)) / 2

    def _word_vectors(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        words = Words.of(texts)
        vectors = self.embed(self.rows[words.buckets])
        return (vectors.take(word_ids, axis=0) for word_ids in words.texts)

    def _strongest_in_pieces(self, text: str) -> np.ndarray:
        """Pool a long text in chunks, carrying over incomplete windows to match the unchunked result."""
        peaks, buffer = [], self.embeddings[:0]
        for chunk in pieces(text):
            buffer = np.vstack([buffer, next(self._word_vectors([chunk]))[:-_PADDING]])
            if len(buffer) >= _PADDING:
                peaks.append(self.strongest(buffer)[0])
                buffer = buffer[1 - _REACH :]
        peaks.append(self.strongest(np.pad(buffer, ((0, _PADDING), (0, 0))))[0])
        return np.sort(np.vstack(peaks), axis=0)[::-1][:MAXIMA]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and training loop for stochastic gradient descent on class-balanced batches.

    prior_uses: pseudocount that smooths a word's initial weight towards zero.
    label_noise: expected fraction of incorrect labels, which the model does not need to fit.
    dropout: fraction of word and prefix features masked per step, to avoid relying on any one.
    """

    steps: int = 300
    batch: int = 32
    rate: float = 0.03
    decay: float = 0.002
    dropout: float = 0.2
    prior_uses: float = 40.0
    label_noise: float = 0.03
    seed: int = 0

    def fit(self, texts: Sequence[str], labels: Sequence[int]) -> TextCnn:
        """Train a model. If either class has no examples, the model predicts a constant score."""
        return self._fitted(
            [Words.of([text]) for text in texts], np.asarray(labels, int)
        )

    def cross_fit(
        self, texts: Sequence[str], labels: Sequence[int], num_folds: int
    ) -> tuple[TextCnn, np.ndarray]:
        """Return the same model as `fit`, plus each text's out-of-fold score.

        Folds are stratified: the texts of each label are assigned round-robin.
        """
        if num_folds < 2:
            raise ValueError("need at least two folds")
        examples = [Words.of([text]) for text in texts]
        labels = np.asarray(labels, int)
        label_order = np.argsort(labels, kind="stable")
        oof_scores = np.zeros(len(texts))
        for fold in range(min(num_folds, len(texts))):
            holdout_idx = label_order[fold::num_folds]
            train_idx = np.setdiff1d(label_order, holdout_idx)
            model = self._fitted([examples[i] for i in train_idx], labels[train_idx])
            oof_scores[holdout_idx] = [model.scores([texts[i]])[0] for i in holdout_idx]
        return self._fitted(examples, labels), oof_scores

    def _fitted(self, examples: list[Words], labels: np.ndarray) -> TextCnn:
        rng = np.random.default_rng(self.seed)
        model = self._initial(examples, labels, rng)
        idx_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, idx_by_label)):
            model.output[:] = 0
            model.output_bias[:] = np.log(
                (len(idx_by_label[1]) + 1) / (len(idx_by_label[0]) + 1)
            )
            return model
        for step in range(self.steps):
            batch_idx = np.concatenate(
                [rng.choice(class_idx, self.batch // 2) for class_idx in idx_by_label]
            )
            batch = [self._thinned(model, examples[i], rng) for i in batch_idx]
            self.descend(
                model, batch, labels[batch_idx], self.rate * (1 - step / self.steps)
            )
        return model

    def descend(
        self, model: TextCnn, batch: list[np.ndarray], labels: np.ndarray, rate: float
    ) -> None:
        """Take one SGD step on the log loss. Gradients flow only through each filter's top-k windows."""
        peaks, positions = zip(*(model.strongest(model.embed(rows)) for rows in batch))
        windows = np.array(positions)[..., None] + np.arange(_REACH)
        top_rows = np.array(
            [rows[text_windows] for rows, text_windows in zip(batch, windows)]
        )
        pooled = model.activate(np.array(peaks))
        probs = model.probabilities(pooled)
        grad_logits = (probs - self._true_labels(probs, labels)) / len(labels)
        grad_peaks = grad_logits[:, None, None] * model.output * (pooled > 0)
        grad_filters = np.einsum(
            "tkf,tkfwd->wdf", grad_peaks, model.embeddings[top_rows].sum(axis=-2)
        )
        grad_vectors = np.einsum("tkf,wdf->tkfwd", grad_peaks, model.filters)

        flat_idx = top_rows[..., None] * DIMENSIONS + np.arange(DIMENSIONS)
        updates = np.broadcast_to(
            rate * grad_vectors[..., None, :].astype("f4"), flat_idx.shape
        )
        np.subtract.at(model.embeddings.reshape(-1), flat_idx.ravel(), updates.ravel())
        model.embeddings[0] = 0
        model.filters -= rate * (
            grad_filters * _FILTER_MASK + self.decay * model.filters
        )
        model.filter_bias -= rate * grad_peaks.sum(axis=(0, 1))
        model.output -= rate * (
            np.tensordot(grad_logits, pooled, 1) + self.decay * model.output
        )
        model.output_bias -= rate * grad_logits.sum()

    def _true_labels(self, probs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the posterior that each true label is 1, given the prediction and observed label."""
        likelihood = np.where(labels, 1 - self.label_noise, self.label_noise)
        return (
            probs
            * likelihood
            / (probs * likelihood + (1 - probs) * (1 - likelihood) + 1e-300)
        )

    def _thinned(
        self, model: TextCnn, example: Words, rng: np.random.Generator
    ) -> np.ndarray:
        keep_mask = rng.random(example.buckets.shape) >= self.dropout
        return (model.rows[example.buckets] * keep_mask)[example.texts[0]]

    def _initial(
        self, examples: list[Words], labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialize dimension 0 to each bucket's log-count ratio, with one filter per width using it.

        Max pooling backpropagates only to the selected window. With random initialization that
        window is rarely informative, and the network would memorize a few hundred long texts instead.
        """
        empty = [np.zeros(0, np.int32)]
        doc_buckets = np.concatenate(
            [np.unique(example.buckets[1:]) for example in examples] or empty
        )
        buckets, doc_freqs = np.unique(doc_buckets, return_counts=True)
        vocab = buckets[doc_freqs > 1]
        rows = np.zeros(BUCKETS, np.int32)
        rows[vocab] = np.arange(1, len(vocab) + 1)
        counts = np.zeros((2, len(vocab) + 1))
        for example, label in zip(examples, labels):
            np.add.at(counts[label], rows[example.buckets].ravel(), 1)
        class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        log_counts = np.log1p(counts / (self.prior_uses * class_fractions))

        embeddings = rng.normal(0, 0.01, (len(vocab) + 1, DIMENSIONS)).astype(
            np.float32
        )
        embeddings[:, 0] = log_counts[1] - log_counts[0]
        embeddings[0] = 0
        num_filters = len(WIDTHS) * FILTERS_PER_WIDTH
        filters = (
            rng.normal(0, 0.1, (_REACH, DIMENSIONS, num_filters)) * _FILTER_MASK
        ).astype("f4")
        output = rng.normal(0, 0.1 / MAXIMA, (MAXIMA, num_filters))
        filters[0, 0, ::FILTERS_PER_WIDTH], output[:, ::FILTERS_PER_WIDTH] = (
            0.5,
            0.5 / MAXIMA,
        )
        return TextCnn(
            rows, embeddings, filters, np.zeros(num_filters), output, np.full(1, -2.0)
        )
