"""Feature extraction for the secret tagger: tokens, word shapes, context and file type."""

from collections.abc import Iterator, Sequence

import numpy as np

from earlygame.llm.chain_crf import SequenceBatch
from earlygame.llm.characters import DIGIT, LOWER, MARK, UPPER, CharacterBuffer

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 18
_WORD_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1)
_SHAPE_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_LENGTH_BUCKETS = np.digitize(
    np.arange(65), (2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 28, 40, 64)
)
_HEX_DIGITS = np.array([chr(code) in "0123456789abcdefABCDEF" for code in range(128)])
_HASH_MULTIPLIER = 0x9E3779B1


class SecretTokens:
    """A tokenized batch of texts. Each line is a separate CRF sequence."""

    def __init__(self, texts: Sequence[str]):
        self._texts = texts
        self._characters = characters = CharacterBuffer(texts)
        self._starts, self._ends = characters.tokens()
        self._owners = np.repeat(
            np.arange(len(texts)), characters.per_text(self._starts)
        )
        line_ends = np.searchsorted(
            self._starts, np.flatnonzero(characters.codes == ord("\n"))
        )
        self._line_lengths = np.diff(line_ends, prepend=0)
        self.chains = SequenceBatch(self._line_lengths)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every token, one array per feature template."""
        for template_idx, values in enumerate(self._feature_values()):
            hashed = (values * 31 + template_idx) * _HASH_MULTIPLIER
            yield (
                (hashed ^ (hashed >> 15)) * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)
            ).astype(np.intp)

    def tags(self, spans: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
        """Encode each text's spans as per-token BIO tags."""
        tags = np.full(len(self._starts), OUTSIDE)
        for text_start, text_spans in zip(self._characters.text_starts, spans):
            for start, end in text_spans:
                start_token, end_token = np.searchsorted(
                    self._starts, (text_start + start, text_start + end)
                )
                tags[start_token:end_token] = INSIDE
                tags[start_token : min(start_token + 1, end_token)] = BEGIN
        return tags

    def spans(self, tags: np.ndarray) -> list[list[tuple[int, int]]]:
        """Decode BIO tags into spans for each text. Spans never cross whitespace."""
        is_continuation = (tags == INSIDE) & (
            next(self._neighbours(tags, [-1])) != OUTSIDE
        )
        is_continuation &= self._starts == np.roll(self._ends, 1)
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
        last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))
        spans = [[] for _ in self._texts]
        for text_idx, start, end in zip(
            self._owners[first_tokens],
            self._starts[first_tokens],
            self._ends[last_tokens],
        ):
            text_start = self._characters.text_starts[text_idx]
            spans[text_idx].append((int(start - text_start), int(end - text_start)))
        return spans

    def _feature_values(self) -> Iterator[np.ndarray]:
        token_hashes = self._characters.hashes(self._starts, self._ends).astype(
            np.uint32
        )
        touches_previous = self._starts == np.roll(self._ends, 1)
        shapes = self._shapes(self._starts, self._ends) * 2 + touches_previous
        yield from self._neighbours(token_hashes, _WORD_CONTEXT_OFFSETS)
        yield from self._neighbours(shapes, _SHAPE_CONTEXT_OFFSETS)
        yield shapes // 2 % 32
        word_shapes = self._shapes(*self._characters.words())[
            np.cumsum(~touches_previous) - 1
        ]
        yield word_shapes
        file_flags = np.array(
            [_file_type_flags(text) for text in self._texts], np.uint32
        )
        yield shapes * 16 + file_flags[self._owners]

    def _neighbours(
        self, values: np.ndarray, offsets: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Return the neighbouring token's value at each offset, or 0 past a line boundary."""
        padding = max(map(abs, offsets))
        num_lines = len(self._line_lengths)
        positions = np.arange(len(values)) + padding * np.repeat(
            np.arange(num_lines) + 1, self._line_lengths
        )
        padded = np.zeros(len(values) + padding * (num_lines + 1), np.uint32)
        padded[positions] = values
        return (padded[positions + offset] for offset in offsets)

    def _shapes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode each span's character classes, length bucket and class transition rate."""
        codes = self._characters.codes
        char_classes = self._characters.kinds
        is_non_hex = (char_classes > MARK) & ~_HEX_DIGITS.take(codes, mode="clip")
        flags = (
            char_classes == DIGIT,
            char_classes == LOWER,
            char_classes == UPPER,
            is_non_hex,
            codes > 127,
        )
        char_bits = sum(
            flag.view(np.uint8) << shift for shift, flag in enumerate(flags)
        )
        boundaries = np.stack([starts, ends], axis=1).ravel()
        span_bits = np.bitwise_or.reduceat(char_bits, boundaries)[::2]
        transitions = np.cumsum(
            char_classes != np.roll(char_classes, 1), dtype=np.int32
        )
        transition_rates = (
            4 * (transitions[ends - 1] - transitions[starts]) // (ends - starts)
        )
        length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip")
        return (span_bits + 32 * (transition_rates + 4 * (length_buckets + 1))).astype(
            np.uint32
        )


def _file_type_flags(text: str) -> int:
    """Return a 4-bit mask: private key marker, many assignments, many quotes, short lines."""
    num_assignments = text.count("=") + text.count(":")
    num_quotes = text.count('"') + text.count("'")
    density_flags = (
        60 * count > len(text)
        for count in (num_assignments, num_quotes, text.count("\n"))
    )
    return sum(
        bit << shift
        for shift, bit in enumerate(("PRIVATE KEY" in text, *density_flags))
    )
