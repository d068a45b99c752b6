"""Text batches as NumPy arrays of code points, for operators that run Python on executors."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from earlygame.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 19
SLICE_TEXTS = 1024
PIECE_CHARS = 1 << 19
SPACE, MARK, DIGIT, LOWER, UPPER = range(5)
_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = re.compile(r"\s")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category == "Lu":
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], MARK)


# Code points beyond this lookup table (mostly emoji) are clipped to its last entry, which is MARK.
_KINDS = np.array([_classify_character(chr(code)) for code in range(1 << 16)], np.uint8)


def apply_text_udf(func: Callable[[list[str]], pa.Array], return_type: str) -> Column:
    """Apply `func` to whole texts as an Arrow UDF, slicing each batch to bound memory usage."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.maximum(
                pc.binary_length(batch).to_numpy(), SLICE_BYTES // SLICE_TEXTS
            )
            slice_starts = np.flatnonzero(
                np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
            )
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                yield func(batch[start:end].to_pylist())

    return apply(F.make_valid_utf8(text_or_empty()))


def pieces(text: str) -> Iterator[str]:
    """Chunk a text at the first whitespace after every `PIECE_CHARS`, so no word is split."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + PIECE_CHARS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def separate_long_texts(texts: Sequence[str]) -> tuple[list[str], list[int]]:
    """Return the texts with long ones replaced by empty strings, and the indices of the long ones.

    Texts longer than `PIECE_CHARS` should be processed in chunks with `pieces`.
    """
    short_texts = [text if len(text) <= PIECE_CHARS else "" for text in texts]
    return short_texts, [i for i, text in enumerate(texts) if len(text) > PIECE_CHARS]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise into one order-sensitive hash per position."""
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = combined * _BASE + hashes
    return splitmix64(combined)


class CharacterBuffer:
    """Concatenated, newline-terminated texts. Spans are (starts, ends) pairs of offset arrays."""

    def __init__(self, texts: Sequence[str]):
        joined = "".join(f"{text}\n" for text in texts)
        self.codes = _to_code_points(joined)
        self.kinds = _KINDS.take(self.codes, mode="clip")
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        # The dotted capital I is the only letter that gets longer when lowercased.
        lowercased = _to_code_points(joined.replace("İ", "I").lower())
        self._sums = _powers(_BASE, len(lowercased) + 1)
        self._sums[1:] *= lowercased
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = _powers(pow(_BASE, -1, 1 << 64), len(lowercased))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.kinds != SPACE, prepend=False))
        return boundaries[::2], boundaries[1::2]

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of alphanumeric runs and of each other non-whitespace character."""
        non_space = self.kinds != SPACE
        alphanumeric = self.kinds >= DIGIT
        joins_next = alphanumeric & np.roll(alphanumeric, -1)
        starts = np.flatnonzero(non_space & ~np.roll(joins_next, 1))
        return starts, np.flatnonzero(non_space & ~joins_next) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit polynomial rolling hash of each span."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Count how many of the sorted offsets fall in each text."""
        return np.diff(np.searchsorted(starts, self.text_starts))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
