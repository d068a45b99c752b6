"""A byte-level BPE tokenizer (A) and a SentencePiece model (B), applied to the same texts.

Neither merges across the space before a word. Texts are therefore split into words and each worker
caches their encodings, which gives the same ids as encoding whole texts at a fraction of the cost.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from earlygame.session import broadcast_with_code

DEFAULT_A_FILE = "byte_bpe_50k.json"
DEFAULT_B_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 << 20
ID_BITS = 20
_WORDS_PER_CALL = 256
# A worker's word cache stops growing at this size; frequent words tend to be cached early.
REMEMBERED_BYTES = 6 << 20
# SentencePiece represents a space as this character.
_SPACE_MARK = "▁"
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAY_END_BLANK = np.isin(
    np.arange(256), [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
)


class TokenBatch(NamedTuple):
    """A batch's token ids and their end byte offsets; text i's tokens start at `offsets[i]`."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """A broadcast of both tokenizers and their id-to-bytes tables."""

    lexicon: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, a_file: str | None = None, b_file: str | None = None
    ) -> "TokenizerPair":
        """Load a `tokenizers` file and a SentencePiece model, by default from `TOKENIZER_DIR`."""
        a = Tokenizer.from_buffer(_read_tokenizer_file(a_file, DEFAULT_A_FILE))
        b = SentencePieceProcessor(
            model_proto=_read_tokenizer_file(b_file, DEFAULT_B_FILE)
        )
        if not (isinstance(a.pre_tokenizer, ByteLevel) and a.pre_tokenizer.use_regex):
            raise ValueError(
                "tokenizer A must be byte-level and split texts into words"
            )
        a.no_padding()
        a.no_truncation()
        vocabs = _byte_level_token_bytes(a), _sentencepiece_token_bytes(b)
        if any(re.search(b"[^ ] ", piece) for piece in vocabs[1]):
            raise ValueError(
                "tokenizer B must have no piece that runs into a second word"
            )
        if max(map(len, vocabs)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} entries")
        return cls(broadcast_with_code(spark, _TokenizerCache(a, b, vocabs)))

    def encode(self, texts: list[str]) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with both tokenizers.

        Special tokens in the input are treated as plain text. A text gets no tokens from either
        tokenizer if it is empty or if either encoding does not round-trip to the original bytes.
        """
        cache = self.lexicon.value
        vocabs = cache.spellings
        prefixed = pa.array([f" {text}" if text else "" for text in texts], pa.binary())
        words = _words(prefixed)
        dict_encoded = words.values.dictionary_encode()
        indices, tables = cache.look_up(dict_encoded.dictionary)
        indices, text_offsets = (
            indices[dict_encoded.indices.to_numpy()],
            words.offsets.to_numpy(),
        )
        encodings = [
            _gather_and_concat(table, indices, text_offsets) for table in tables
        ]
        round_trips = pc.and_(
            *(
                pc.equal(_decode_to_bytes(*args), prefixed)
                for args in zip(encodings, vocabs)
            )
        )
        return tuple(
            _build_token_batch(ids, round_trips, vocab)
            for ids, vocab in zip(encodings, vocabs)
        )


class _TokenizerCache:
    """The tokenizers of one Python worker, with a cache of token ids by word."""

    def __init__(
        self, a: Tokenizer, b: SentencePieceProcessor, vocabs: tuple[list, list]
    ):
        self._a, self._b = a, b
        self.spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self._words = pa.array([], pa.binary())
        self._ids = [pa.array([], pa.list_(pa.int32()))] * 2

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Return each distinct word's index and both id tables, with cache misses appended."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        per_tokenizer = zip(self._ids, (self._encode_a, self._encode_b), self.spellings)
        tables = [
            pa.concat_arrays([cached, _encode_words(misses, *args)])
            for cached, *args in per_tokenizer
        ]
        if self._words.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), tables
        return indices, tables

    def _encode_a(self, prefixed_text: str) -> list[int]:
        # This setting is lost when the tokenizer is serialized for broadcast.
        self._a.encode_special_tokens = True
        return self._a.encode_batch_fast([prefixed_text], add_special_tokens=False)[
            0
        ].ids

    def _encode_b(self, prefixed_text: str) -> list[int]:
        return self._b.encode(prefixed_text[1:], num_threads=1)


def _read_tokenizer_file(file_path: str | None, default_name: str) -> bytes:
    path = Path(file_path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return path.read_bytes()


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(non_printable, 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    return list(map(id_to_bytes, range(model.get_piece_size())))


def _get_offsets_and_data(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers as NumPy arrays. The input must not be a slice."""
    _, offsets, data = strings.buffers()
    starts = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return starts, np.frombuffer(data, np.uint8, starts[-1])


def _words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text before every non-final space that follows a non-whitespace character."""
    starts, data = _get_offsets_and_data(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_BLANK[data[:-1]]
    is_boundary[starts - 1] = False
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), texts.buffers()[2]]
    words = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, starts).astype(np.int32), words
    )


def _encode_words(
    words: pa.BinaryArray, encode: Callable[[str], list[int]], vocab: pa.BinaryArray
) -> pa.ListArray:
    """Return each word's ids, encoding words in chunks and splitting the result by byte offset."""
    starts, data = _get_offsets_and_data(words)
    is_chunk_end = _MAY_END_BLANK[data[starts[1:] - 1]]
    is_chunk_end[_WORDS_PER_CALL::_WORDS_PER_CALL] = is_chunk_end[-1:] = True
    ids, counts = [np.zeros(0, np.int32)], [[0]]
    for first, end in pairwise([0, *np.flatnonzero(is_chunk_end) + 1]):
        chunk = data[starts[first] : starts[end]]
        boundaries = starts[first : end + 1] - starts[first]
        chunk_ids = np.array(encode(chunk.tobytes().decode()), np.int32)
        token_starts, decoded = _get_offsets_and_data(vocab.take(chunk_ids))
        if np.array_equal(decoded, chunk):
            ids.append(chunk_ids)
            counts.append(np.diff(np.searchsorted(token_starts, boundaries)))
        else:
            ids_per_word = [
                encode(word.decode()) for word in words[first:end].to_pylist()
            ]
            ids += [np.array(word_ids, np.int32) for word_ids in ids_per_word]
            counts.append(list(map(len, ids_per_word)))
    offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _gather_and_concat(
    table: pa.ListArray, indices: np.ndarray, firsts: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them in groups, with `firsts` as offsets."""
    starts = table.offsets.to_numpy()[indices]
    counts = table.value_lengths().to_numpy()[indices]
    offsets = np.append(0, counts.cumsum())
    value_indices = np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)
    return pa.ListArray.from_arrays(
        offsets[firsts].astype(np.int32), table.values.take(value_indices)
    )


def _decode_to_bytes(ids: pa.ListArray, vocab: pa.BinaryArray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values)), b""
    )


def _build_token_batch(
    ids: pa.ListArray, kept: pa.Array, vocab: pa.BinaryArray
) -> TokenBatch:
    flat_ids = ids.filter(kept).flatten().to_numpy()
    counts = ids.value_lengths().to_numpy() * kept.to_numpy(zero_copy_only=False)
    ends = pc.binary_length(vocab).to_numpy()[flat_ids].cumsum()
    return TokenBatch(flat_ids, ends, np.append(0, counts.cumsum()))
