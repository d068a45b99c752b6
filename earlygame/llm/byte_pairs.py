"""Byte-level BPE using tiktoken and a rank file: encode text to token ids and decode to bytes."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.llm.characters import apply_text_udf
from earlygame.llm.shuffles import PassthroughColumns
from earlygame.session import broadcast_with_code

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 << 20
# Pre-tokenization pattern: BPE merges only happen within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No pre-token crosses from non-whitespace into whitespace, or from a letter or digit into
# punctuation, and the pattern has no lookbehind. Splitting a text there yields the same ids.
_SAFE_BOUNDARY = regex.compile(r"\S(?=[ \t\r\n])|[0-9A-Za-z一-龥](?=[!-/:-@、。，])")
# Matching a very long whitespace run overflows the stack of tiktoken's regex engine.
_LONG_WHITESPACE_RUN = regex.compile(r"(\s{1000,}(?!\S))")


class _Codec:
    """Lazily initialized tiktoken encoders, cached per Python worker."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._encodings = {}

    def encode(self, text: str) -> np.ndarray:
        id_arrays = [
            self._encoding(pattern).encode_to_numpy(part, disallowed_special=())
            for chunk in self._chunks(text)
            for part, pattern in self._around_long_blanks(chunk)
        ]
        return np.concatenate(id_arrays).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _around_long_blanks(self, chunk: str) -> list[tuple[str, str]]:
        """Split a chunk into (part, pattern) pairs; a long whitespace run is a single pre-token."""
        parts = (
            _LONG_WHITESPACE_RUN.split(chunk)
            if len(chunk) > 2 * self._chunk_chars
            else [chunk]
        )
        return [
            (part, r"\s+" if i % 2 else SPLIT_PATTERN) for i, part in enumerate(parts)
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer that works row by row without a shuffle, preserving duplicate rows.

    There are no special tokens: special-token strings in the input are encoded as ordinary text.
    """

    codec: Broadcast

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = 1 << 15,
    ) -> "BytePairTokenizer":
        """Read and broadcast a rank file, by default the one in the `TOKENIZER_DIR` directory.

        Texts longer than `chunk_chars` characters are encoded in chunks, which yields the same ids.
        """
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file")
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a rank for some single bytes")
        return cls(broadcast_with_code(spark, _Codec(ranks, chunk_chars)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` for the full text; null or empty text yields an empty array."""
        codec = self.codec
        ids = apply_text_udf(
            lambda texts: _to_id_list_array(list(map(codec.value.encode, texts))),
            "array<int>",
        )
        return docs.withColumn("token_ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add `decoded`, the raw bytes of `token_ids`, which may not end on a character boundary.

        The result is null if the array is null or contains a null or an out-of-vocabulary id.
        """
        codec = self.codec

        def try_decode(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid or ids.values.null_count:
                return None
            try:
                return codec.value.decode(ids.values.to_numpy())
            except (KeyError, OverflowError):
                return None

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(map(try_decode, id_lists), pa.binary())

        return df.withColumn("decoded", decode("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` with a single Python UDF."""
        codec = self.codec

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = list(map(codec.value.encode, texts))
            decoded = pa.array(map(codec.value.decode, ids), pa.binary())
            return pa.StructArray.from_arrays(
                [_to_id_list_array(ids), decoded], ["token_ids", "decoded"]
            )

        passthrough = PassthroughColumns(docs, "text")
        result_struct = apply_text_udf(
            encode_and_decode, "token_ids array<int>, decoded binary"
        )
        tokenized = passthrough.rows.withColumn("both", result_struct).select(
            "*", "both.*"
        )
        return passthrough.restore(tokenized, "token_ids", "decoded")


def token_summary_columns() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of the ids and decoded bytes."""
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _to_id_list_array(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))
