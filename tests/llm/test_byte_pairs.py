"""Test chunked BPE encoding against tiktoken applied to the pre-tokenized full text."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import pytest
import regex
import tiktoken

from earlygame.llm.byte_pairs import DEFAULT_RANK_FILE, SPLIT_PATTERN, BytePairTokenizer
from tests.llm import made_up_corpus as corpus


@cache
def piece_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(text: str) -> list[int]:
    pieces = regex.findall(SPLIT_PATTERN, text)
    return [
        token for piece in pieces for token in piece_encoding().encode_ordinary(piece)
    ]


@pytest.mark.parametrize("chunk_chars", [3, 1 << 15])
def test_encoding_matches_reference_and_round_trips_for_any_chunk_size(
    spark, chunk_chars
):
    rng = random.Random(6)
    pieces = [
        *"   \n\t\r\x1c ́'.,!7é漢。😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "2024",
    ]
    texts = ["".join(rng.choices(pieces, k=50)) for _ in range(300)]
    texts += [
        "ab" * 100_000,
        "x" + " " * 1_200_000 + "y",
        "x" + "\n" * 2000 + "y" + "\t" * 2000,
    ]
    docs = corpus.documents(spark, corpus.make_rows(texts) + corpus.edge_case_rows())
    tokenizer = BytePairTokenizer.load(spark, chunk_chars=chunk_chars)
    results = tokenizer.round_trip(
        corpus.with_colliding_columns(docs, "token_ids", "decoded")
    ).collect()
    for row in results:
        assert row.token_ids == reference_token_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert len(results) == docs.count()
    corpus.assert_colliding_columns_unchanged(results)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    tokenizer = BytePairTokenizer.load(spark)
    ids = (
        tokenizer.encode(corpus.documents(spark, corpus.make_rows(["𝔸"])))
        .first()
        .token_ids
    )
    id_lists = [ids, ids[:1], [], None, [1, None], [-1], [10**6]]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in id_lists], "token_ids ARRAY<INT>"
    )
    full, prefix, *rest = (row.decoded for row in tokenizer.decode(df).collect())
    assert full == "𝔸".encode() and full.startswith(prefix) and 0 < len(prefix) < 4
    assert rest == [b"", None, None, None, None]


def test_rejects_rank_file_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        BytePairTokenizer.load(spark, str(tmp_path / "ranks"))


def test_handles_empty_input(spark):
    assert (
        BytePairTokenizer.load(spark).round_trip(corpus.documents(spark, [])).collect()
        == []
    )
