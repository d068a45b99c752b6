"""Test token alignments and link counts against a token-by-token reference on full-text encodings."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched, product

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earlygame.llm import jobs, tokenizer_pair
from earlygame.llm.token_alignment import align_tokens
from earlygame.llm.token_links import count_links
from earlygame.llm.tokenizer_pair import DEFAULT_A_FILE, DEFAULT_B_FILE, TokenizerPair
from tests.llm import made_up_corpus as corpus


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizers() -> tuple:
    tokenizer_a = Tokenizer.from_file(tokenizer_file(DEFAULT_A_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=tokenizer_file(DEFAULT_B_FILE)
    )


@cache
def plain_sides(text: str | None) -> tuple[list, list]:
    """Return a list of (token ID, end byte offset) pairs for each of the two tokenizers."""
    (tokenizer_a, tokenizer_b), prefixed = plain_tokenizers(), f" {text or ''}"
    a_encoding = tokenizer_a.encode(prefixed, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(p[3:5])
            if re.fullmatch("<0x..>", p)
            else p.replace("▁", " ").encode()
        )
        for p in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if b"".join(pieces) != prefixed.encode():
        return [], []
    sides = (a_encoding.ids, a_encoding.tokens), (b_ids, pieces)
    return tuple(list(zip(ids, accumulate(map(len, tokens)))) for ids, tokens in sides)


def reference_groups(text: str | None) -> list[tuple[list, list]]:
    sides = plain_sides(text)
    shared_boundaries = {end for _, end in sides[0]} & {end for _, end in sides[1]}
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(sides):
        group_index = 0
        for token, end in tokens:
            groups[group_index][side].append(token)
            group_index += end in shared_boundaries
    return groups


def serialize_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_counts(texts: list) -> tuple[set, list]:
    links = [
        Counter(pair for g in reference_groups(text) for pair in product(*g))
        for text in texts
    ]
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    scores = [
        (
            doc_links.total(),
            sum(
                count
                for pair, count in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in doc_links.items()),
        )
        for doc_links in links
    ]
    return {
        (*pair, n, n == max_doc_freq[pair[0]]) for pair, n in doc_freq.items()
    }, scores


@pytest.fixture(scope="module")
def pair(spark) -> TokenizerPair:
    return TokenizerPair.load(spark)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    fragments = [
        *" " * 6,
        *"\n\t\xa0　\x85\x1f\x00é😀语'",
        "'s",
        "the",
        "42",
        "<s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 40)) for length in range(400)]
    texts += [
        "a <|endoftext|> b",
        "the ▁ marks a space",
        "the marks",
        "a ",
        " ",
        "xy" * 300,
    ]
    return corpus.make_rows(texts) + corpus.edge_case_rows()


def test_ids_overlaps_and_groups_match_full_text_encoding(spark, pair, rows):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "groups", "aligned"
    )
    actual = align_tokens(docs, pair).collect()
    for row in actual:
        sides = plain_sides(row.text)
        assert [row.a_ids, row.b_ids] == [
            [token for token, _ in side] for side in sides
        ]
        byte_to_token_maps = [[], []]
        for byte_to_token, side in zip(byte_to_token_maps, sides):
            for position, (_, end) in enumerate(side):
                byte_to_token += [position] * (end - len(byte_to_token))
        assert list(zip(*row.overlaps)) == sorted(set(zip(*byte_to_token_maps)))
        groups = reference_groups(row.text)
        assert (row.n_groups, row.groups) == (len(groups), serialize_groups(groups))
    assert len(actual) == len(rows)
    assert {row.text for row in actual if not row.a_ids} == {
        None,
        "",
        "the ▁ marks a space",
    }
    corpus.assert_colliding_columns_unchanged(actual)


@pytest.mark.parametrize("block_pairs", [200, 1 << 21])
def test_link_counts_aggregate_across_blocks(spark, pair, rows, block_pairs):
    aligned = align_tokens(corpus.documents(spark, rows), pair).select(
        "doc_id", "links"
    )
    link_counts = count_links(
        corpus.with_colliding_columns(aligned, "block", "times", "n_best"), block_pairs
    )
    expected_pairs, expected_scores = reference_counts([row[1] for row in rows])
    actual = link_counts.documents.collect()
    assert Counter(
        (r.doc_id, r.n_links, r.n_best, r.count_sum) for r in actual
    ) == Counter((row[0], *scores) for row, scores in zip(rows, expected_scores))
    assert set(link_counts.pairs.collect()) == expected_pairs
    corpus.assert_colliding_columns_unchanged(actual)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens(spark, pair, texts):
    aligned = align_tokens(corpus.documents(spark, corpus.make_rows(texts)), pair)
    scores = count_links(aligned).documents.select(
        "groups", "n_links", "n_best", "count_sum"
    )
    assert scores.collect() == [("", 0, 0, 0)] * len(texts)


@pytest.mark.parametrize("remembered", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(
    spark, rows, monkeypatch, remembered
):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", remembered)
    uncached_pair = TokenizerPair.load(spark)
    for texts in [*batched((row[1] or "" for row in rows), 40)] * 2:
        for side, tokens in enumerate(uncached_pair.encode(texts)):
            assert tokens.ids.tolist() == [
                n for t in texts for n, _ in plain_sides(t)[side]
            ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(spark, tokenizer_file("word_bpe_49k.json"))


def test_job_matches_reference_on_sample_corpus(spark, sample_logs):
    docs = pd.read_parquet(f"{sample_logs}/documents.parquet")
    actual = {
        row[0]: row[1:]
        for row in jobs.tokenizer_alignment(spark, sample_logs).collect()
    }
    for doc_id, text, scores in zip(
        docs.doc_id, docs.text, reference_counts(docs.text)[1]
    ):
        groups = reference_groups(text)
        digest = (
            hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
            if groups
            else ""
        )
        assert actual[doc_id] == (
            *map(len, plain_sides(text)),
            len(groups),
            *scores,
            digest,
        )
