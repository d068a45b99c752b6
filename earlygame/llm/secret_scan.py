"""Detect credentials with regex rules for known formats and a conditional random field for others."""

import re
from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.llm import chain_crf
from earlygame.llm.chain_crf import TaggedBatch, ChainCrf
from earlygame.llm.characters import apply_text_udf
from earlygame.llm.corpus import text_or_empty
from earlygame.llm.secret_examples import ExampleGenerator, TaggedExample
from earlygame.llm.secret_tokens import FEATURE_BITS, TAGS, SecretTokens
from earlygame.session import broadcast_with_code

# Match assignments to credential-like names, cloud access key IDs, and long hex strings.
RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile("([0-9a-f]{32,})"),
}
MIN_SECRET_CHARS = 8
TAGGER_SPAN_KIND = "tagged"
_EXCERPT_CHARS = 600
_FILES_PER_BATCH = 100
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

Span = tuple[str, int, int]


def fit_tagger(
    docs: DataFrame, max_excerpts: int = 2000, num_files: int = 5000, seed: int = 0
) -> ChainCrf:
    """Train the tagger on `num_files` synthetic files whose prose is sampled from the corpus.

    Up to `max_excerpts` excerpts of 600 characters are sampled by hash as background text. Excerpts
    that match a rule are excluded. An empty corpus still produces a working tagger.
    """
    text, sample_hash = text_or_empty(), F.col("draw")
    start = (
        F.pmod(sample_hash, F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))) + 1
    )
    excerpt = F.make_valid_utf8(F.substr(text, start, F.lit(_EXCERPT_CHARS))).alias(
        "excerpt"
    )
    hashed_df = docs.select(
        "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    # Prefilter by hash; otherwise every task would return up to `max_excerpts` rows.
    candidates_df = hashed_df.where(
        sample_hash / 2.0**64 + 0.5 < 1.2 * max_excerpts / max(docs.count(), 1)
    )
    sample = [
        row.excerpt
        for row in candidates_df.select(sample_hash, excerpt)
        .orderBy(sample_hash)
        .take(max_excerpts)
    ]
    generator = ExampleGenerator(
        [text for text in sample if not find_rule_spans(text)], seed
    )
    return train_tagger(generator.file() for _ in range(num_files))


def train_tagger(examples: Iterable[TaggedExample]) -> ChainCrf:
    """Train the tagger on texts labeled with the (start, end) spans of their secrets."""
    batches = []
    for batch in batched(
        (example for example in examples if example[0].strip()), _FILES_PER_BATCH
    ):
        texts, spans = zip(*batch)
        tokens = SecretTokens(texts)
        batches.append(
            TaggedBatch(
                np.stack(list(tokens.features())), tokens.chains, tokens.tags(spans)
            )
        )
    return chain_crf.fit(batches, 1 << FEATURE_BITS, len(TAGS))


def find_secrets(docs: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Add `secrets`: an array of (kind, start, end) in code points, end exclusive, sorted by start.

    Each `RULES` match is reported in full with the rule name as its kind; ties follow rule order.
    The tagger adds value-only spans of kind "tagged", unless a rule matched the same span.
    Secrets are at least eight characters long, and null or empty texts have none. Rows are scanned
    independently, without a shuffle, so duplicate rows are preserved and nulls in other columns
    have no effect. Long texts are not truncated; time and memory are linear in text length.
    """
    broadcast_tagger = broadcast_with_code(docs.sparkSession, tagger)
    secrets = apply_text_udf(
        lambda texts: pa.array(scan_texts(texts, broadcast_tagger.value), _SPANS_TYPE),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", secrets)


def scan_texts(texts: Sequence[str], tagger: ChainCrf) -> list[list[Span]]:
    """Return the combined rule and tagger spans for each text."""
    tokens = SecretTokens(texts)
    tagger_spans = tokens.spans(tagger.decode(tokens.features(), tokens.chains))
    return [
        _merged(find_rule_spans(text), text_spans)
        for text, text_spans in zip(texts, tagger_spans)
    ]


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each rule, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, rule in RULES.items()
        for match in rule.finditer(text)
        if len(match[1]) >= MIN_SECRET_CHARS
    ]
    return sorted(spans, key=lambda span: span[1])


def _merged(rule_spans: list[Span], tagger_spans: list[tuple[int, int]]) -> list[Span]:
    rule_offsets = {(start, end) for _, start, end in rule_spans}
    new_spans = [
        (TAGGER_SPAN_KIND, start, end)
        for start, end in tagger_spans
        if end - start >= MIN_SECRET_CHARS and (start, end) not in rule_offsets
    ]
    return sorted(rule_spans + new_spans, key=lambda span: span[1])
