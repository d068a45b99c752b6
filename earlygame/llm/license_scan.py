"""Detect license notices with an exact set-similarity join between text blocks and templates.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), with
containment as the similarity measure. Tokens are sorted by ascending corpus frequency. A block and
a template with sufficient overlap must then share a token in their prefixes, so only the prefixes
are joined, and length and positional filters prune most candidate pairs before verification.
"""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import record
from earlygame.llm.arrays import let
from earlygame.llm.corpus import text_or_empty
from earlygame.llm.license_notices import (
    NOTICES,
    PHRASES,
    WORD_PATTERN,
    NoticeTemplate,
    words,
)
from earlygame.llm.shuffles import stage_to_disk
from earlygame.sources.storage import create_local_table

# Templates are broadcast, so their total token count is capped.
MAX_TEMPLATE_TOKENS = 200_000


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.8,
    notices: Sequence[NoticeTemplate] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the `phrases` and `notices` in its full text.

    `phrases` holds the zero-based start offset (`word`) and `label` of each exact phrase match.
    `notices` holds the block's start offset (`word`), `label` and `containment` of each template
    match. A block matches if it contains at least a `threshold` fraction of the template's bigrams,
    including all required ones. Blocks are twice the length of the longest template and overlap by
    half, so every notice fits entirely within one block regardless of line wrapping.

    Null or empty texts have no words and no matches. Long texts simply produce more blocks. Each
    row is scanned independently, including duplicates and rows with a null id; other columns are
    dropped. Texts are read once and never shuffled: only bigrams that occur in a template are.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    if not 0 < sum(len(notice.tokens) for notice in notices) <= MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"need one or more notices with at most {MAX_TEMPLATE_TOKENS} tokens"
        )
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    rows = stage_to_disk(
        tokenized.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(F.col("words"), phrases).alias("phrases"),
            _split_into_blocks(F.col("words"), notices).alias("blocks"),
        )
    )
    tokens = rows.select("row", F.inline("blocks")).select(
        "row", "word", F.explode("tokens")
    )
    matches = _containment_join(tokens.toDF("row", "word", "token"), notices, threshold)
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("word", "label", "containment"))
    )
    matches_per_row = matches.groupBy("row").agg(sorted_matches.alias("notices"))
    return rows.join(matches_per_row, "row", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _find_phrase_positions(text_words: Column, phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase: list[str], label: str) -> Column:
        phrase_array = F.array(*map(F.lit, phrase))
        starts = F.filter(
            F.sequence(F.lit(0), F.size(text_words) - 1),
            lambda index: (text_words[index] == phrase[0])
            & (F.slice(text_words, index + 1, len(phrase)) == phrase_array),
        )
        matches = F.transform(
            starts, lambda index: record(word=index, label=F.lit(label))
        )
        return F.when(F.array_contains(text_words, phrase[0]), matches).otherwise(
            F.array()
        )

    empty_array = F.array().cast("array<struct<word: int, label: string>>")
    matches_per_phrase = (
        find_matches(words(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(empty_array, *matches_per_phrase))


def _split_into_blocks(text_words: Column, notices: Sequence[NoticeTemplate]) -> Column:
    """Return each block's start offset and template tokens; other tokens cannot add overlap."""
    stride = max(len(words(notice.text)) for notice in notices)
    vocabulary = sorted(frozenset().union(*(notice.tokens for notice in notices)))

    def build_blocks(bigrams: Column) -> Column:
        def build_block(start: Column) -> Column:
            in_vocabulary = F.filter(
                F.slice(bigrams, start + 1, 2 * stride), lambda b: b.isin(vocabulary)
            )
            return record(word=start, tokens=F.array_distinct(in_vocabulary))

        max_start = F.greatest(F.size(bigrams) - stride - 1, F.lit(0))
        blocks = F.transform(
            F.sequence(F.lit(0), max_start, F.lit(stride)), build_block
        )
        return F.filter(blocks, lambda block: F.size(block["tokens"]) > 0)

    def to_bigram(word: Column, index: Column) -> Column:
        return F.concat(word, F.lit(" "), F.get(text_words, index + 1))

    return let(F.transform(text_words, to_bigram), build_blocks)


def _containment_join(
    tokens: DataFrame, notices: Sequence[NoticeTemplate], threshold: float
) -> DataFrame:
    """Return the block-template pairs that meet `threshold`, given one row per block and token."""
    spark = tokens.sparkSession
    rank_by_token = _rank_tokens_by_frequency(tokens, notices)
    templates = create_local_table(
        spark,
        (
            (
                template_id,
                notice.label,
                sorted(map(rank_by_token.get, notice.tokens)),
                sorted(map(rank_by_token.get, notice.required)),
                max(math.ceil(threshold * len(notice.tokens) - 1e-9), 1),
            )
            for template_id, notice in enumerate(notices)
        ),
        "template INT, label STRING, wanted ARRAY<INT>, required ARRAY<INT>, needed INT",
    )
    ranks = create_local_table(spark, rank_by_token.items(), "token STRING, rank INT")
    blocks = (
        tokens.join(F.broadcast(ranks), "token")
        .select("row", "word", "rank")
        .repartition("row")
        .groupBy("row", "word")
        .agg(F.sort_array(F.collect_list("rank")).alias("held"))
    )
    overlap = F.size(F.array_intersect("held", "wanted"))
    return (
        _find_candidate_pairs(blocks, templates)
        .join(F.broadcast(templates), "template")
        .where(
            (overlap >= F.col("needed"))
            & (F.size(F.array_except("required", "held")) == 0)
        )
        .select(
            "row", "word", "label", (overlap / F.size("wanted")).alias("containment")
        )
    )


def _rank_tokens_by_frequency(
    tokens: DataFrame, notices: Sequence[NoticeTemplate]
) -> dict[str, int]:
    """Rank template tokens by the number of blocks that contain them, rarest first."""
    block_counts = dict(tokens.groupBy("token").count().collect())
    vocabulary = frozenset().union(*(notice.tokens for notice in notices))
    sorted_tokens = sorted(
        vocabulary, key=lambda token: (block_counts.get(token, 0), token)
    )
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def _find_candidate_pairs(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the prefix, length and positional filters.

    `rest` is the length of the suffix starting at a token. The token belongs to the prefix if that
    suffix is long enough to reach the minimum overlap.
    """
    min_overlap = F.col("needed")
    prefixes = (
        templates.select("*", F.posexplode("wanted").alias("place", "rank"))
        .select(
            "template",
            "needed",
            "rank",
            (F.size("wanted") - F.col("place")).alias("rest"),
        )
        .where(F.col("rest") >= min_overlap)
    )
    block_suffix_length = F.size("held") - F.col("place")
    max_remaining_overlap = F.min(F.least(block_suffix_length, "rest")) - 1
    return (
        blocks.select("*", F.posexplode("held").alias("place", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .where((F.size("held") >= min_overlap) & (block_suffix_length >= min_overlap))
        .groupBy("row", "word", "held", "template", "needed")
        .agg((F.count("*") + max_remaining_overlap).alias("reachable"))
        .where(F.col("reachable") >= min_overlap)
        .select("row", "word", "held", "template")
    )
