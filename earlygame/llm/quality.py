"""Flag texts that fail basic quality rules or are outliers within their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import record
from earlygame.llm.arrays import let
from earlygame.llm.corpus import WORD_PATTERN, text_or_empty, split_words
from earlygame.llm.robust_covariance import RobustCovariance
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_letters",
)
# Outlier detection features, limited to statistics that vary among ordinary texts so their scale can
# be estimated. The letter ratio captures symbols; distinct words relative to length capture repetition.
# Log and arcsine square root transforms make the counts and ratios approximately normal.
FEATURE_EXPRESSIONS = (
    "ln(n_words)",
    "ln(n_distinct_words)",
    "ln(word_chars / n_words)",
    "asin(sqrt(n_capitals / word_chars))",
    "asin(sqrt(n_letters / word_chars))",
)
# Standard error of a transformed ratio feature for a text of 10,000 characters.
_MIN_SCALE = 0.005
# A scope level is how many of these columns define the peer group: both, language only, or none.
_PEER_GROUP_COLUMNS = ("lang", "source")
_SCOPE_LEVELS = (2, 1, 0)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and `base_failed`, computed per row without a shuffle.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any trigram that occurs more than once. A text fails the basic rules if it has
    fewer than 50 words or more than half of them are repeated. Null or empty texts have all-zero
    statistics and therefore fail. Very long texts are processed in full, in near-linear time.
    """
    passthrough = PassthroughColumns(docs, "text")
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    word_chars = F.length(F.concat_ws("", words))
    counts = (
        F.size(words),
        word_chars,
        count_chars("[#*$%&|<>]"),
        F.size(lines) - F.size(F.array_distinct(lines)),
        let(words, _count_repeated_words),
        F.size(F.array_distinct(words)),
        count_chars(r"\p{Lu}"),
        word_chars - count_chars(r"[^\pL\pM\s]"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    text_stats = (
        passthrough.rows.withColumn("words", split_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumns(
            {name: count.cast("long") for name, count in zip(STATISTICS, counts)}
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )
    return passthrough.restore(text_stats, *STATISTICS, "base_failed")


def classify_quality(
    text_stats: DataFrame,
    level: float = 0.985,
    min_peers: int = 50,
    support: float = 0.6,
) -> DataFrame:
    """Add the robust Mahalanobis `distance` and a `kept` flag to the output of `add_text_statistics`.

    A text's peer group is all texts with the same language and source that pass the basic rules.
    Groups smaller than `min_peers` fall back to the language, then to the whole corpus. A text is
    kept if it lies within the ellipsoid that, by Chebyshev's inequality, covers a fraction `level`
    of peers under any distribution. This bound is used because valid texts are much more
    heavy-tailed than a normal distribution. Texts that fail the basic rules get a null distance and
    are rejected; texts without enough peers get a null distance and are kept.

    A null language or source is treated as its own value. Texts with identical features, including
    duplicate rows, are counted once so that heavy duplication cannot bias the estimate. The input is
    staged to disk once; drop `text` first if it is not needed in the result.
    """
    passthrough = PassthroughColumns(
        text_stats, "doc_id", "lang", "source", *STATISTICS, "base_failed"
    )
    is_valid = ~F.col("base_failed")
    features = {
        f"x{i}": F.when(is_valid, F.expr(formula))
        for i, formula in enumerate(FEATURE_EXPRESSIONS)
    }
    rows = stage_to_disk(passthrough.rows.withColumns(features))
    estimator = RobustCovariance(len(features), _MIN_SCALE, support)
    estimates = estimator.fit(
        stage_to_disk(_distinct_points_by_scope(rows.where(is_valid), list(features)))
    )
    estimates = stage_to_disk(estimates.where(F.col("points") >= min_peers))

    scored = rows.withColumn("nearest", F.lit(None).cast("double"))
    for scope_level in _SCOPE_LEVELS:
        scoped = scored.withColumn("scope", _scope_key(scope_level))
        scored = estimator.with_distance(scoped, estimates, by="doc_id").select(
            *rows.columns, F.coalesce("nearest", "distance").alias("nearest")
        )
    is_outlier = F.col("nearest") > len(features) / (1 - level)
    output_columns = {
        "distance": F.sqrt("nearest"),
        "kept": is_valid & ~is_outlier.eqNullSafe(True),
    }
    return passthrough.restore(scored.withColumns(output_columns), *output_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so duplicates are adjacent."""

    def build_trigram(index: Column) -> Column:
        return record(
            text=F.concat_ws(" ", words[index], words[index + 1], words[index + 2]),
            at=index,
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram["text"].isin(
                F.get(trigrams, index - 1)["text"], F.get(trigrams, index + 1)["text"]
            )

        starts = F.filter(trigrams, is_repeated)["at"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _scope_key(shared: int) -> Column:
    return F.to_json(F.slice(F.array(*_PEER_GROUP_COLUMNS), 1, shared))


def _distinct_points_by_scope(rows: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Return the distinct feature vectors in each scope, across all scope levels."""
    scopes = F.explode(F.array(*map(_scope_key, _SCOPE_LEVELS))).alias("scope")
    return rows.select(scopes, *feature_columns).distinct()
