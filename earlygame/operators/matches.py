"""Match labels, filters, joins and win counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import any_of

# Ids that differ only in this many low bits are grouped into one range.
ID_RANGE_BITS = 24
MAX_ID_RANGES = 32


def labels(match_results: DataFrame) -> DataFrame:
    """Return each match's label: 1 for a Radiant win, 0 for a Dire win, null if unknown."""
    return match_results.select(
        "match_id", F.col("radiant_win").cast("int").alias("label")
    )


def filter_decided(match_results: DataFrame) -> DataFrame:
    """Filter to matches with a recorded winner."""
    return match_results.where(F.col("radiant_win").isNotNull())


def left_join_to_matches(
    match_results: DataFrame, facts: DataFrame, zero_fill_cols: list[str]
) -> DataFrame:
    """Left join per-match facts to all match ids, filling nulls in `zero_fill_cols` with 0."""
    return (
        match_results.select("match_id")
        .join(facts, "match_id", "left")
        .fillna(0, zero_fill_cols)
    )


def semi_join_matches(df: DataFrame, target_matches: DataFrame) -> DataFrame:
    """Semi join a large materialized table to a smaller materialized one on match_id.

    Recent matches have nearby ids. If the target ids fall into a few ranges, those ranges are
    pushed down as a filter so that the scan can skip most of the table.
    """
    id_ranges = (
        target_matches.groupBy(F.shiftright("match_id", ID_RANGE_BITS))
        .agg(F.min("match_id").alias("lowest"), F.max("match_id").alias("highest"))
        .take(MAX_ID_RANGES + 1)
    )
    if 0 < len(id_ranges) <= MAX_ID_RANGES:
        df = df.where(
            any_of(F.col("match_id").between(r.lowest, r.highest) for r in id_ranges)
        )
    return df.join(target_matches, "match_id", "left_semi")


def win_counts_by_side(match_results: DataFrame, *keys: Column | str) -> DataFrame:
    """Count matches and each side's wins per key. The win rate excludes undecided matches."""
    radiant_win = F.col("radiant_win")
    return match_results.groupBy(*keys).agg(
        F.count("*").alias("matches"),
        F.count_if(radiant_win).alias("radiant_wins"),
        F.count_if(~radiant_win).alias("dire_wins"),
        F.count_if(radiant_win.isNull()).alias("undecided"),
        F.try_divide(F.count_if(radiant_win), F.count(radiant_win)).alias(
            "radiant_win_rate"
        ),
    )


def radiant_win_rates(matches: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the match count, Radiant wins and win rate per key. Expects decided matches."""
    return win_counts_by_side(matches, *keys).drop("dire_wins", "undecided")
