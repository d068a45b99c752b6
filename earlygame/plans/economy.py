"""Jobs that track gold, last hits and experience over the course of a match."""

from pyspark.sql import DataFrame, SparkSession

from earlygame.game import (
    CUTOFF_SECONDS,
    GOLD_COLUMNS,
    IDLE_INCOME,
    SAMPLE_INTERVAL_SECONDS,
)
from earlygame.operators import samples
from earlygame.operators.matches import filter_decided
from earlygame.sources.logs import MatchLogs


def player_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the per-minute log and unpivot it to one row per match, time and player slot."""
    deduplicated = samples.deduplicate_samples(MatchLogs(spark, data_dir).player_time)
    return samples.unpivot_by_slot(
        deduplicated,
        ["match_id", "times"],
        gold="gold_t_{}",
        lh="lh_t_{}",
        xp="xp_t_{}",
    )


def max_wealth(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return each slot's peak gold, last hits and XP up to the cutoff, one row per match."""
    return samples.peak_wealth(MatchLogs(spark, data_dir).player_time, cutoff)


def long_player_gold(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return peak gold up to the cutoff in long format, sorted by match and player slot."""
    peaks = samples.peak_wealth(
        MatchLogs(spark, data_dir).player_time, cutoff, GOLD_COLUMNS
    )
    # The unpivot emits rows in slot order, so sorting the wide rows is enough.
    return samples.unpivot_by_slot(
        peaks.orderBy("match_id"), ["match_id"], max_gold="gold_t_{}"
    )


def gold_deltas(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return each player's gold change between a match's consecutive samples up to the cutoff.

    `kept` is false where the first slot's delta is negative or null; `gold_growth` excludes those
    rows by default.
    """
    deltas = samples.compute_gold_deltas(MatchLogs(spark, data_dir).player_time, cutoff)
    slot_deltas = samples.unpivot_by_slot(
        deltas, ["match_id", "times", "kept"], gold_delta="gold_t_{}"
    )
    return slot_deltas.select("match_id", "times", "player_slot", "gold_delta", "kept")


def gold_growth(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = CUTOFF_SECONDS,
    idle_income: int = IDLE_INCOME,
    all_steps: bool = False,
) -> DataFrame:
    """Compute the count, mean and stddev of each player's early gold deltas net of idle income."""
    player_time = MatchLogs(spark, data_dir).player_time
    statistics = samples.growth_statistics(player_time, cutoff, idle_income, all_steps)
    return samples.unpivot_growth_statistics(statistics)


def wealth_by_time_mark(
    spark: SparkSession,
    data_dir: str,
    time_range: int = CUTOFF_SECONDS,
    step: int = SAMPLE_INTERVAL_SECONDS,
) -> DataFrame:
    """Return each player's peak gold, last hits and XP as of each time mark."""
    marks = samples.time_marks(time_range, step)
    peaks = samples.peak_wealth_at_marks(MatchLogs(spark, data_dir).player_time, marks)
    return samples.unpivot_by_slot(
        peaks,
        ["time_mark", "match_id"],
        max_gold="gold_t_{}",
        max_lh="lh_t_{}",
        max_xp="xp_t_{}",
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decided match's XP lead change count, winner's largest deficit and `settled_at`.

    `settled_at` is the time of the sample from which the winner stays ahead, or null if the winner
    is not ahead in the last sample.
    """
    logs = MatchLogs(spark, data_dir)
    leads = samples.lead_series(logs.player_time, "xp")
    return samples.lead_change_stats(leads, filter_decided(logs.match_results))
