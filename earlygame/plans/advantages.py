"""Empirical win rates for early-game advantages, computed without a model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, record
from earlygame.functions.sides import radiant_lead, side_won
from earlygame.game import (
    CUTOFF_SECONDS,
    DIRE_SLOTS,
    GOLD_COLUMNS,
    RADIANT_SLOTS,
    SAMPLE_INTERVAL_SECONDS,
    metric_columns,
)
from earlygame.operators import features, roles, samples
from earlygame.operators.drafts import win_rate_aggregates
from earlygame.operators.matches import filter_decided, radiant_win_rates
from earlygame.sources.logs import MatchLogs

LEAD_BAND = 500


def richest_player_win_rate(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Compute Radiant's win rate by whether its top peak gold by the cutoff beats Dire's (1/0)."""
    logs = MatchLogs(spark, data_dir)
    radiant_max, dire_max = (
        F.max(F.greatest(*metric_columns("gold", slots)))
        for slots in (RADIANT_SLOTS, DIRE_SLOTS)
    )
    comparisons = (
        samples.time_slice(logs.player_time, cutoff)
        .groupBy("match_id")
        .agg((radiant_max > dire_max).cast("int").alias("max_gold_comparison"))
        .dropna()
        .join(filter_decided(logs.match_results), "match_id")
    )
    return radiant_win_rates(comparisons, "max_gold_comparison")


def win_rate_by_gold_lead(
    spark: SparkSession,
    data_dir: str,
    time_range: int = CUTOFF_SECONDS,
    step: int = SAMPLE_INTERVAL_SECONDS,
    band: int = LEAD_BAND,
) -> DataFrame:
    """Compute Radiant's win rate by time mark and total peak gold lead, in bins of width `band`."""
    logs = MatchLogs(spark, data_dir)
    marks = samples.time_marks(time_range, step)
    lead = F.col("lead")
    leads = (
        samples.peak_wealth_at_marks(logs.player_time, marks, GOLD_COLUMNS)
        .select("time_mark", "match_id", radiant_lead("gold").alias("lead"))
        .where(lead.isNotNull())
        .join(filter_decided(logs.match_results), "match_id")
    )
    return radiant_win_rates(
        leads, "time_mark", (lead - F.pmod(lead, band)).alias("lead_band")
    )


def early_signal_win_rates(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Compute the win rate of the side holding each of five early advantages in decided matches."""
    logs = MatchLogs(spark, data_dir)
    blocks = [
        features.first_blood(logs, cutoff),
        features.fight_deaths(logs, cutoff),
        features.stacked_roles(logs, cutoff),
        features.gold_leads(logs, cutoff),
    ]
    measures = dict(measure for block in blocks for measure in block.measures)
    # Positive when Radiant has the advantage, negative when Dire does.
    margins = {
        "first_blood": measures["Radiant_Firstblood"] - measures["Dire_Firstblood"],
        "fewer_fight_deaths": measures["dire_net_death_count"]
        - measures["radiant_net_death_count"],
        "balanced_roles": measures["too_many_of_one_dire"]
        - measures["too_many_of_one_radiant"],
        "richest_player": 2 * measures["max_gold_comparison"] - 1,
        "richer_carry": measures["Radiant_lead"] - measures["Dire_lead"],
    }
    return (
        features.join_feature_blocks(filter_decided(logs.match_results), blocks)
        .select(
            "radiant_win", *(margin.alias(name) for name, margin in margins.items())
        )
        .agg(*map(_advantage_win_stats, margins))
        .select(explode_structs(margins))
        .withColumn("win_rate", F.try_divide("wins", "matches"))
    )


def _advantage_win_stats(advantage: str) -> Column:
    margin = F.col(advantage)
    return record(
        advantage=F.lit(advantage),
        matches=F.count_if(margin != 0),
        wins=F.count_if(F.when(F.col("radiant_win"), margin > 0).otherwise(margin < 0)),
    ).alias(advantage)


def role_gold_win_rates(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Compute player win rates by main role and whether peak gold is above the match mean."""
    logs = MatchLogs(spark, data_dir)
    peaks = samples.peak_wealth(logs.player_time, cutoff, GOLD_COLUMNS)
    return (
        roles.player_gold_vs_mean(
            roles.player_main_roles(logs.players, logs.role_weights), peaks
        )
        .dropna(subset=["role", "max_gold"])
        .join(filter_decided(logs.match_results), "match_id")
        .groupBy(
            "role", (F.col("max_gold_diff_from_match_mean") > 0).alias("above_mean")
        )
        .agg(
            *win_rate_aggregates("seats", side_won()),
            F.avg("max_gold").alias("mean_gold")
        )
    )
