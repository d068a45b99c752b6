"""Jobs that check model assumptions: valid logs, balanced labels and independent matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.operators import teammates, validation
from earlygame.operators.matches import win_counts_by_side
from earlygame.operators.players import filter_identified_accounts
from earlygame.sources.logs import MatchLogs


def validate_match_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and failed validation rule; valid matches produce no rows.

    Possible problems are no_result, bad_roster, unknown_hero, hero_twice, no_samples,
    conflicting_samples, counter_falls, fight_rows (not ten per fight) and first_blood_twice.
    """
    return validation.find_log_problems(MatchLogs(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per side. Accuracy is a suitable metric only if classes are roughly balanced."""
    return win_counts_by_side(MatchLogs(spark, data_dir).match_results)


def matches_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per identified account.

    Accounts with over 100 matches are flagged because they make many matches correlated.
    """
    return (
        filter_identified_accounts(MatchLogs(spark, data_dir).players)
        .groupBy("account_id")
        .agg(F.count_distinct("match_id").alias("matches"))
        .withColumn("over_100", F.col("matches") > 100)
    )


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that were teammates at least twice, with match counts."""
    return teammates.repeated_teammates(MatchLogs(spark, data_dir).players)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated teammates into connected components, labelled by their lowest account id."""
    return teammates.connected_groups(teammate_pairs(spark, data_dir))
