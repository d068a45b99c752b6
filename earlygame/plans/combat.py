"""Team fight and first blood jobs."""

from pyspark.sql import DataFrame, SparkSession

from earlygame.game import CUTOFF_SECONDS
from earlygame.operators import fights, samples
from earlygame.operators.matches import left_join_to_matches
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import resolve_output_folder, scratch_table, materialize


def early_fight_rows(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return the fight log rows for fights that ended before the cutoff."""
    logs = MatchLogs(spark, data_dir)
    counts = fights.early_fight_counts(logs.teamfights, cutoff)
    return fights.first_fight_rows(logs.teamfight_players, counts)


def key_fight_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a fight key to each fight log row and return all rows with their match's status.

    Rows of valid matches are written to `keyed_fight_log`, and the rest to `quarantine`.
    """
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "fight-log")
    keyed = scratch_table(
        fights.assign_fight_keys(logs.teamfights, logs.teamfight_players)
    )
    materialize(
        keyed.where("status = 'ok'").drop("status"), f"{folder}/keyed_fight_log"
    )
    materialize(keyed.where("status != 'ok'"), f"{folder}/quarantine")
    return keyed


def teamfight_deaths(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Count each match's fights that ended before the cutoff, and each side's deaths in them."""
    logs = MatchLogs(spark, data_dir)
    deaths = fights.early_fight_deaths(logs.teamfights, logs.teamfight_players, cutoff)
    return left_join_to_matches(
        logs.match_results, deaths, ["fight_count", *fights.DEATH_COLUMNS]
    )


def matches_without_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with no rows in the fight log, which were most likely abandoned."""
    logs = MatchLogs(spark, data_dir)
    fight_match_ids = logs.teamfight_players.select("match_id").distinct()
    without_fights = logs.match_results.join(fight_match_ids, "match_id", "left_anti")
    return without_fights.select("match_id", "duration", "radiant_win")


def first_blood(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return every match with the time and side of its first blood, if it came by the cutoff."""
    logs = MatchLogs(spark, data_dir)
    first_bloods = fights.earliest_first_blood(logs.objectives, cutoff).drop("slot")
    return left_join_to_matches(
        logs.match_results, first_bloods, fights.FIRST_BLOOD_COLUMNS
    )


def teamfight_gold_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in Radiant's gold lead between the complete samples around each fight."""
    logs = MatchLogs(spark, data_dir)
    return fights.gold_swings(
        logs.teamfights, samples.lead_series(logs.player_time, "gold")
    )
