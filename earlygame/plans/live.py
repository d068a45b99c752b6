"""Jobs that backfill the live tables from stored logs.

Each job replays the logs in several batches and returns the stored table. When rerun with the same
`output_dir`, it resumes where it stopped and processes any new log files; it fails if previously
processed files have changed. To process logs as they arrive, pass a stream from
`feeds.read_file_stream` to the same functions in `earlygame.streaming.live_tables`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earlygame.game import CUTOFF_SECONDS
from earlygame.models.logistic import WinModel
from earlygame.operators.features import feature_set
from earlygame.plans.win_model import train_final_model
from earlygame.sources.arrivals import arrivals
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import (
    list_committed_tables,
    resolve_output_folder,
    scratch_table,
)
from earlygame.streaming import live_tables
from earlygame.streaming.feeds import replay_as_stream
from earlygame.streaming.growth_table import GrowthTable

# Game-time ranges, with the latest first so that subsequent batches contain late-arriving samples.
SAMPLE_BATCHES = ("times > 360", "times <= 180", "times > 180 AND times <= 360")


def stream_max_wealth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Incrementally update each match's max wealth up to the cutoff from a stream of samples."""
    folder = resolve_output_folder(spark, output_dir, "live-wealth")
    player_time = replay_as_stream(MatchLogs(spark, data_dir), "player_time", folder)
    return live_tables.peak_wealth(
        player_time, f"{folder}/max_wealth", cutoff
    ).catch_up()


def stream_first_blood(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Incrementally update each match's first blood, handling late and duplicate events."""
    folder = resolve_output_folder(spark, output_dir, "live-first-blood")
    objectives = replay_as_stream(MatchLogs(spark, data_dir), "objectives", folder)
    return live_tables.first_bloods(
        objectives, f"{folder}/first_blood", cutoff
    ).catch_up()


def stream_daily_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each side's win count per UTC day from a stream of results."""
    folder = resolve_output_folder(spark, output_dir, "live-balance")
    results = replay_as_stream(MatchLogs(spark, data_dir), "match_results", folder)
    return live_tables.daily_balance(results, f"{folder}/daily_balance").catch_up()


def stream_hero_win_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hero's win rate from separate streams of picks and results."""
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-heroes")
    players, results = (
        replay_as_stream(logs, table, folder) for table in ("players", "match_results")
    )
    win_stats = live_tables.hero_win_stats(
        players, results, logs.heroes, f"{folder}/hero_win_rates"
    )
    return win_stats.catch_up()


def stream_win_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a win probability for each match once its samples reach ten minutes.

    The final model is trained and saved before the stream first starts, and reused on restart.
    """
    logs = MatchLogs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-odds")
    if "model" not in list_committed_tables(spark, folder):
        train_final_model(spark, data_dir, folder)
    return live_tables.win_probabilities(
        replay_as_stream(logs, "player_time", folder),
        feature_set(logs, "features_draft").transform(scratch_table),
        WinModel.load(spark, f"{folder}/model"),
        f"{folder}/win_probability",
    ).catch_up()


def refresh_gold_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: Sequence[str] = SAMPLE_BATCHES,
) -> DataFrame:
    """Incrementally update gold growth from batches of samples, each defined by a SQL predicate."""
    folder = resolve_output_folder(spark, output_dir, "gold-growth")
    growth_table = GrowthTable(spark, folder)
    for arrival_id, samples in arrivals(
        MatchLogs(spark, data_dir), "player_time", folder
    ).items():
        for predicate in batches:
            growth_table.deliver(samples.where(predicate), f"{arrival_id} {predicate}")
    return growth_table.read()
