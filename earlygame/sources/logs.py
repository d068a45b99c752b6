"""Schemas and readers for the raw match logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earlygame.game import WEALTH_COLUMNS, WEIGHTED_ROLES

SCHEMAS = {
    "match_results": (
        "match_id BIGINT, start_time BIGINT, duration INT, game_mode INT, radiant_win BOOLEAN"
    ),
    "match_files": "file_id BIGINT, received_at TIMESTAMP_NTZ, content STRING",
    "players": (
        "match_id BIGINT, account_id BIGINT, hero_id BIGINT, player_slot INT, "
        "kills INT, deaths INT, assists INT, action_count DOUBLE"
    ),
    "player_time": (
        "match_id BIGINT, times INT, "
        + ", ".join(f"{name} INT" for name in WEALTH_COLUMNS)
    ),
    "teamfights": "match_id BIGINT, fight_start INT, fight_end INT",
    "teamfight_players": "row_ord BIGINT, match_id BIGINT, player_slot INT, deaths INT, damage INT",
    "objectives": (
        "match_id BIGINT, event_key STRING, player1 INT, player2 INT, slot INT, "
        "subtype STRING, team INT, event_time INT, event_value INT"
    ),
    "heroes": "hero_id BIGINT, localized_name STRING",
    "role_weights": (
        "hero_id BIGINT, "
        + ", ".join(f"{role.lower()} DOUBLE" for role in WEIGHTED_ROLES)
    ),
    "index_pages": "fetch_id BIGINT, url STRING, html STRING",
    "hero_pages": "fetch_id BIGINT, url STRING, html STRING",
}


def table_path(log_dir: str, table_name: str) -> str:
    """Return the path of a log table, which may be a single Parquet file or a directory."""
    return f"{log_dir}/{table_name}.parquet"


def _table(table_name: str, doc: str) -> property:
    return property(lambda logs: logs.read(table_name), doc=doc)


@dataclass(frozen=True)
class MatchLogs:
    """A directory of raw logs. Tables load on access, so only those a job reads need to exist."""

    spark: SparkSession
    folder: str

    match_results = _table(
        "match_results", "One row per known match; the winner may be null."
    )
    match_files = _table(
        "match_files", "Later deliveries of results, one CSV text per row."
    )
    players = _table("players", "One row per match and seat, possibly repeated.")
    player_time = _table(
        "player_time", "One wide row per match and minute, possibly repeated."
    )
    teamfights = _table("teamfights", "One row per fight, possibly repeated.")
    teamfight_players = _table(
        "teamfight_players", "Ten rows per fight, in row_ord order."
    )
    objectives = _table("objectives", "One row per announced event, possibly repeated.")
    heroes = _table("heroes", "The hero chart.")
    role_weights = _table("role_weights", "Hand-made role shares per hero.")
    index_pages = _table(
        "index_pages", "Stored fetches of the web page that lists the heroes."
    )
    hero_pages = _table("hero_pages", "Stored fetches of each hero's web page.")

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            table_path(self.folder, table_name)
        )
