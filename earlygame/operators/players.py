"""Player slots, hero picks and accounts from the players table, which may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.functions.names import close_id_gap
from earlygame.functions.sides import is_radiant
from earlygame.game import ANONYMOUS_ACCOUNT

# A null in these columns means no account, no hero or a count of zero.
ZERO_IF_MISSING = [
    "account_id",
    "hero_id",
    "kills",
    "deaths",
    "assists",
    "action_count",
]


def with_side(players: DataFrame) -> DataFrame:
    """Add radiant_player, which is true for Radiant player slots."""
    return players.withColumn("radiant_player", is_radiant())


def seats(players: DataFrame) -> DataFrame:
    """Return one row per match and player slot with its hero and side."""
    return with_side(players.select("match_id", "player_slot", "hero_id").distinct())


def filter_identified_accounts(players: DataFrame) -> DataFrame:
    """Drop rows with an anonymous or null account id."""
    return players.where(F.col("account_id") != ANONYMOUS_ACCOUNT)


def known_hero_picks(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return the match, side and hero of every row whose hero is in `heroes`, keeping duplicates."""
    matched_players = players.join(heroes.select("hero_id"), "hero_id", "left_semi")
    return with_side(matched_players).select("match_id", "radiant_player", "hero_id")


def corrected_heroes(heroes: DataFrame) -> DataFrame:
    """Remap the ids in the hero table so that they are contiguous."""
    return heroes.withColumn("hero_id", close_id_gap(F.col("hero_id")))


def clean_players(players: DataFrame, corrected_hero_lookup: DataFrame) -> DataFrame:
    """Fill nulls with 0, deduplicate by match and slot, remap hero ids, add hero name and side."""
    deduplicated = players.fillna(0, ZERO_IF_MISSING).dropDuplicates(
        ["match_id", "player_slot"]
    )
    return (
        with_side(deduplicated)
        .withColumn("hero_id", close_id_gap(F.col("hero_id")))
        .join(corrected_hero_lookup, "hero_id", "left")
        .select(
            "match_id",
            "player_slot",
            "account_id",
            "hero_id",
            "localized_name",
            "radiant_player",
            "kills",
            "deaths",
            "assists",
            "action_count",
        )
    )


def first_player_rows(players: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` distinct rows, ordered by match id and player slot.

    These rows fall within the `limit` lowest match ids, so only those matches are deduplicated.
    """
    match_ids = players.select("match_id").distinct().orderBy("match_id").limit(limit)
    return (
        players.join(F.broadcast(match_ids), "match_id", "left_semi")
        .distinct()
        .orderBy("match_id", "player_slot")
        .limit(limit)
    )
