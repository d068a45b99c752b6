"""Draft features and win statistics for heroes, hero pairs and hero sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, record
from earlygame.functions.dates import is_valid_unix_time, utc_date, week_start
from earlygame.functions.names import join_with_underscores
from earlygame.functions.sides import is_radiant, side_won
from earlygame.game import SIDES
from earlygame.operators.matches import filter_decided
from earlygame.operators.players import known_hero_picks
from earlygame.sources.storage import (
    checkpointed,
    collect_bounded,
    create_local_table,
    scratch_table,
)

# Each hero becomes two model features, which limits the practical size of the hero table.
MAX_HEROES = 2_000


@dataclass(frozen=True)
class HeroChart:
    """Hero lookup table, sorted by id, that defines the layout of the draft features."""

    ids: tuple[int, ...]
    names: tuple[str, ...]

    @classmethod
    def of(cls, heroes: DataFrame) -> "HeroChart":
        """Collect the hero table to the driver, enforcing the `MAX_HEROES` limit."""
        names_df = heroes.select(
            "hero_id", join_with_underscores(F.col("localized_name")).alias("name")
        )
        rows = sorted(collect_bounded(names_df, MAX_HEROES, "heroes"))
        return cls(tuple(row.hero_id for row in rows), tuple(row.name for row in rows))

    @property
    def pick_names(self) -> tuple[str, ...]:
        """Names of the draft features: every hero for Radiant, then every hero for Dire."""
        return tuple(f"{name}_{side}" for side in SIDES for name in self.names)

    def picks(self, players: DataFrame) -> DataFrame:
        """Return the sorted indices of the non-zero draft features for each match that has any."""
        hero_index_df = create_local_table(
            players.sparkSession, enumerate(self.ids), "rank INT, hero_id BIGINT"
        )
        feature_index = F.col("rank") + F.when(is_radiant(), 0).otherwise(len(self.ids))
        return (
            players.join(F.broadcast(hero_index_df), "hero_id")
            .groupBy("match_id")
            .agg(F.sort_array(F.collect_set(feature_index)).alias("picks"))
        )


def rank_unpicked_heroes(
    drafts: DataFrame, hero_chart: HeroChart, weights: Sequence[float], top_k: int
) -> DataFrame:
    """Return, per match and side, the `top_k` unpicked heroes that would raise its odds the most.

    `weights` are a model's log-odds of a Radiant win per draft feature. A hero's gain is the same
    in every match, so heroes are ranked once, and each match only excludes those already picked.
    """
    num_heroes = len(hero_chart.ids)
    gains = {
        "radiant": weights[:num_heroes],
        "dire": [0.0 - weight for weight in weights[num_heroes:]],
    }
    picked_indices = F.transform("picks", lambda pick: pick % num_heroes)

    def top_unpicked(side: str) -> Column:
        ranking = F.lit(
            sorted(range(num_heroes), key=lambda index: -gains[side][index])
        )
        candidates = F.slice(ranking.cast("array<int>"), 1, F.size("picks") + top_k)
        return record(
            side=F.lit(side),
            free=F.slice(F.array_except(candidates, picked_indices), 1, top_k),
        )

    gains_df = create_local_table(
        drafts.sparkSession,
        [
            (side, *hero)
            for side in SIDES
            for hero in zip(range(num_heroes), hero_chart.ids, gains[side])
        ],
        "side STRING, rank INT, hero_id BIGINT, gain DOUBLE",
    )
    return (
        drafts.select("match_id", explode_structs(map(top_unpicked, SIDES)))
        .select("match_id", "side", F.posexplode("free").alias("place", "rank"))
        .join(F.broadcast(gains_df), ["side", "rank"])
        .select(
            "match_id", "side", (F.col("place") + 1).alias("choice"), "hero_id", "gain"
        )
    )


def decided_drafts(
    match_results: DataFrame, players: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Return each decided match with an array of its distinct picks, at most two per known hero."""
    return (
        known_hero_picks(players, heroes)
        .groupBy("match_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("hero_id", "radiant_player"))).alias(
                "draft"
            )
        )
        .join(filter_decided(match_results), "match_id")
    )


def win_rate_aggregates(count_alias: str, won: Column) -> list[Column]:
    """Return aggregate expressions for the row count, win count and win rate."""
    wins = F.count_if(won)
    return [
        F.count("*").alias(count_alias),
        wins.alias("wins"),
        (wins / F.count("*")).alias("win_rate"),
    ]


def hero_win_stats(drafts: DataFrame) -> DataFrame:
    """Compute picks, wins and win rate for each picked hero."""
    picks_df = drafts.select("radiant_win", F.inline("draft"))
    return picks_df.groupBy("hero_id").agg(*win_rate_aggregates("picks", side_won()))


def hero_pair_win_stats(drafts: DataFrame) -> DataFrame:
    """Compute games and wins of the lower-id hero in each hero pair, as allies and as opponents.

    The exploded pairs feed directly into a partial aggregate whose key cardinality is bounded by
    the hero table, so they are never shuffled.
    """
    subsequent_picks = F.slice("draft", F.col("pos") + 2, F.size("draft"))
    is_same_side = F.col("col.radiant_player") == F.col("other.radiant_player")
    won = F.col("col.radiant_player") == F.col("radiant_win")
    return (
        drafts.select("radiant_win", "draft", F.posexplode("draft"))
        .select("radiant_win", "col", F.explode(subsequent_picks).alias("other"))
        .where(F.col("col.hero_id") < F.col("other.hero_id"))
        .groupBy(
            F.col("col.hero_id").alias("hero_a"),
            F.col("other.hero_id").alias("hero_b"),
            F.when(is_same_side, "with").otherwise("against").alias("relation"),
        )
        .agg(*win_rate_aggregates("games", won))
    )


def weekly_hero_stats(drafts: DataFrame) -> DataFrame:
    """Compute picks, wins, pick share, rank and the previous week's picks per UTC week and hero."""
    start_time = F.col("start_time")
    week_window = Window.partitionBy("week_start")
    hero_window = Window.partitionBy("hero_id").orderBy(F.unix_date("week_start"))
    return (
        drafts.where(is_valid_unix_time(start_time))
        .select(
            week_start(utc_date(start_time)).alias("week_start"),
            "radiant_win",
            F.inline("draft"),
        )
        .groupBy("week_start", "hero_id")
        .agg(F.count("*").alias("picks"), F.count_if(side_won()).alias("wins"))
        .withColumns(
            {
                "pick_share": F.col("picks") / F.sum("picks").over(week_window),
                "pick_rank": F.rank().over(week_window.orderBy(F.desc("picks"))),
                "previous_picks": F.sum("picks").over(hero_window.rangeBetween(-7, -7)),
            }
        )
        .fillna(0, "previous_picks")
    )


def lineup_win_stats(drafts: DataFrame) -> DataFrame:
    """Count games and wins for each distinct non-empty lineup (one side's sorted hero ids)."""

    def build_lineup(radiant: bool) -> Column:
        side_picks = F.filter("draft", lambda pick: pick.radiant_player == radiant)
        return record(lineup=side_picks["hero_id"], won=F.col("radiant_win") == radiant)

    return (
        drafts.select(explode_structs([build_lineup(True), build_lineup(False)]))
        .groupBy("lineup")
        .agg(F.count("*").alias("lineups"), F.count_if("won").alias("wins"))
        .where(F.size("lineup") > 0)
    )


def frequent_itemsets(
    drafts: DataFrame,
    max_size: int = 5,
    min_lineups: int = 3,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Find frequent sets of two to `max_size` heroes.

    A set is frequent if it occurs in at least `min_lineups` lineups and in at least
    1 / `support_divisor` of all lineups. Sets grow one hero at a time, and only frequent ones are
    extended (Apriori pruning), which avoids enumerating rare combinations. Counts are
    pre-aggregated before each shuffle.
    """
    lineups_df = checkpointed(lineup_win_stats(drafts))
    total_lineups = lineups_df.agg(F.sum("lineups")).first()[0] or 0
    has_min_support = (F.col("lineups") >= min_lineups) & (
        F.col("lineups") * support_divisor >= total_lineups
    )
    prefixes_df = lineups_df.withColumn("heroes", F.array().cast("array<bigint>"))
    levels = []
    for _ in range(max_size):
        candidates_df = prefixes_df.select("*", F.posexplode("lineup")).select(
            F.array_append("heroes", F.col("col")).alias("heroes"),
            F.slice("lineup", F.col("pos") + 2, F.size("lineup")).alias("lineup"),
            "lineups",
            "wins",
        )
        sums = [F.sum(name).alias(name) for name in ("lineups", "wins")]
        levels.append(
            scratch_table(
                candidates_df.groupBy("heroes").agg(*sums).where(has_min_support)
            )
        )
        prefixes_df = candidates_df.join(
            levels[-1].select("heroes"), "heroes", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels).where(F.size("heroes") >= 2)
