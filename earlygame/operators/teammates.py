"""Repeated teammate pairs and the connected components they form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import record
from earlygame.functions.sides import on_side
from earlygame.game import SIDES, SLOTS
from earlygame.operators.graphs import connected_components, aggregate_for_skew_join
from earlygame.operators.players import filter_identified_accounts, with_side
from earlygame.sources.storage import checkpointed

MIN_SHARED_MATCHES = 2
# A match id with more non-standard slots than this is a hot key made up of orphaned log rows,
# with too many pairs to enumerate.
MAX_EXTRA_PLAYERS = 10
_PAIR_KEYS = ["account_a", "account_b"]


def repeated_teammates(players: DataFrame) -> DataFrame:
    """Return pairs of identified accounts that were teammates at least twice, with match counts.

    A side normally has five players, so a match yields few pairs. Pairs are not enumerated for
    oversized matches; only candidate pairs that could reach the threshold are looked up in them.
    """
    identified_players = with_side(filter_identified_accounts(players))
    oversized_matches = checkpointed(
        identified_players.where(~F.col("player_slot").isin(*SLOTS))
        .groupBy("match_id")
        .agg(F.count_distinct("player_slot").alias("strays"))
        .where(F.col("strays") > MAX_EXTRA_PLAYERS)
    )
    if oversized_matches.isEmpty():
        pair_counts = _pairs_in_small_matches(identified_players)
    else:
        small_match_pairs = _pairs_in_small_matches(
            identified_players.join(oversized_matches, "match_id", "left_anti")
        )
        pair_counts = _add_oversized_match_pairs(
            small_match_pairs,
            identified_players.join(oversized_matches, "match_id", "left_semi"),
        )
    return pair_counts.where(F.col("matches") >= MIN_SHARED_MATCHES)


def _pairs_in_small_matches(players: DataFrame) -> DataFrame:
    def collect_accounts(side: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(on_side(side), F.col("account_id")))
        ).alias(side)

    def build_pairs(side: str) -> Column:
        def pair_with_remaining(first: Column, index: Column) -> Column:
            remaining = F.slice(side, index + 2, F.size(side))
            return F.transform(
                remaining, lambda second: record(account_a=first, account_b=second)
            )

        return F.flatten(F.transform(side, pair_with_remaining))

    return (
        players.groupBy("match_id")
        .agg(*map(collect_accounts, SIDES))
        .select(F.inline(F.array_union(*map(build_pairs, SIDES))))
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("matches"))
    )


def _add_oversized_match_pairs(pair_counts: DataFrame, players: DataFrame) -> DataFrame:
    """Add oversized matches to the pair counts.

    Candidates are the existing pairs plus those that share a side in two or more oversized matches.
    """
    memberships = checkpointed(
        players.select("account_id", F.struct("match_id", "radiant_player")).distinct()
    )
    match_pairs = (
        memberships.toDF("account_id", "one")
        .join(memberships.toDF("account_id", "other"), "account_id")
        .where("one.match_id < other.match_id")
    )
    candidate_pairs = (
        match_pairs.toDF("account_a", "one", "other")
        .join(match_pairs.toDF("account_b", "one", "other"), ["one", "other"])
        .where("account_a < account_b")
    )
    oversized_counts = (
        pair_counts.select(*_PAIR_KEYS)
        .union(candidate_pairs.select(*_PAIR_KEYS))
        .distinct()
        .join(memberships.toDF("account_a", "crowd"), "account_a")
        .join(memberships.toDF("account_b", "crowd"), ["account_b", "crowd"])
        .groupBy(*_PAIR_KEYS)
        .agg(F.count_distinct("crowd.match_id").alias("matches"))
    )
    return (
        pair_counts.unionByName(oversized_counts)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("matches").alias("matches"))
    )


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Return each paired account with its connected component's id (lowest account id) and size."""
    members = connected_components(pairs.select(*_PAIR_KEYS)).toDF(
        "account_id", "group_id"
    )
    sizes = aggregate_for_skew_join(
        members, "group_id", (F.count("*") + 1).alias("group_size")
    )
    roots = sizes.selectExpr("group_id AS account_id", "group_id", "group_size")
    return roots.unionByName(members.join(sizes, "group_id"))
