"""Team role composition and per-role gold features.

Hero tables are joined without a hint: Spark broadcasts them when their measured size allows it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions.columns import (
    flag,
    nan_as_null,
    explode_structs,
    record,
    total,
)
from earlygame.functions.sides import has_player_slot, on_side, player_slot_bit
from earlygame.game import (
    DIRE_SLOTS,
    RADIANT_SLOTS,
    SIDES,
    SLOTS,
    WEIGHTED_ROLES,
    sample_column,
)
from earlygame.operators.pages import PageRoles
from earlygame.operators.players import seats

WEIGHT_SUM_TOLERANCE = 1e-6
# Minimum number of a side's players with the same main role that counts as role stacking.
STACKING_LIMIT = 3
# Added to the carry count to avoid division by zero when a side has no carry.
CARRY_OFFSET = 0.01

ROLE_SUMS = tuple(f"{role}_{side}" for side in SIDES for role in WEIGHTED_ROLES)
CARRY_SUPPORT = tuple(f"Carry_Support_{side}" for side in SIDES)
STACKING_FLAGS = tuple(f"too_many_of_one_{side}" for side in SIDES)


def _role_weight(role: str) -> Column:
    return F.coalesce(nan_as_null(role.lower()), F.lit(0.0))


def _main_role() -> Column:
    """Return a hero's highest-weighted role (the first on a tie), or null if it has no weights."""
    weights = {role: nan_as_null(role.lower()) for role in WEIGHTED_ROLES}
    max_weight = F.greatest(*weights.values())
    return F.coalesce(
        *(F.when(weight == max_weight, role) for role, weight in weights.items())
    )


def unpivot_role_weights(role_weights: DataFrame) -> DataFrame:
    """Unpivot to one row per hero and role, flagging the main role and whether weights sum to 1."""
    role_structs = (
        record(role=F.lit(role), role_ord=F.lit(position), weight=_role_weight(role))
        for position, role in enumerate(WEIGHTED_ROLES)
    )
    sums_to_one = (
        F.abs(total(map(_role_weight, WEIGHTED_ROLES)) - 1) <= WEIGHT_SUM_TOLERANCE
    )
    return role_weights.select(
        "hero_id",
        explode_structs(role_structs),
        _main_role().alias("main_role"),
        sums_to_one.alias("sums_to_one"),
    ).selectExpr(
        "hero_id",
        "role",
        "role_ord",
        "weight",
        "role <=> main_role AS is_major",
        "sums_to_one",
    )


def role_weights_from_last_hits(
    players: DataFrame, heroes: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Estimate role weights for each hero in `heroes` from its last-hit rank within its side.

    Farm priority runs from the carry down to the hard support, so players are assigned roles in
    descending order of peak last hits. Tied players split the roles they span equally. A side is
    included only if all five peaks are non-null. Each weight is the hero's mean share of that role,
    and `seats` is the number of picks included. A hero with no such picks has null weights.
    """

    def peak_last_hits(slots: tuple[int, ...]) -> Column:
        return F.array(*(sample_column("lh", slot) for slot in slots))

    side_peaks = F.when(
        F.col("radiant_player"), peak_last_hits(RADIANT_SLOTS)
    ).otherwise(peak_last_hits(DIRE_SLOTS))
    teammate_peaks = [F.col("side")[index] for index in range(len(RADIANT_SLOTS))]
    player_peak = F.col("side")[F.col("player_slot") % DIRE_SLOTS[0]]
    ranks = (
        seats(players.where(F.col("player_slot").isin(*SLOTS)))
        .join(peaks, "match_id")
        .withColumn("side", side_peaks)
        .select(
            "hero_id",
            total((peak > player_peak).cast("int") for peak in teammate_peaks).alias(
                "ahead"
            ),
            total((peak == player_peak).cast("int") for peak in teammate_peaks).alias(
                "tied"
            ),
        )
    )
    ahead, tied = F.col("ahead"), F.col("tied")
    # Scale by 60 so that a share split among up to five players is an integer and sums are exact.
    weights = (
        (F.avg(flag((ahead <= rank) & (rank < ahead + tied)) * 60 / tied) / 60).alias(
            role.lower()
        )
        for rank, role in enumerate(WEIGHTED_ROLES)
    )
    hero_weights = ranks.groupBy("hero_id").agg(F.count(tied).alias("seats"), *weights)
    return (
        heroes.select("hero_id")
        .join(hero_weights, "hero_id", "left")
        .fillna(0, "seats")
    )


def main_roles(role_weights: DataFrame) -> DataFrame:
    """Return each hero's highest-weighted role."""
    return role_weights.select("hero_id", _main_role().alias("role"))


def player_main_roles(players: DataFrame, role_weights: DataFrame) -> DataFrame:
    """Return each player slot with its hero's main role, or null if the role is unknown."""
    return (
        seats(players)
        .join(main_roles(role_weights), "hero_id", "left")
        .select("match_id", "player_slot", "hero_id", "radiant_player", "role")
    )


def sum_role_weights(players: DataFrame, role_weights: DataFrame) -> DataFrame:
    """Sum role weights per match and side, and add the carry * hard support interaction term."""
    weights = role_weights.select(
        "hero_id", *(_role_weight(r).alias(r) for r in WEIGHTED_ROLES)
    )
    sums = [
        F.coalesce(F.sum(F.when(on_side(side), F.col(role))), F.lit(0.0))
        for side in SIDES
        for role in WEIGHTED_ROLES
    ]
    interactions = {
        f"carry_support_{side}": F.col(f"carry_{side}") * F.col(f"hard_support_{side}")
        for side in SIDES
    }
    return (
        seats(players)
        .join(weights, "hero_id", "left")
        .groupBy("match_id")
        .agg(*(value.alias(name.lower()) for value, name in zip(sums, ROLE_SUMS)))
        .withColumns(interactions)
    )


def count_roles(players: DataFrame, roles: PageRoles) -> DataFrame:
    """Count heroes per role for each match, as one array per side in vocabulary order."""

    def role_counts(side: str) -> Column:
        conditions = (
            on_side(side) & F.array_contains("roles", role) for role in roles.vocabulary
        )
        return F.array(*map(F.count_if, conditions)).cast("array<bigint>").alias(side)

    with_roles = seats(players).join(roles.by_hero, "hero_id", "left")
    return with_roles.groupBy("match_id").agg(*map(role_counts, SIDES))


def supports_per_carry(roles: PageRoles, side: str) -> Column:
    """Return a side's support-to-carry ratio as an expression over the `count_roles` output."""

    def role_count(role: str) -> Column:
        return (
            F.col(side)[roles.vocabulary.index(role)]
            if role in roles.vocabulary
            else F.lit(0)
        )

    return role_count("Support") / (role_count("Carry") + CARRY_OFFSET)


def role_stacking_flags(
    player_roles: DataFrame, limit: int = STACKING_LIMIT
) -> DataFrame:
    """Flag, per match, each side that has `limit` or more players with the same main role."""

    def stacking_flag(side: str) -> Column:
        counts = (
            F.count_if(on_side(side) & (F.col("role") == role))
            for role in WEIGHTED_ROLES
        )
        return flag(F.greatest(*counts) >= limit)

    flags = (
        stacking_flag(side).alias(name) for side, name in zip(SIDES, STACKING_FLAGS)
    )
    return player_roles.groupBy("match_id").agg(*flags)


def player_gold_vs_mean(player_roles: DataFrame, peaks: DataFrame) -> DataFrame:
    """Add each player's peak gold and its difference from the match mean.

    The peaks stay in wide format, one row per match, so the join and the window share one shuffle.
    Only the ten sampled slots are included, which bounds the window partition size.
    """
    slot = F.col("player_slot")
    player_gold = F.coalesce(
        *(F.when(slot == s, F.col(sample_column("gold", s))) for s in SLOTS)
    )
    match_mean = F.avg("max_gold").over(Window.partitionBy("match_id"))
    return (
        player_roles.where(slot.isin(*SLOTS))
        .join(peaks, "match_id")
        .select(*player_roles.columns, player_gold.alias("max_gold"))
        .withColumn("max_gold_diff_from_match_mean", F.col("max_gold") - match_mean)
    )


def seat_masks(players: DataFrame, role_weights: DataFrame) -> DataFrame:
    """Build per-match bitmasks of the occupied slots and the slots whose main role is Carry."""
    carry_bit = F.when(F.col("role") == "Carry", player_slot_bit()).otherwise(0)
    return (
        players.join(main_roles(role_weights), "hero_id", "left")
        .where(F.col("player_slot").isin(*SLOTS))
        .groupBy("match_id")
        .agg(
            F.bit_or(player_slot_bit()).alias("filled_seats"),
            F.bit_or(carry_bit).alias("carry_seats"),
        )
    )


def gold_lead_conditions() -> dict[str, Column]:
    """Return conditions for Radiant's richest player and richest carry strictly leading Dire's.

    The expressions require the `seat_masks` and peak gold columns, and are null if either side has
    no player to compare.
    """

    def is_radiant_ahead(mask: str) -> Column:
        radiant_max, dire_max = (
            F.greatest(
                *(
                    F.when(has_player_slot(mask, s), F.col(sample_column("gold", s)))
                    for s in slots
                )
            )
            for slots in (RADIANT_SLOTS, DIRE_SLOTS)
        )
        return radiant_max > dire_max

    return {
        "best_ahead": is_radiant_ahead("filled_seats"),
        "carry_ahead": is_radiant_ahead("carry_seats"),
    }


def lead_flags() -> dict[str, Column]:
    """Return feature expressions derived from the `gold_lead_conditions` columns.

    MR and MD are interaction terms: `max_gold_comparison` times each side's carry lead flag.
    """
    richest_ahead = F.col("best_ahead").cast("int")
    carry_ahead = F.col("carry_ahead")
    return {
        "max_gold_comparison": richest_ahead,
        "Radiant_lead": flag(carry_ahead),
        "Dire_lead": flag(~carry_ahead),
        "MR": richest_ahead * flag(carry_ahead),
        "MD": richest_ahead * flag(~carry_ahead),
    }


def gold_comparisons(
    players: DataFrame, role_weights: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Compute `lead_flags` for every match that has both a roster and samples."""
    with_leads = (
        seat_masks(players, role_weights)
        .join(peaks, "match_id")
        .withColumns(gold_lead_conditions())
    )
    flags = (lead.alias(name.lower()) for name, lead in lead_flags().items())
    return with_leads.select("match_id", *flags)
