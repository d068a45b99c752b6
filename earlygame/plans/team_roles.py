"""Team composition and per-role gold jobs based on the manually assigned role weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, pairwise_products, record
from earlygame.game import CUTOFF_SECONDS, GOLD_COLUMNS, WEIGHTED_ROLES, metric_columns
from earlygame.operators import roles, samples
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import checkpointed, resolve_output_folder, materialize


def load_role_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weight per hero and role, flagging main roles and whether weights sum to one."""
    return roles.unpivot_role_weights(MatchLogs(spark, data_dir).role_weights)


def derive_role_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Derive role weights from each hero's early last-hit rank within its side.

    Writes `derived_role_weights`, a drop-in replacement for the manual table, and returns both.
    """
    logs = MatchLogs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "role-weights")
    peak_last_hits = samples.peak_wealth(logs.player_time, cutoff, metric_columns("lh"))
    derived_weights = checkpointed(
        roles.role_weights_from_last_hits(logs.players, logs.heroes, peak_last_hits)
    )
    materialize(derived_weights.drop("seats"), f"{output_path}/derived_role_weights")
    role_structs = (
        record(role=F.lit(role), weight=F.col(role.lower())) for role in WEIGHTED_ROLES
    )
    manual_weights = roles.unpivot_role_weights(logs.role_weights).withColumnRenamed(
        "weight", "hand_weight"
    )
    return (
        derived_weights.select("hero_id", "seats", explode_structs(role_structs))
        .join(manual_weights, ["hero_id", "role"], "left")
        .select("hero_id", "role", "seats", "weight", "hand_weight")
    )


def player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player slot with its hero's main role."""
    logs = MatchLogs(spark, data_dir)
    return roles.player_main_roles(logs.players, logs.role_weights)


def role_composition_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum role weights per match and side, and add the carry x hard-support interaction term."""
    logs = MatchLogs(spark, data_dir)
    return roles.sum_role_weights(logs.players, logs.role_weights)


def role_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 45 pairwise products of each match's role sums as candidate features."""
    terms = pairwise_products(roles.ROLE_SUMS)
    products = (
        record(term=F.lit(term), product=value) for term, value in terms.items()
    )
    role_sums = role_composition_weighted(spark, data_dir)
    renamed_sums = role_sums.withColumnsRenamed(
        {name.lower(): name for name in roles.ROLE_SUMS}
    )
    return renamed_sums.select("match_id", explode_structs(products))


def role_check(
    spark: SparkSession, data_dir: str, limit: int = roles.STACKING_LIMIT
) -> DataFrame:
    """Flag sides with at least `limit` players (default three) in the same main role, per match."""
    return roles.role_stacking_flags(player_roles(spark, data_dir), limit)


def gold_vs_match_mean(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return each player slot's role, early peak gold and its difference from the match mean."""
    peak_gold = samples.peak_wealth(
        MatchLogs(spark, data_dir).player_time, cutoff, GOLD_COLUMNS
    )
    return roles.player_gold_vs_mean(player_roles(spark, data_dir), peak_gold)


def gold_leads(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Flag which side of each match has the richest player and the richer carry at the cutoff."""
    logs = MatchLogs(spark, data_dir)
    peak_gold = samples.peak_wealth(logs.player_time, cutoff, GOLD_COLUMNS)
    return roles.gold_comparisons(logs.players, logs.role_weights, peak_gold)
