"""Hero balance jobs: pick rates, win rates, hero combinations and player counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.game import GOLD_COLUMNS, SAMPLE_INTERVAL_SECONDS, SLOTS
from earlygame.models import neighbours
from earlygame.operators import drafts, samples
from earlygame.operators.features import feature_set
from earlygame.operators.matches import filter_decided
from earlygame.operators.players import filter_identified_accounts
from earlygame.sources.logs import MatchLogs

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of percentile_approx is at most about 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
# A sketch with 2 ** 14 entries keeps the standard error of distinct counts below 1%.
SKETCH_BITS = 14
DRAFT_SKIPS = 3


def _decided_drafts(logs: MatchLogs) -> DataFrame:
    return drafts.decided_drafts(logs.match_results, logs.players, logs.heroes)


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's picks, wins, pick and win rates, and z-score against a 50% win rate."""
    logs = MatchLogs(spark, data_dir)
    match_count = filter_decided(logs.match_results).agg(F.count("*")).scalar()
    picks, wins = F.col("picks"), F.col("wins")
    return (
        logs.heroes.join(
            drafts.hero_win_stats(_decided_drafts(logs)), "hero_id", "left"
        )
        .fillna(0, ["picks", "wins"])
        .select(
            "hero_id",
            "localized_name",
            picks,
            wins,
            F.try_divide(picks, match_count).alias("pick_rate"),
            "win_rate",
            F.try_divide(2 * wins - picks, F.sqrt(picks)).alias("z_score"),
        )
    )


def hero_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return synergies and counters: each hero's win rate with and against each higher hero id."""
    return drafts.hero_pair_win_stats(_decided_drafts(MatchLogs(spark, data_dir)))


def weekly_hero_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's picks, wins, pick share, rank and previous-week picks per UTC week."""
    return drafts.weekly_hero_stats(_decided_drafts(MatchLogs(spark, data_dir)))


def frequent_hero_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates for itemsets of 2-5 heroes with support of at least 3 lineups and 0.1%."""
    return drafts.frequent_itemsets(_decided_drafts(MatchLogs(spark, data_dir))).select(
        F.array_join(F.col("heroes").cast("array<string>"), ",").alias("hero_set"),
        F.size("heroes").alias("set_size"),
        "lineups",
        "wins",
        (F.col("wins") / F.col("lineups")).alias("win_rate"),
    )


def approx_accounts_per_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct non-anonymous accounts that play each hero."""
    logs = MatchLogs(spark, data_dir)
    account_count = F.theta_sketch_estimate(
        F.theta_sketch_agg("account_id", SKETCH_BITS)
    )
    estimates = (
        filter_identified_accounts(logs.players)
        .groupBy("hero_id")
        .agg(account_count.alias("accounts"))
    )
    return (
        logs.heroes.select("hero_id")
        .join(estimates, "hero_id", "left")
        .fillna(0, "accounts")
    )


def approx_hero_gold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate gold percentiles and exact sample counts per hero and game minute."""
    logs = MatchLogs(spark, data_dir)
    slot = F.col("player_slot")
    heroes_by_slot = (
        logs.players.join(logs.heroes, "hero_id", "left_semi")
        .groupBy("match_id")
        .agg(
            *(
                F.max(F.when(slot == s, F.col("hero_id"))).alias(f"hero_{s}")
                for s in SLOTS
            )
        )
    )
    gold_samples = (
        samples.deduplicate_samples(logs.player_time.where("times >= 0"), GOLD_COLUMNS)
        .join(heroes_by_slot, "match_id")
        .withColumn(
            "game_minute", F.floor(F.col("times") / SAMPLE_INTERVAL_SECONDS).cast("int")
        )
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        samples.unpivot_by_slot(
            gold_samples, ["game_minute"], hero_id="hero_{}", gold="gold_t_{}"
        )
        .dropna()
        .groupBy("hero_id", "game_minute")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("gold", probabilities, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns(
            {f"p{percent}": F.col("found")[i] for i, percent in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def approx_similar_drafts(
    spark: SparkSession,
    data_dir: str,
    k: int = neighbours.NEIGHBOURS,
    max_skips: int = DRAFT_SKIPS,
) -> DataFrame:
    """Return the `k` approximate nearest neighbours by draft for each match that has picks."""
    draft_features = feature_set(MatchLogs(spark, data_dir), "features_draft").where(
        "size(picks) > 0"
    )
    return neighbours.similar_drafts(draft_features.rows, k, max_skips)
