"""Transformations for team fights and first blood events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions.columns import flag, record
from earlygame.game import (
    CUTOFF_SECONDS,
    EVENT_SIDE_BOUNDARY,
    FIRST_BLOOD_EVENT,
    SIDE_BOUNDARY,
    SLOTS,
)
from earlygame.operators.clock import with_running_max
from earlygame.operators.paging import with_running_totals
from earlygame.sources.storage import scratch_table

ROWS_PER_FIGHT = len(SLOTS)
# Each bucket covers 2 ** 18 consecutive fight log rows, which bounds the window partition size.
BUCKET_BITS = 18
DEATH_COLUMNS = ["radiant_net_death_count", "dire_net_death_count"]
FIRST_BLOOD_COLUMNS = ["radiant_firstblood", "dire_firstblood"]


def distinct_fights(teamfights: DataFrame) -> DataFrame:
    """Drop fights with a null start or end time and deduplicate the rest."""
    return teamfights.where(
        "fight_start IS NOT NULL AND fight_end IS NOT NULL"
    ).distinct()


def early_fight_counts(
    teamfights: DataFrame, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Count fights that ended strictly before the cutoff per match, omitting matches with none."""
    early_fights = distinct_fights(teamfights.where(F.col("fight_end") < cutoff))
    return early_fights.groupBy("match_id").agg(F.count("*").alias("fight_count"))


def first_fight_rows(
    teamfight_players: DataFrame,
    fight_counts: DataFrame,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Return the player rows of each match's first `fight_count` fights.

    The log has no fight key: a fight is ten consecutive rows of its match in row_ord order. Ranking
    a whole match would put a hot match id into one task, so rows are first counted per bucket (the
    `page` column). The running count determines how many rows to take from each bucket, and only
    buckets that contribute rows are ranked.
    """
    bucketed = teamfight_players.withColumn(
        "page", F.shiftright("row_ord", bucket_bits)
    )
    running_count = F.sum("count").over(Window.partitionBy("match_id").orderBy("page"))
    row_limit = F.col("fight_count") * ROWS_PER_FIGHT - (running_count - F.col("count"))
    bucket_limits = (
        bucketed.groupBy("match_id", "page")
        .count()
        .join(fight_counts, "match_id")
        .select("match_id", "page", row_limit.alias("wanted"))
        .where("wanted > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy("match_id", "page").orderBy("row_ord")
    )
    return (
        bucketed.join(bucket_limits, ["match_id", "page"])
        .withColumn("place", row_number)
        .where("place <= wanted")
        .select(*teamfight_players.columns)
    )


def early_fight_deaths(
    teamfights: DataFrame, teamfight_players: DataFrame, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return the early fight count and each side's deaths for every match with early fights.

    Deaths are null if unknown. A row whose slot equals `SIDE_BOUNDARY` counts for neither side.
    """
    counts = early_fight_counts(teamfights, cutoff)
    slot = F.col("player_slot")
    side_filters = zip((slot < SIDE_BOUNDARY, slot > SIDE_BOUNDARY), DEATH_COLUMNS)
    deaths = (
        first_fight_rows(teamfight_players, counts)
        .groupBy("match_id")
        .agg(
            *(
                F.sum(F.when(is_side, F.col("deaths"))).alias(name)
                for is_side, name in side_filters
            )
        )
    )
    return counts.join(deaths, "match_id", "left")


def assign_fight_keys(
    teamfights: DataFrame, teamfight_players: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Match player rows to fights by position, adding the fight number, times and a status.

    Positional matching is unreliable if a match does not have ten rows per fight ('bad_count') or
    its fights overlap or lack a start time ('bad_order'). Rows and fights are both numbered in
    buckets, and the status is joined on match and bucket, so a hot match id does not cause skew.
    """
    fights = scratch_table(_number_fights(teamfights))
    bucket = F.shiftright("row_ord", bucket_bits)
    bucket_counts = scratch_table(
        teamfight_players.groupBy("match_id", bucket.alias("page")).count()
    )
    statuses = bucket_counts.select("match_id", "page").join(
        _validate_fight_log(fights, bucket_counts), "match_id"
    )
    return (
        with_running_totals(
            teamfight_players, "match_id", bucket, ["row_ord"], place=F.lit(1)
        )
        .join(statuses, ["match_id", "page"])
        .withColumn("fight_no", F.expr(f"(place - 1) div {ROWS_PER_FIGHT} + 1"))
        .join(fights, ["match_id", "fight_no"], "left")
        .select(
            *teamfight_players.columns, "fight_no", "fight_start", "fight_end", "status"
        )
    )


def _number_fights(teamfights: DataFrame) -> DataFrame:
    order_by = [F.asc_nulls_last("fight_start"), F.asc_nulls_last("fight_end")]
    minute = F.floor(F.coalesce("fight_start", F.lit(2**32)) / 60)
    fights = teamfights.distinct()
    return with_running_totals(
        fights, "match_id", minute, order_by, fight_no=F.lit(1)
    ).drop("page")


def _validate_fight_log(fights: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    previous_fights = fights.selectExpr(
        "match_id", "fight_no + 1 AS fight_no", "fight_end AS last_end"
    )
    is_bad_order = F.expr("fight_start IS NULL OR fight_start < last_end")
    fight_stats = (
        fights.join(previous_fights, ["match_id", "fight_no"], "left")
        .groupBy("match_id")
        .agg(F.count("*").alias("fights"), F.bool_or(is_bad_order).alias("misplaced"))
    )
    is_bad_count = F.col("lines") != F.zeroifnull("fights") * ROWS_PER_FIGHT
    status = (
        F.when(is_bad_count, "bad_count")
        .when(F.col("misplaced"), "bad_order")
        .otherwise("ok")
    )
    row_counts = bucket_counts.groupBy("match_id").agg(F.sum("count").alias("lines"))
    return row_counts.join(fight_stats, "match_id", "left").select(
        "match_id", status.alias("status")
    )


def gold_swings(teamfights: DataFrame, gold_leads: DataFrame) -> DataFrame:
    """Compute the gold lead change from the last sample before each fight to the first after it.

    This is an as-of join in both directions. To avoid a many-to-many join of fights and samples,
    the distinct start and end times are unioned with the samples and a window finds the nearest
    sample to each. That leaves at most two rows per second of a match, however many fights it has.
    """
    fights = distinct_fights(teamfights)
    fight_times = fights.select(
        "match_id", F.explode(F.array("fight_start", "fight_end")).alias("times")
    ).distinct()
    timeline = gold_leads.unionByName(fight_times, allowMissingColumns=True)
    sample = F.when(F.col("lead").isNotNull(), F.struct("times", "lead"))

    def find_nearest_sample(
        output_col: str, time_col: str, backwards: bool
    ) -> DataFrame:
        filled = with_running_max(
            timeline, {output_col: sample}, inclusive=True, backwards=backwards
        )
        return filled.where("lead IS NULL").select(
            "match_id", F.col("times").alias(time_col), output_col
        )

    return (
        fights.join(
            find_nearest_sample("before", "fight_start", False),
            ["match_id", "fight_start"],
        )
        .join(
            find_nearest_sample("after", "fight_end", True), ["match_id", "fight_end"]
        )
        .select(
            "match_id",
            "fight_start",
            "fight_end",
            F.col("before.times").alias("times_before"),
            F.col("after.times").alias("times_after"),
            (F.col("after.lead") - F.col("before.lead")).alias("gold_swing"),
        )
    )


def first_blood_events(objectives: DataFrame) -> DataFrame:
    """Filter objectives to first blood events."""
    return objectives.where(F.col("subtype") == FIRST_BLOOD_EVENT)


def earliest_first_blood(
    objectives: DataFrame, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return each match's earliest first blood event at or before the cutoff, if any.

    Ties on event time are broken by lowest slot, nulls last. Also supports streaming DataFrames.
    """
    slot = F.col("slot")
    sort_key = record(event_time=F.col("event_time"), unknown=slot.isNull(), slot=slot)
    return (
        first_blood_events(objectives)
        .where(F.col("event_time") <= cutoff)
        .groupBy("match_id")
        .agg(F.min(sort_key).alias("first"))
        .select("match_id", "first.event_time", "first.slot")
        .withColumn("radiant_firstblood", flag(slot < EVENT_SIDE_BOUNDARY))
        .withColumn("dire_firstblood", flag(slot >= EVENT_SIDE_BOUNDARY))
    )
