"""Data quality checks for the assumptions that the features make about the logs.

Each table is reduced to a per-match summary. The summaries are unioned and merged in a single
aggregation, which detects matches missing from some tables without a chain of outer joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.sides import player_slot_bit
from earlygame.game import WEALTH_COLUMNS, metric_columns
from earlygame.operators.clock import with_running_max
from earlygame.operators.fights import ROWS_PER_FIGHT, first_blood_events
from earlygame.sources.logs import MatchLogs

# Bitmask with exactly the ten standard player slots set.
FULL_ROSTER_MASK = 0b11111111110
MIN_SENTINEL = -(2**32)


def check_rosters(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each match's occupied-slot bitmask and flags for unknown or duplicate heroes."""
    return (
        players.groupBy("match_id", "hero_id")
        .agg(
            F.bit_or(player_slot_bit()).alias("seats"),
            (F.min("player_slot") != F.max("player_slot")).alias("shared"),
        )
        .join(heroes.select("hero_id", F.lit(True).alias("charted")), "hero_id", "left")
        .groupBy("match_id")
        .agg(
            F.bit_or("seats").alias("seats"),
            F.bool_or(F.isnull("charted")).alias("unknown_hero"),
            F.bool_or(F.col("charted") & F.col("shared")).alias("hero_twice"),
        )
    )


def check_samples(player_time: DataFrame) -> DataFrame:
    """Flag matches with conflicting rows for the same time, or a cumulative counter that decreases.

    No value exceeds its column's maximum, so a row equals the column-wise maxima if and only if
    their sums are equal. One extra aggregate therefore replaces a comparison of thirty columns.
    """
    row_sum = F.expr(
        " + ".join(f"coalesce({name}, {MIN_SENTINEL})" for name in WEALTH_COLUMNS)
    )
    counters = metric_columns("lh") + metric_columns("xp")
    counter_decreased = F.expr(
        " OR ".join(f"{name} < peak_{name}" for name in counters)
    )
    deduplicated = (
        player_time.groupBy("match_id", "times")
        .agg(
            F.min(row_sum).alias("lowest"),
            *(F.max(name).alias(name) for name in WEALTH_COLUMNS),
        )
        .withColumn("conflict", F.col("lowest") < row_sum)
    )
    peaks = {f"peak_{name}": F.col(name) for name in (*counters, "conflict")}
    return (
        with_running_max(deduplicated, peaks, inclusive=True)
        .groupBy("match_id")
        .agg(
            F.bool_or("peak_conflict").alias("conflict"),
            F.bool_or(counter_decreased).alias("falls"),
        )
    )


def _count_per_match(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("match_id").agg(F.count("*").alias(name))


def _validation_rules() -> dict[str, Column]:
    return {
        "no_result": F.isnull("listed"),
        "bad_roster": ~F.col("seats").eqNullSafe(FULL_ROSTER_MASK),
        "unknown_hero": F.col("unknown_hero"),
        "hero_twice": F.col("hero_twice"),
        "no_samples": F.isnull("conflict"),
        "conflicting_samples": F.col("conflict"),
        "counter_falls": F.col("falls"),
        "fight_rows": F.zeroifnull("fight_rows")
        != F.zeroifnull("fights") * ROWS_PER_FIGHT,
        "first_blood_twice": F.col("first_bloods") > 1,
    }


def find_log_problems(logs: MatchLogs) -> DataFrame:
    """Return one row per match and failed validation rule, covering match ids from all logs."""
    summaries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            logs.match_results.select("match_id", F.lit(True).alias("listed")),
            check_rosters(logs.players, logs.heroes),
            check_samples(logs.player_time),
            _count_per_match(logs.teamfights.distinct(), "fights"),
            _count_per_match(logs.teamfight_players, "fight_rows"),
            _count_per_match(
                first_blood_events(logs.objectives).distinct(), "first_bloods"
            ),
        ],
    )
    merged = summaries.groupBy("match_id").agg(
        *(F.max(name).alias(name) for name in summaries.columns[1:])
    )
    problems = F.array(
        *(
            F.when(condition, problem)
            for problem, condition in _validation_rules().items()
        )
    )
    return merged.select("match_id", F.explode(problems).alias("problem")).dropna(
        subset="problem"
    )
