"""Gold, last hits and experience from the per-minute log.

The log is the largest table and may be heavily skewed on match id, so every operator starts with
an aggregation that supports map-side combining. Window functions run only afterwards, when a match
has at most one row per second of game time. Data stays in wide format until the last step, so a
shuffle moves one row per sample instead of ten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, record
from earlygame.functions.sides import radiant_lead
from earlygame.game import (
    CUTOFF_SECONDS,
    GOLD_COLUMNS,
    IDLE_INCOME,
    SAMPLE_INTERVAL_SECONDS,
    SLOTS,
    WEALTH_COLUMNS,
    metric_columns,
)
from earlygame.operators.clock import with_running_max, with_previous


def time_slice(player_time: DataFrame, cutoff: int = CUTOFF_SECONDS) -> DataFrame:
    """Filter to rows at or before the cutoff."""
    return player_time.where(F.col("times") <= cutoff)


def deduplicate_samples(
    player_time: DataFrame, columns: Sequence[str] = WEALTH_COLUMNS
) -> DataFrame:
    """Deduplicate samples by match and time, resolving conflicts with each column's maximum."""
    return _max_by_keys(player_time, ["match_id", "times"], columns)


def unpivot_by_slot(
    wide_df: DataFrame, keys: Sequence[str], **templates: str
) -> DataFrame:
    """Unpivot each wide row into ten rows, one per player slot.

    `templates` maps each output column to a source column name template, such as `gold_t_{}`.
    """
    slot_structs = (
        record(
            player_slot=F.lit(slot),
            **{
                name: F.col(template.format(slot))
                for name, template in templates.items()
            },
        )
        for slot in SLOTS
    )
    return wide_df.select(*keys, explode_structs(slot_structs))


def peak_wealth(
    player_time: DataFrame,
    cutoff: int = CUTOFF_SECONDS,
    columns: Sequence[str] = WEALTH_COLUMNS,
) -> DataFrame:
    """Return each column's maximum per match up to the cutoff.

    The peak is used instead of the last value because unspent gold drops with every purchase.
    """
    return _max_by_keys(time_slice(player_time, cutoff), ["match_id"], columns)


def compute_gold_deltas(
    player_time: DataFrame, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Compute each gold column's change since the match's previous sample.

    `kept` flags the rows included in growth statistics: those where the first slot's delta is
    non-null and non-negative.
    """
    delta_exprs = (
        f"bigint({name}) - previous.{name} AS {name}" for name in GOLD_COLUMNS
    )
    return (
        deduplicate_samples(time_slice(player_time, cutoff), GOLD_COLUMNS)
        .transform(with_previous, GOLD_COLUMNS, cutoff)
        .selectExpr("match_id", "times", *delta_exprs)
        .withColumn("kept", F.coalesce(F.col(GOLD_COLUMNS[0]) >= 0, F.lit(False)))
    )


def growth_statistics(
    player_time: DataFrame,
    cutoff: int = CUTOFF_SECONDS,
    idle_income: int = IDLE_INCOME,
    all_steps: bool = False,
) -> DataFrame:
    """Compute the per-match count, mean and stddev of each slot's gold deltas net of idle income.

    Only rows that `compute_gold_deltas` flags as `kept` are included, unless `all_steps` is set.
    """
    deltas = compute_gold_deltas(player_time, cutoff)
    aggregates = []
    for name in GOLD_COLUMNS:
        growth = F.col(name) - idle_income
        aggregates += [
            F.count(growth).alias(f"{name}_steps"),
            F.avg(growth).alias(f"{name}_mean"),
            F.stddev_samp(growth).alias(f"{name}_std"),
        ]
    return (
        (deltas if all_steps else deltas.where("kept"))
        .groupBy("match_id")
        .agg(*aggregates)
    )


def unpivot_growth_statistics(statistics: DataFrame) -> DataFrame:
    """Unpivot the output of `growth_statistics` to one row per match and player slot."""
    return unpivot_by_slot(
        statistics,
        ["match_id"],
        step_count="gold_t_{}_steps",
        growth_mean="gold_t_{}_mean",
        growth_std="gold_t_{}_std",
    )


def time_marks(
    time_range: int = CUTOFF_SECONDS, step: int = SAMPLE_INTERVAL_SECONDS
) -> list[int]:
    """Return `time_range // step` cutoffs, evenly spaced from the first minute to `time_range`."""
    if step < 1 or time_range < max(step, SAMPLE_INTERVAL_SECONDS):
        raise ValueError(
            "the time range must cover the first minute and at least one step"
        )
    count = time_range // step
    span = time_range - SAMPLE_INTERVAL_SECONDS
    return sorted(
        {SAMPLE_INTERVAL_SECONDS + span * i // max(count - 1, 1) for i in range(count)}
    )


def peak_wealth_at_marks(
    player_time: DataFrame,
    marks: Sequence[int],
    columns: Sequence[str] = WEALTH_COLUMNS,
) -> DataFrame:
    """Compute `peak_wealth` at several cutoffs in one scan, with one row per time mark and match.

    Each row is aggregated once, in the bucket of the first mark at or after its time. Running maxima
    are then forward-filled to later marks, including those whose bucket is empty for the match.
    """
    marks = sorted(set(marks))
    first_mark_index = F.coalesce(
        *(F.when(F.col("times") <= mark, i) for i, mark in enumerate(marks))
    )
    bucketed = time_slice(player_time, marks[-1]).withColumn(
        "mark_no", first_mark_index
    )
    mark_window = Window.partitionBy("match_id").orderBy("mark_no")
    cumulative_window = mark_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_peaks = _max_by_keys(bucketed, ["match_id", "mark_no"], columns).select(
        "match_id",
        "mark_no",
        (F.lead("mark_no", 1, len(marks)).over(mark_window) - F.col("mark_no")).alias(
            "lasts"
        ),
        *(F.max(name).over(cumulative_window).alias(name) for name in columns),
    )
    covered_marks = F.slice(F.lit(marks), F.col("mark_no") + 1, F.col("lasts"))
    return running_peaks.select(
        F.explode(covered_marks).alias("time_mark"), "match_id", *columns
    )


def lead_series(player_time: DataFrame, metric: str) -> DataFrame:
    """Return Radiant's lead in `metric` at every sample where all ten values are non-null."""
    return (
        deduplicate_samples(player_time, metric_columns(metric))
        .select("match_id", "times", radiant_lead(metric).alias("lead"))
        .where(F.col("lead").isNotNull())
    )


def lead_change_stats(leads: DataFrame, decided_matches: DataFrame) -> DataFrame:
    """Summarize how the lead changed in each decided match.

    Returns the number of lead changes, the winner's largest deficit, and the time at which the
    winner took the lead for good (null if the winner is not ahead in the last sample).
    """
    leader = F.signum("lead").cast("int")
    lead_state = F.struct("times", leader.alias("leader"))
    prior_states = {
        "previous": lead_state,
        "last_uneven": F.when(leader != 0, lead_state),
    }
    lead_history = with_running_max(leads, prior_states).join(
        decided_matches, "match_id"
    )
    winner = F.when(F.col("radiant_win"), 1).otherwise(-1)
    winner_took_lead = (leader == winner) & ~F.col("previous.leader").eqNullSafe(winner)
    last_takeover_time = F.max(F.when(winner_took_lead, F.col("times")))
    return lead_history.groupBy("match_id").agg(
        F.count_if(leader * F.col("last_uneven.leader") < 0).alias("lead_changes"),
        F.greatest(-F.min(winner * F.col("lead")), F.lit(0)).alias("worst_deficit"),
        F.when(F.max_by(leader == winner, "times"), last_takeover_time).alias(
            "settled_at"
        ),
    )


def _max_by_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).max(*columns).toDF(*keys, *columns)
