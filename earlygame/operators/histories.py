"""Point-in-time win and loss counts of each match's players, as of the match start."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import flag, explode_structs, record
from earlygame.functions.sides import on_side, side_won
from earlygame.game import SIDES
from earlygame.operators.matches import filter_decided, labels
from earlygame.operators.paging import with_running_totals
from earlygame.operators.players import filter_identified_accounts, with_side
from earlygame.sources.storage import scratch_table

RESULTS = ("wins", "losses")
HISTORY_COLUMNS = tuple(f"{side}_past_{result}" for side in SIDES for result in RESULTS)
# An account's results are summed in buckets of 2 ** 20 seconds, with at most one row per second.
BUCKET_BITS = 20


def prior_win_loss_counts(match_results: DataFrame, players: DataFrame) -> DataFrame:
    """Return each decided match's label and each side's prior wins and losses.

    Only non-anonymous accounts count, and only other matches that ended strictly before this one
    started. This is an as-of join: the start and end times of an account's matches are merged into
    one timeline with running totals, which avoids a self-join of its matches.
    """
    end_time = F.try_add("start_time", "duration").alias("end_time")
    account_matches = scratch_table(
        with_side(filter_identified_accounts(players))
        .join(filter_decided(match_results).where("start_time IS NOT NULL"), "match_id")
        .groupBy("match_id", "account_id", "start_time", end_time)
        .agg(
            *(F.max(flag(on_side(side))).alias(side) for side in SIDES),
            F.max(flag(side_won())).alias("wins"),
            F.max(flag(~side_won())).alias("losses"),
        )
    )
    # A negative duration would leak a match's result into its own history, so subtract it.
    has_negative_duration = flag(F.col("end_time") < F.col("start_time"))
    sums = (
        F.sum(
            F.col(side)
            * (F.col(f"past_{result}") - has_negative_duration * F.col(result))
        )
        for side in SIDES
        for result in RESULTS
    )
    prior_counts = (
        account_matches.join(
            _cumulative_win_loss_counts(account_matches), ["account_id", "start_time"]
        )
        .groupBy("match_id")
        .agg(*(total.alias(name) for total, name in zip(sums, HISTORY_COLUMNS)))
    )
    return (
        labels(filter_decided(match_results))
        .join(prior_counts, "match_id", "left")
        .fillna(0)
    )


def _cumulative_win_loss_counts(account_matches: DataFrame) -> DataFrame:
    """Count an account's wins and losses strictly before each of its match start and end times."""
    start_event = record(second=F.col("start_time"), **dict.fromkeys(RESULTS, F.lit(0)))
    end_event = record(
        second=F.col("end_time"), **{result: F.col(result) for result in RESULTS}
    )
    timeline = (
        account_matches.select("account_id", explode_structs([start_event, end_event]))
        .where("second IS NOT NULL")
        .groupBy("account_id", "second")
        .agg(*(F.sum(result).alias(result) for result in RESULTS))
    )
    bucket = F.shiftright("second", BUCKET_BITS)
    totals = {f"all_{r}": F.col(r) for r in RESULTS}
    return with_running_totals(
        timeline, "account_id", bucket, ["second"], **totals
    ).selectExpr(
        "account_id",
        "second AS start_time",
        *(f"all_{r} - {r} AS past_{r}" for r in RESULTS),
    )
