"""Streaming queries that upsert changed rows into a keyed table.

No query uses a watermark, because arbitrarily late rows must still be counted. State is one small
row per key, kept in RocksDB unless the session configures another state store. Spark replays
unfinished batches after a restart and upserts are idempotent per batch ID, so each row is counted
exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earlygame.functions.columns import flag
from earlygame.functions.dates import is_valid_unix_time, utc_date
from earlygame.game import CUTOFF_SECONDS, WEALTH_COLUMNS
from earlygame.models.evaluation import prediction
from earlygame.models.logistic import WinModel
from earlygame.operators import fights, samples
from earlygame.operators.features import FeatureSet
from earlygame.operators.matches import (
    filter_decided,
    semi_join_matches,
    win_counts_by_side,
)
from earlygame.operators.players import known_hero_picks
from earlygame.session import settings_applied
from earlygame.sources.keyed_table import KeyedTable
from earlygame.sources.storage import IterationStore

# State grows with the number of matches and is never evicted, so it must be kept off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each state row tracks the distinct sample times in a bucket of at most 2 ** 12 seconds.
TIME_BUCKET_BITS = 12


@dataclass(frozen=True)
class LiveTable:
    """A stream of updates, its target table and an optional per-batch transform to upsert rows."""

    updates: DataFrame
    table: KeyedTable
    changes: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.folder}/_progress")
            .foreachBatch(self._publish)
        )
        spark = self.updates.sparkSession
        state_conf = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        with settings_applied(spark, state_conf):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the target table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self.table.upsert(
                self.changes(batch_df) if self.changes else batch_df, batch_id
            )
        else:
            # The batch is already committed, but it must still run for the state store to advance.
            batch_df.write.format("noop").mode("append").save()


def _keyed_live_table(key: str, updates_df: DataFrame, output_dir: str) -> LiveTable:
    return LiveTable(
        updates_df,
        KeyedTable(updates_df.sparkSession, output_dir, updates_df.schema, [key]),
    )


def peak_wealth(
    player_time: DataFrame, output_dir: str, cutoff: int = CUTOFF_SECONDS
) -> LiveTable:
    """Build a live table of peak wealth per match up to the cutoff."""
    return _keyed_live_table(
        "match_id", samples.peak_wealth(player_time, cutoff), output_dir
    )


def first_bloods(
    objectives: DataFrame, output_dir: str, cutoff: int = CUTOFF_SECONDS
) -> LiveTable:
    """Build a live table of the earliest first blood per match, including late-arriving events."""
    return _keyed_live_table(
        "match_id", fights.earliest_first_blood(objectives, cutoff), output_dir
    )


def daily_balance(match_results: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of win counts per side and UTC day."""
    start_time = F.col("start_time")
    valid_df = match_results.where(is_valid_unix_time(start_time))
    win_counts_df = win_counts_by_side(
        valid_df, utc_date(start_time).alias("match_date")
    ).drop("undecided")
    return _keyed_live_table("match_date", win_counts_df, output_dir)


def hero_win_stats(
    players: DataFrame, match_results: DataFrame, heroes: DataFrame, output_dir: str
) -> LiveTable:
    """Build a live table of picks and wins per hero.

    A pick is counted once, when both it and the match result have arrived. The two streams are
    unioned, and one state row per match holds its picks and winner. An auxiliary table stores the
    last counted state of each match, so an update applies only the delta.
    """
    spark = players.sparkSession
    schema = "hero_id BIGINT, picks BIGINT, wins BIGINT, win_rate DOUBLE"
    table = KeyedTable(spark, output_dir, schema, ["hero_id"])
    pick = F.struct("radiant_player", "hero_id").alias("pick")
    match_state_df = (
        known_hero_picks(players, heroes)
        .select("match_id", pick)
        .unionByName(
            filter_decided(match_results).select("match_id", "radiant_win"), True
        )
        .groupBy("match_id")
        .agg(
            F.collect_set("pick").alias("draft"),
            F.max("radiant_win").alias("radiant_win"),
        )
    )
    counted_table = KeyedTable(
        spark, f"{output_dir}/counted", match_state_df.schema, ["match_id"]
    )
    batch_store = IterationStore(spark, "changed-matches")

    def compute_deltas(matches_df: DataFrame, sign: int) -> DataFrame:
        wins = sign * flag(F.col("radiant_player") == F.col("radiant_win"))
        return matches_df.select("radiant_win", F.inline("draft")).select(
            "hero_id", F.lit(sign), wins
        )

    def update_totals(batch_df: DataFrame) -> DataFrame:
        changed_df = batch_store.save(filter_decided(batch_df))
        version = table.version()
        previous_df = counted_table.read(changed_df.select("match_id"), as_of=version)
        counted_table.upsert(changed_df, version + 1)
        return (
            table.read()
            .drop("win_rate")
            .union(compute_deltas(changed_df, 1))
            .union(compute_deltas(previous_df, -1))
            .groupBy("hero_id")
            .agg(F.sum("picks").alias("picks"), F.sum("wins").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("picks"))
        )

    return LiveTable(match_state_df, table, changes=update_totals)


def win_probabilities(
    player_time: DataFrame, drafts: FeatureSet, model: WinModel, output_dir: str
) -> LiveTable:
    """Build a live table of predictions for the matches in `drafts` that have reached the cutoff.

    Late samples trigger rescoring. Counting distinct sample times requires keeping them in state,
    so state is split into time buckets (a normal match has only one). An auxiliary table stores
    the buckets so they can be aggregated at scoring time.
    """
    spark = player_time.sparkSession
    cutoff = model.cutoff
    schema = "match_id BIGINT, samples BIGINT, probability DOUBLE, prediction INT"
    table = KeyedTable(spark, output_dir, schema, ["match_id"])
    within_cutoff = F.col("times") <= cutoff
    time_bucket = F.shiftright(
        F.greatest(cutoff - F.col("times").cast("long"), F.lit(0)), TIME_BUCKET_BITS
    )
    bucket_state_df = player_time.groupBy("match_id", time_bucket.alias("stretch")).agg(
        F.max("times").alias("latest"),
        F.size(F.collect_set(F.when(within_cutoff, F.col("times")))).alias("samples"),
        *(
            F.max(F.when(within_cutoff, F.col(name))).alias(name)
            for name in WEALTH_COLUMNS
        ),
    )
    bucket_table = KeyedTable(
        spark,
        f"{output_dir}/stretches",
        bucket_state_df.schema,
        ["match_id", "stretch"],
    )
    batch_store = IterationStore(spark, "changed-stretches")
    peaks = F.array(*map(F.max, WEALTH_COLUMNS)).cast("array<double>").alias("measures")

    def score_matches(batch_df: DataFrame) -> DataFrame:
        changed_df = batch_store.save(batch_df)
        bucket_table.upsert(changed_df, table.version() + 1)
        ready_df = (
            bucket_table.read(changed_df.select("match_id"))
            .groupBy("match_id")
            .agg(
                F.max("latest").alias("latest"),
                F.sum("samples").alias("samples"),
                peaks,
            )
            .where(F.col("latest") >= cutoff)
        )
        features_df = semi_join_matches(
            drafts.rows.select("match_id", "picks"), changed_df
        ).join(ready_df, "match_id")
        scored_df = model.predict(
            FeatureSet(drafts.pick_names, WEALTH_COLUMNS, features_df, cutoff)
        )
        return scored_df.select("match_id", "samples", "probability", prediction())

    return LiveTable(bucket_state_df, table, changes=score_matches)
