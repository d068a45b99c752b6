"""Gold growth statistics, updated incrementally from batches of samples.

A late sample changes the deltas before and after it, so growth cannot be updated from running
totals. Instead, the samples are stored and the matches affected by each batch are recomputed.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS, GOLD_COLUMNS
from earlygame.operators import samples
from earlygame.operators.matches import semi_join_matches
from earlygame.sources.keyed_table import KeyedTable
from earlygame.sources.logs import SCHEMAS
from earlygame.sources.storage import IterationStore, list_committed_tables, materialize

_STATISTICS_SCHEMA = "match_id BIGINT, " + ", ".join(
    f"{gold}_steps BIGINT, {gold}_mean DOUBLE, {gold}_std DOUBLE"
    for gold in GOLD_COLUMNS
)


class GrowthTable:
    """Stores numbered batches under `samples` and statistics, versioned by batch, under `growth`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, cutoff: int = CUTOFF_SECONDS
    ):
        self._spark = spark
        self._samples = f"{base_dir}/samples"
        self._cutoff = cutoff
        self._touched = IterationStore(spark, "touched-matches")
        self._table = KeyedTable(
            spark, f"{base_dir}/growth", _STATISTICS_SCHEMA, ["match_id"]
        )

    def deliver(self, batch_df: DataFrame, batch_id: str) -> None:
        """Ingest a batch of player_time rows, skipping duplicate batch IDs, and refresh the table."""
        batch_names = list_committed_tables(self._spark, self._samples)
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        if not any(name.endswith(batch_hash) for name in batch_names):
            materialize(
                batch_df, f"{self._samples}/{len(batch_names):012d}-{batch_hash}"
            )
        self.refresh()

    def refresh(self) -> None:
        """Recompute and upsert statistics for the matches affected by unprocessed batches."""
        batch_names = list_committed_tables(self._spark, self._samples)
        pending_batches = batch_names[self._table.version() + 1 :]
        if not pending_batches:
            return
        affected_df = self._touched.save(
            self._early_samples(pending_batches).select("match_id").distinct()
        )
        history_df = semi_join_matches(self._early_samples(batch_names), affected_df)
        stats_df = samples.growth_statistics(history_df, self._cutoff)
        # A match with no remaining deltas gets a row of nulls, which acts as a tombstone.
        self._table.upsert(
            affected_df.join(stats_df, "match_id", "left"), len(batch_names) - 1
        )

    def read(self) -> DataFrame:
        """Return gold growth per match and player slot across all processed batches."""
        has_steps = F.col(f"{GOLD_COLUMNS[0]}_steps").isNotNull()
        return samples.unpivot_growth_statistics(self._table.read().where(has_steps))

    def _early_samples(self, batch_names: list[str]) -> DataFrame:
        paths = (f"{self._samples}/{name}" for name in batch_names)
        samples_df = self._spark.read.schema(SCHEMAS["player_time"]).parquet(*paths)
        return samples.time_slice(samples_df, self._cutoff)
