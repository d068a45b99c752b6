"""Isotonic calibration: map predicted probabilities to observed Radiant win rates."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.sources.storage import collect_bounded, create_local_table, materialize

# The step count grows roughly as the cube root of the match count, so real fits stay far below this.
MAX_STEPS = 1_000_000
STEP_SCHEMA = "from_probability DOUBLE, calibrated DOUBLE"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing step function, stored as (lower bound, calibrated value) pairs."""

    steps: tuple[tuple[float, float], ...]

    def __post_init__(self):
        if len(self.steps) > MAX_STEPS:
            raise ValueError(f"expected at most {MAX_STEPS} steps")

    @classmethod
    def fit(cls, predictions: DataFrame) -> "Calibration":
        """Fit an isotonic regression of `label` on `probability` to materialized predictions.

        Equal probabilities are pooled first, since all matches without logs share the same one.
        """
        pooled = predictions.groupBy("probability").agg(
            F.avg("label").alias("label"), F.count("*").alias("matches")
        )
        if predictions.isEmpty():
            return cls(())
        model = IsotonicRegression(featuresCol="probability", weightCol="matches").fit(
            pooled
        )
        values, first_indices = np.unique(
            model.predictions.toArray(), return_index=True
        )
        return cls(
            tuple(
                zip(model.boundaries.toArray()[first_indices].tolist(), values.tolist())
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        """Read a saved calibration."""
        rows = collect_bounded(
            spark.read.schema(STEP_SCHEMA).parquet(path), MAX_STEPS, "steps"
        )
        return cls(tuple(sorted(map(tuple, rows))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the steps to `path` as a Parquet table."""
        materialize(
            create_local_table(spark, self.steps, STEP_SCHEMA).coalesce(1), path
        )

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Add `calibrated`, the value of the last step that starts at or below `probability`.

        Probabilities below the first step get its value. The value is null if fitted on no data.
        """
        if not self.steps:
            return predictions.withColumn("calibrated", F.lit(None).cast("double"))
        lower_bounds, values = zip(*self.steps)
        splits = [-math.inf, *lower_bounds, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="probability", outputCol="step")
        step_rows = (
            (float(step), value) for step, value in enumerate((values[0], *values))
        )
        lookup_df = create_local_table(
            predictions.sparkSession, step_rows, "step DOUBLE, calibrated DOUBLE"
        )
        return (
            bucketizer.transform(predictions)
            .join(F.broadcast(lookup_df), "step")
            .drop("step")
        )
