"""Evaluation metrics: per fold, across folds, across candidates and on the holdout set."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS
from earlygame.operators.features import FeatureSet, feature_set
from earlygame.operators.splits import SEED, with_folds, with_split
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import checkpointed, create_local_table

THRESHOLD = 0.5


def prediction() -> Column:
    """Return 1 where a Radiant win is more likely than not, else 0; null if `probability` is."""
    return (F.col("probability") > THRESHOLD).cast("int").alias("prediction")


def prepare_cv_examples(
    logs: MatchLogs,
    name: str,
    folds: int,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
) -> tuple[FeatureSet, DataFrame]:
    """Split the named feature set into checkpointed training folds and a 20% holdout set."""
    return deal(feature_set(logs, name, cutoff), folds, seed)


def deal(
    features: FeatureSet, folds: int, seed: int = SEED
) -> tuple[FeatureSet, DataFrame]:
    """Split the labelled matches into checkpointed training folds and a 20% holdout set."""
    split = checkpointed(with_split(features.labelled().rows, seed=seed))
    training = checkpointed(
        with_folds(split.where("split = 'train'").drop("split"), folds, seed)
    )
    held_out = split.where("split = 'test'").select("match_id", "label")
    return replace(features, rows=training), held_out


def score_folds(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, correct prediction count and accuracy per key and non-empty fold."""
    correct = F.count_if(prediction() == F.col("label"))
    return predictions.groupBy(*keys, "fold").agg(
        F.count("*").alias("test_rows"),
        correct.alias("correct"),
        (correct / F.count("*")).alias("accuracy"),
    )


def with_cv_accuracy(
    predictions: DataFrame, held_out: DataFrame, detail_col: str
) -> DataFrame:
    """Return all labelled matches with out-of-fold `detail_col`, prediction and mean accuracy."""
    checkpointed_df = checkpointed(predictions)
    accuracy = score_folds(checkpointed_df).agg(F.avg("accuracy")).first()[0]
    return (
        checkpointed_df.select("match_id", "label", "fold", detail_col, prediction())
        .unionByName(held_out, allowMissingColumns=True)
        .withColumn("cv_accuracy", F.lit(accuracy).cast("double"))
    )


def score_candidates(
    predictions: DataFrame, candidate_params: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Return one checkpointed row per candidate: its parameters, match count and mean fold accuracy.

    `candidate_params` has one row per candidate, in candidate order, matching the schema in `ddl`.
    """
    candidate_rows = ((index, *params) for index, params in enumerate(candidate_params))
    candidates = create_local_table(
        predictions.sparkSession, candidate_rows, f"candidate INT, {ddl}"
    )
    scores = (
        score_folds(predictions, "candidate")
        .groupBy("candidate")
        .agg(
            F.sum("test_rows").alias("matches"),
            F.round(F.avg("accuracy"), 12).alias("accuracy"),
        )
    )
    return checkpointed(
        candidates.join(scores, "candidate", "left").fillna(0, "matches")
    )


def mark_best_candidate(scores: DataFrame) -> tuple[DataFrame, int]:
    """Add `is_best` for the most accurate candidate (the first on a tie); also return its index."""
    best = scores.orderBy(F.desc("accuracy"), "candidate").first().candidate
    return (
        scores.withColumn("is_best", F.col("candidate") == best).drop("candidate"),
        best,
    )


def compute_holdout_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute accuracy, Brier score and exact ROC AUC from materialized predictions."""
    metrics = scored.agg(
        F.avg((prediction() == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"),
        (F.min("label") < F.max("label")).alias("both_labels"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(scored) if metrics.both_labels else None
    return {"accuracy": metrics.accuracy, "brier": metrics.brier, "auc": auc}
