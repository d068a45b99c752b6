"""Jobs that train on all decided matches to score matches, rank heroes and rate players."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS, WEALTH_COLUMNS
from earlygame.models import forest, logistic, ratings
from earlygame.models.binning import BINS
from earlygame.models.evaluation import prediction
from earlygame.operators.drafts import HeroChart, rank_unpicked_heroes
from earlygame.operators.features import FeatureSet, feature_set, wealth_over_time
from earlygame.operators.samples import time_marks
from earlygame.session import run_in_parallel
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import (
    checkpointed,
    new_scratch_path,
    resolve_output_folder,
    materialize,
)


def _checkpointed_features(
    spark: SparkSession, data_dir: str, name: str, cutoff: int = CUTOFF_SECONDS
) -> FeatureSet:
    return feature_set(MatchLogs(spark, data_dir), name, cutoff).transform(checkpointed)


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Fit logistic regression to picks and ten-minute wealth; save and return its named weights."""
    output_path = resolve_output_folder(spark, output_dir, "win-model")
    wealth = _checkpointed_features(spark, data_dir, "features_wealth", cutoff)
    return logistic.fit(wealth.labelled()).save(spark, f"{output_path}/model")


def sparse_logistic_model(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return L1-regularized weights, where uninformative features get a weight of 0."""
    wealth = _checkpointed_features(spark, data_dir, "features_wealth", cutoff)
    weights = logistic.fit(wealth.labelled(), logistic.LASSO).table(spark)
    return weights.withColumn("selected", F.col("weight") != 0)


def score_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Score every match, decided or not, with a saved model and write the win probabilities.

    If `model_dir` is not set, the final model is first trained on these logs and saved. A model
    saved for a different cutoff is rejected.
    """
    output_path = resolve_output_folder(spark, output_dir, "scores")
    wealth = _checkpointed_features(spark, data_dir, "features_wealth", cutoff)
    if model_dir is None:
        model_dir = f"{output_path}/model"
        logistic.fit(wealth.labelled()).save(spark, model_dir)
    scored = logistic.WinModel.load(spark, model_dir).predict(wealth)
    predictions = scored.select("match_id", "label", "probability", prediction())
    return materialize(predictions, f"{output_path}/predictions")


def win_probability_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: int | Sequence[int] = tuple(time_marks()),
) -> DataFrame:
    """Return each match's win probability at each cutoff, using only data up to that cutoff.

    The models are trained together and saved as `model_<seconds>` for use with `score_matches`.
    """
    output_path = resolve_output_folder(spark, output_dir, "timeline")
    sorted_cutoffs = [cutoffs] if isinstance(cutoffs, int) else sorted(set(cutoffs))
    combined, measure_indices = wealth_over_time(
        MatchLogs(spark, data_dir), sorted_cutoffs
    )
    combined = combined.transform(checkpointed)
    candidates = [
        replace(logistic.RIDGE, measures=measure_indices[cutoff])
        for cutoff in sorted_cutoffs
    ]
    models = dict(
        zip(sorted_cutoffs, logistic.fit_candidates(combined.labelled(), candidates))
    )

    def score_at_cutoff(cutoff: int) -> DataFrame:
        wealth = combined.with_measures(measure_indices[cutoff])
        wealth = replace(wealth, measure_names=WEALTH_COLUMNS, cutoff=cutoff)
        model_name = f"model_{cutoff}"
        replace(models[cutoff], names=wealth.names, cutoff=cutoff).save(
            spark, f"{output_path}/{model_name}"
        )
        scored = logistic.WinModel.load(spark, f"{output_path}/{model_name}").predict(
            wealth
        )
        return scored.select(
            "match_id", F.lit(cutoff).alias("time_mark"), "label", "probability"
        )

    return reduce(
        DataFrame.union, run_in_parallel(spark, score_at_cutoff, sorted_cutoffs)
    )


def recommend_heroes(spark: SparkSession, data_dir: str, choices: int = 3) -> DataFrame:
    """Return the top unpicked heroes for each match and side, ranked by a draft-only model."""
    draft = _checkpointed_features(spark, data_dir, "features_draft")
    hero_index = HeroChart.of(MatchLogs(spark, data_dir).heroes)
    return rank_unpicked_heroes(
        draft.rows, hero_index, logistic.fit(draft.labelled()).weights, choices
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = CUTOFF_SECONDS,
    bins: int = BINS,
    max_matches: int | None = None,
) -> DataFrame:
    """Rank pick and wealth features by their share of a random forest's information gain.

    `times_even_share` is 1 for every feature if all contribute equally. This ranking is biased
    towards numeric features, which have more candidate splits than picks; `bins` sets how many.
    The forest trains on all decided matches, or on a sample of at most `max_matches`.
    """
    wealth = _checkpointed_features(spark, data_dir, "features_wealth", cutoff)
    scratch_path = new_scratch_path(spark, "forest")
    options = {"bins": bins, "max_matches": max_matches}
    model = forest.fit(wealth.labelled(), [forest.Forest()], scratch_path, **options)
    is_pick = F.col("feature_index") < len(wealth.pick_names)
    # An unpartitioned window is safe here: the input has one row per feature.
    rank_window = Window.orderBy(F.desc("importance"), "feature_index")
    return (
        wealth.name_table()
        .join(model.importances(spark), "feature_index", "left")
        .fillna(0)
        .withColumn("feature_kind", F.when(is_pick, "pick").otherwise("wealth"))
        .withColumn("times_even_share", F.col("importance") * len(wealth.names))
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-anonymous account's matches, wins and rating (its log-odds contribution)."""
    logs = MatchLogs(spark, data_dir)
    return ratings.fit_skill_ratings(
        ratings.build_appearances(logs.match_results, logs.players)
    )
