"""Win prediction experiments that compare feature sets, models and time cutoffs.

Unless noted otherwise, each job holds out 20% of the decided matches as a test set that is never
used for training, and cross-validates on the rest. Jobs with the same seed share splits and folds.

Tree models discretize each numeric feature into `bins` quantile bins. They train on all training
matches, or on a hash-based sample of at most `max_matches` if it is set. Every match is scored.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlygame.functions.dates import is_valid_unix_time, utc_date, week_start
from earlygame.game import CUTOFF_SECONDS, SAMPLE_INTERVAL_SECONDS
from earlygame.models import boosting, evaluation, forest, logistic, neighbours
from earlygame.models.binning import BINS
from earlygame.models.evaluation import prepare_cv_examples
from earlygame.operators import features, samples
from earlygame.operators.histories import HISTORY_COLUMNS, prior_win_loss_counts
from earlygame.operators.matches import filter_decided, labels
from earlygame.operators.splits import FOLDS, SEED, with_folds, with_split
from earlygame.session import run_in_parallel
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import checkpointed, collect_bounded, create_local_table

LOGISTIC_MODELS = {"logistic_l2": logistic.RIDGE, "logistic_l1": logistic.LASSO}
# The logistic model used to evaluate each feature set. FOREST_SETS also get a random forest.
LOGISTIC_PAIRS = (
    ("features_draft", "logistic_l2"),
    ("features_wealth", "logistic_l2"),
    ("features_growth", "logistic_l2"),
    ("features_fights", "logistic_l2"),
    ("features_roles_binary", "logistic_l1"),
    ("features_roles_weighted", "logistic_l1"),
    ("features_first_blood", "logistic_l1"),
    ("features_role_check", "logistic_l1"),
    ("features_role_gold", "logistic_l1"),
)
FOREST_SETS = ("features_draft", "features_wealth")
MAX_WEEKS = 10_000


def split_matches(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each decided match with its label and split, which is 'test' with probability 0.2."""
    return with_split(
        labels(filter_decided(MatchLogs(spark, data_dir).match_results)), seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each decided match with its label and fold, stratified by label."""
    return with_folds(
        labels(filter_decided(MatchLogs(spark, data_dir).match_results)), folds, seed
    )


def win_prediction_study(
    spark: SparkSession,
    data_dir: str,
    name: str = "features_wealth",
    folds: int = FOLDS,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Run the main study: cross-validated logistic regression on picks and ten-minute wealth.

    Returns each decided match's out-of-fold prediction (null if held out) and the mean accuracy.
    `name` selects any of the nine feature sets.
    """
    logs = MatchLogs(spark, data_dir)
    examples, holdout = prepare_cv_examples(logs, name, folds, seed, cutoff)
    predictions = logistic.out_of_fold(examples, [logistic.RIDGE], folds)
    return evaluation.with_cv_accuracy(predictions, holdout, "probability")


def random_forest_cv(
    spark: SparkSession,
    data_dir: str,
    name: str = "features_wealth",
    folds: int = FOLDS,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
    bins: int = BINS,
    max_matches: int | None = None,
) -> DataFrame:
    """Run `win_prediction_study` with a random forest of 150 unpruned trees as the model."""
    logs = MatchLogs(spark, data_dir)
    examples, holdout = prepare_cv_examples(logs, name, folds, seed, cutoff)
    predictions = forest.out_of_fold(
        examples, [forest.Forest()], folds, bins=bins, max_matches=max_matches
    )
    return evaluation.with_cv_accuracy(predictions, holdout, "probability")


def gradient_boosting_cv(
    spark: SparkSession,
    data_dir: str,
    name: str = "features_wealth",
    folds: int = FOLDS,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
    bins: int = BINS,
    max_matches: int | None = None,
) -> DataFrame:
    """Run `win_prediction_study` with 100 gradient-boosted trees of depth three as the model."""
    logs = MatchLogs(spark, data_dir)
    examples, holdout = prepare_cv_examples(logs, name, folds, seed, cutoff)
    predictions = boosting.out_of_fold(
        examples, [boosting.Boosting()], folds, bins=bins, max_matches=max_matches
    )
    return evaluation.with_cv_accuracy(predictions, holdout, "probability")


def knn_draft_cv(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Predict each match by majority vote of exactly five nearest drafts from the other folds."""
    examples, holdout = prepare_cv_examples(
        MatchLogs(spark, data_dir), "features_draft", folds, seed
    )
    return evaluation.with_cv_accuracy(
        neighbours.fold_votes(examples), holdout, "radiant_votes"
    )


def role_gold_study(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Return per-fold accuracy with the richest-player and richer-carry features added."""
    logs = MatchLogs(spark, data_dir)
    examples, _ = prepare_cv_examples(logs, "features_role_gold", folds, seed, cutoff)
    # An unpartitioned window is safe here: the input has one row per fold.
    all_folds = Window.partitionBy()
    return evaluation.score_folds(
        logistic.out_of_fold(examples, [logistic.LASSO], folds)
    ).select(
        "fold",
        (F.sum("test_rows").over(all_folds) - F.col("test_rows")).alias("train_rows"),
        "test_rows",
        "correct",
        "accuracy",
        F.avg("accuracy").over(all_folds).alias("cv_accuracy"),
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    seed: int = SEED,
    cutoff: int = CUTOFF_SECONDS,
    bins: int = BINS,
    max_matches: int | None = None,
) -> DataFrame:
    """Compare the accuracy of twelve (feature set, model) pairs on the same folds.

    `bins` and `max_matches` apply to the two random forests.
    """
    logs = MatchLogs(spark, data_dir)
    combined, measure_indices = features.combined_feature_sets(
        logs, features.FEATURE_SETS, cutoff
    )
    examples, _ = evaluation.deal(combined, folds, seed)
    candidates = [
        replace(LOGISTIC_MODELS[model], measures=measure_indices[name])
        for name, model in LOGISTIC_PAIRS
    ]

    def predict_forest(name: str) -> DataFrame:
        subset = examples.with_measures(measure_indices[name])
        return forest.out_of_fold(
            subset, [forest.Forest()], folds, bins=bins, max_matches=max_matches
        )

    def predict_knn() -> DataFrame:
        return neighbours.fold_votes(examples).withColumn("candidate", F.lit(0))

    experiments = {
        LOGISTIC_PAIRS: partial(logistic.out_of_fold, examples, candidates, folds),
        **{
            ((name, "random_forest"),): partial(predict_forest, name)
            for name in FOREST_SETS
        },
        (("features_draft", "knn"),): predict_knn,
    }

    def evaluate(pairs: tuple) -> DataFrame:
        schema = "feature_set STRING, model STRING"
        return evaluation.score_candidates(experiments[pairs](), pairs, schema).drop(
            "candidate"
        )

    return reduce(DataFrame.union, run_in_parallel(spark, evaluate, list(experiments)))


def accuracy_vs_time(
    spark: SparkSession,
    data_dir: str,
    time_range: int = CUTOFF_SECONDS,
    step: int = SAMPLE_INTERVAL_SECONDS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the accuracy at each time cutoff using only data up to it, with no holdout set.

    A steady increase means that no single early minute decides the game.
    """
    cutoffs = samples.time_marks(time_range, step)
    combined, measure_indices = features.wealth_over_time(
        MatchLogs(spark, data_dir), cutoffs
    )
    examples = combined.labelled().transform(
        lambda df: checkpointed(with_folds(checkpointed(df), folds, seed))
    )
    candidates = [
        replace(logistic.LASSO, measures=measure_indices[cutoff]) for cutoff in cutoffs
    ]
    predictions = logistic.out_of_fold(examples, candidates, folds)
    return evaluation.score_candidates(predictions, zip(cutoffs), "time_mark INT").drop(
        "candidate"
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, seed: int = SEED, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return the win model's probabilities, accuracy, Brier score and AUC on the holdout set."""
    wealth = features.feature_set(
        MatchLogs(spark, data_dir), "features_wealth", cutoff
    ).labelled()
    examples = wealth.transform(lambda df: checkpointed(with_split(df, seed=seed)))
    is_holdout = F.col("split") == "test"
    scored = logistic.fit(examples.where(~is_holdout)).predict(examples)
    metrics = evaluation.compute_holdout_metrics(scored.where(is_holdout))
    return scored.select(
        "match_id",
        "label",
        "split",
        F.when(is_holdout, F.col("probability")).alias("probability"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )


def player_history_study(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Run `win_prediction_study` on pre-match features only: the players' prior wins and losses."""
    logs = MatchLogs(spark, data_dir)
    prior_counts = checkpointed(prior_win_loss_counts(logs.match_results, logs.players))
    features_df = prior_counts.select(
        "match_id",
        "label",
        F.array().cast("array<int>").alias("picks"),
        F.array(*HISTORY_COLUMNS).cast("array<double>").alias("measures"),
    )
    history_features = features.FeatureSet((), HISTORY_COLUMNS, features_df)
    examples, holdout = evaluation.deal(history_features, folds, seed)
    predictions = logistic.out_of_fold(examples, [logistic.RIDGE], folds)
    scored = evaluation.with_cv_accuracy(predictions, holdout, "probability")
    return prior_counts.join(scored, ["match_id", "label"])


def backtest_win_model(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Backtest weekly retraining, predicting each week with a model trained on all prior weeks.

    Probability and accuracy are null until the prior weeks contain a win for each side.
    """
    logs = MatchLogs(spark, data_dir)
    start_time = F.col("start_time")
    week_fold = F.unix_date(week_start(utc_date(start_time))).alias("fold")
    match_weeks = logs.match_results.where(is_valid_unix_time(start_time)).select(
        "match_id", week_fold
    )
    wealth = features.feature_set(logs, "features_wealth", cutoff).labelled()
    examples = wealth.transform(
        lambda df: checkpointed(df.join(match_weeks, "match_id"))
    )

    weekly_counts = examples.rows.groupBy("fold").agg(F.count("*"), F.sum("label"))
    train_sizes = {}
    test_weeks = []
    total_matches = 0
    total_wins = 0
    for week, week_matches, week_wins in sorted(
        collect_bounded(weekly_counts, MAX_WEEKS, "weeks")
    ):
        train_sizes[week] = total_matches
        if 0 < total_wins < total_matches:
            test_weeks.append(week)
        total_matches = total_matches + week_matches
        total_wins = total_wins + week_wins
    predictions = checkpointed(
        logistic.predict_expanding_window(examples, logistic.RIDGE, test_weeks)
    )
    accuracy_by_week = dict(
        evaluation.score_folds(predictions).select("fold", "accuracy").collect()
    )
    weekly_stats = create_local_table(
        spark,
        [
            (week, count, accuracy_by_week.get(week))
            for week, count in train_sizes.items()
        ],
        "fold INT, train_matches BIGINT, week_accuracy DOUBLE",
    )
    week = F.date_from_unix_date("fold").alias("week_start")
    return (
        examples.rows.join(F.broadcast(weekly_stats), "fold")
        .join(predictions.select("match_id", "probability"), "match_id", "left")
        .select(
            "match_id", week, "label", "train_matches", "probability", "week_accuracy"
        )
    )
