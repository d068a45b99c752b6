"""End-to-end tests of the model jobs, from raw logs to scores."""

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from itertools import product
from multiprocessing import get_context

import numpy as np
import pandas as pd
import pytest
from earlygame.models.logistic import WinModel
from earlygame.plans import studies, studies_sql, win_model
from tests import plain_models as plain
from tests.second_opinion import assert_matches_sql, load_feature_matrix, run_query


def to_pandas_sorted_by_match(df) -> pd.DataFrame:
    return df.toPandas().sort_values("match_id", ignore_index=True)


@pytest.fixture(scope="module")
def wealth(sample_logs):
    """Wealth features and labels of the labeled matches, ordered by match ID."""
    _, x, y = load_feature_matrix(sample_logs, "features_wealth")
    return x[y >= 0], y[y >= 0]


@pytest.fixture(scope="module")
def headline(spark, sample_logs):
    return to_pandas_sorted_by_match(studies.win_prediction_study(spark, sample_logs))


@pytest.fixture(scope="module")
def pooled():
    """A parallel `map` for the reference tree models, whose folds take minutes to fit serially."""
    with ProcessPoolExecutor(mp_context=get_context("spawn")) as pool:
        yield pool.map


def compute_reference_oof_probabilities(x, y, fold, predict, map_fn=map) -> np.ndarray:
    """Return out-of-fold probabilities from `predict(x_train, y_train, x_test)`.

    Holdout matches get NaN.
    """
    test_masks = [fold == fold_id for fold_id in np.unique(fold[fold >= 0])]
    splits = [
        (x[(fold >= 0) & ~mask], y[(fold >= 0) & ~mask], x[mask]) for mask in test_masks
    ]
    probability = np.full(len(y), np.nan)
    for mask, predicted in zip(test_masks, map_fn(predict, *zip(*splits))):
        probability[mask] = predicted
    return probability


def ridge(x, y, unseen):
    return plain.sigmoid(plain.add_intercept(unseen) @ plain.fit_l2_logistic(x, y))


def accuracy(fold, y, probability) -> float:
    has_fold = fold >= 0
    return plain.mean_fold_accuracy(
        fold[has_fold], y[has_fold], probability[has_fold] > 0.5
    )


def assert_study_consistent(study: pd.DataFrame, baseline: pd.DataFrame) -> None:
    """Assert that a study uses the shared folds, skips the holdout and reports the right accuracy."""
    assert study[["match_id", "label", "fold"]].equals(
        baseline[["match_id", "label", "fold"]]
    )
    assert study.prediction.isna().equals(study.fold.isna())
    expected_accuracy = accuracy(study.fold, study.label, study.prediction)
    assert study.cv_accuracy.to_numpy() == pytest.approx(expected_accuracy)


def test_win_prediction_study_matches_reference_fits_per_fold(headline, wealth):
    assert_study_consistent(headline, headline)
    assert np.array_equal(headline.label, wealth[1])
    expected = compute_reference_oof_probabilities(
        *wealth, headline.fold.to_numpy(), ridge
    )
    assert headline.probability.to_numpy() == pytest.approx(
        expected, abs=1e-4, nan_ok=True
    )
    assert headline.cv_accuracy[0] > 0.62


def assert_accuracy_within_tolerance(study: pd.DataFrame, expected: np.ndarray) -> None:
    """Assert that binned splits change accuracy by at most one standard error plus 0.01."""
    reference_accuracy = accuracy(
        study.fold.to_numpy(), study.label.to_numpy(), expected
    )
    assert study.cv_accuracy[0] == pytest.approx(
        reference_accuracy, abs=0.01 + 0.5 / study.fold.count() ** 0.5
    )
    assert study.cv_accuracy[0] > 0.6


def test_random_forest_cv_is_close_to_reference(
    spark, sample_logs, headline, wealth, pooled
):
    study = to_pandas_sorted_by_match(studies.random_forest_cv(spark, sample_logs))
    assert_study_consistent(study, headline)
    reference_forest = partial(plain.forest_probabilities, trees=150, tried=15)
    expected = compute_reference_oof_probabilities(
        *wealth, study.fold.to_numpy(), reference_forest, pooled
    )
    assert np.abs(study.probability - expected).mean() < 0.06
    assert_accuracy_within_tolerance(study, expected)


def test_gradient_boosting_cv_is_close_to_reference(
    spark, sample_logs, headline, wealth, pooled
):
    study = to_pandas_sorted_by_match(studies.gradient_boosting_cv(spark, sample_logs))
    assert_study_consistent(study, headline)
    reference_boosting = partial(
        plain.boosted_probabilities, trees=100, rate=0.1, depth=3
    )
    expected = compute_reference_oof_probabilities(
        *wealth, study.fold.to_numpy(), reference_boosting, pooled
    )
    assert study.probability.corr(pd.Series(expected)) > 0.85
    assert_accuracy_within_tolerance(study, expected)


def test_knn_cv_matches_brute_force_search(spark, sample_logs, headline, wealth):
    study = to_pandas_sorted_by_match(studies.knn_draft_cv(spark, sample_logs))
    assert_study_consistent(study, headline)
    cv_rows = study.dropna()
    fold = cv_rows.fold.to_numpy()
    draft_flags = wealth[0][cv_rows.index, :-30]
    distance = np.where(
        fold[:, None] == fold, 999, plain.compute_hamming_distances(draft_flags)
    )
    votes = cv_rows.label.to_numpy()[np.argsort(distance, kind="stable")[:, :5]].sum(
        axis=1
    )
    assert np.array_equal(cv_rows.radiant_votes, votes)
    assert np.array_equal(cv_rows.prediction, votes >= 3)


def test_feature_set_comparison_matches_individual_studies(
    spark, sample_logs, headline
):
    comparison = studies.compare_feature_sets(spark, sample_logs).toPandas()
    scores = comparison.set_index(["feature_set", "model"]).accuracy
    assert len(scores) == 12 and set(comparison.matches) == {headline.fold.count()}
    assert scores["features_wealth", "logistic_l2"] == pytest.approx(
        headline.cv_accuracy[0]
    )
    assert (
        scores["features_wealth", "random_forest"]
        > scores["features_draft", "random_forest"]
    )
    fold = headline.fold.to_numpy()
    for name in ("features_draft", "features_growth", "features_fights"):
        _, x, y = load_feature_matrix(sample_logs, name)
        expected = accuracy(
            fold,
            y[y >= 0],
            compute_reference_oof_probabilities(x[y >= 0], y[y >= 0], fold, ridge),
        )
        assert scores[name, "logistic_l2"] == pytest.approx(expected)

    folds = studies.role_gold_study(spark, sample_logs).toPandas().sort_values("fold")
    assert folds.test_rows.tolist() == headline.groupby("fold").size().tolist()
    assert set(folds.train_rows + folds.test_rows) == {headline.fold.count()}
    assert folds.cv_accuracy.to_numpy() == pytest.approx(
        (folds.correct / folds.test_rows).mean()
    )
    assert scores["features_role_gold", "logistic_l1"] == pytest.approx(
        folds.cv_accuracy[0]
    )


def test_accuracy_improves_over_time_without_lookahead(spark, sample_logs, wealth):
    full = (
        studies.accuracy_vs_time(spark, sample_logs).toPandas().set_index("time_mark")
    )
    truncated = (
        studies.accuracy_vs_time(spark, sample_logs, 120)
        .toPandas()
        .set_index("time_mark")
    )
    assert sorted(full.index) == list(range(60, 601, 60)) and set(full.matches) == {
        len(wealth[1])
    }
    assert full.accuracy[600] > full.accuracy[60]
    assert full.loc[truncated.index].equals(truncated)


def test_holdout_scores(spark, sample_logs, headline, wealth):
    result = to_pandas_sorted_by_match(studies.holdout_evaluation(spark, sample_logs))
    (x, y), is_test = wealth, (result.split == "test").to_numpy()
    assert (
        np.array_equal(is_test, headline.fold.isna())
        and result.probability[~is_test].isna().all()
    )
    p = result.probability[is_test].to_numpy()
    won = y[is_test] == 1
    assert p == pytest.approx(ridge(x[~is_test], y[~is_test], x[is_test]), abs=1e-4)
    auc = (np.sign(p[won, None] - p[~won]).mean() + 1) / 2
    expected = [((p > 0.5) == won).mean(), ((p - won) ** 2).mean(), auc]
    (scores,) = result[["accuracy", "brier", "auc"]].drop_duplicates().to_numpy()
    assert scores == pytest.approx(expected)


def test_final_model_is_saved_and_scores_every_match(
    spark, sample_logs, wealth, tmp_path
):
    coefficients = win_model.train_final_model(
        spark, sample_logs, str(tmp_path)
    ).toPandas()
    weights = coefficients.sort_values("feature_index").weight.to_numpy()
    assert weights == pytest.approx(plain.fit_l2_logistic(*wealth), abs=1e-4)
    ids, x, _ = load_feature_matrix(sample_logs, "features_wealth")
    for model_dir in (None, str(tmp_path / "model")):
        scores = to_pandas_sorted_by_match(
            win_model.score_matches(spark, sample_logs, model_dir=model_dir)
        )
        assert np.array_equal(scores.match_id, ids)
        expected = plain.sigmoid(plain.add_intercept(x) @ weights)
        assert scores.probability.to_numpy() == pytest.approx(expected, abs=1e-6)


def test_model_persists_cutoff_and_timeline_uses_one_model_per_time_mark(
    spark, sample_logs, tmp_path
):
    win_model.train_final_model(spark, sample_logs, str(tmp_path), cutoff=300)
    timeline_df = win_model.win_probability_timeline(
        spark, sample_logs, str(tmp_path), [300, 600]
    )
    early, late = (
        to_pandas_sorted_by_match(timeline_df.where(f"time_mark = {mark}"))
        for mark in (300, 600)
    )
    assert not early.probability.equals(late.probability)
    for model_dir in (f"{tmp_path}/model", f"{tmp_path}/model_300"):
        scores = to_pandas_sorted_by_match(
            win_model.score_matches(spark, sample_logs, model_dir=model_dir, cutoff=300)
        )
        assert np.abs(scores.probability - early.probability).max() < 1e-6
        with pytest.raises(ValueError, match="cut-off of 300, not 600"):
            win_model.score_matches(spark, sample_logs, model_dir=model_dir)


def test_backtest_trains_only_on_earlier_weeks(spark, sample_logs):
    actual = to_pandas_sorted_by_match(studies.backtest_win_model(spark, sample_logs))
    match_weeks_sql = """SELECT match_id, date_trunc('week', epoch_ms(1000 * start_time))::DATE
               FROM match_results WHERE radiant_win IS NOT NULL AND start_time >= 0 ORDER BY 1"""
    assert list(zip(actual.match_id, actual.week_start)) == run_query(
        sample_logs, match_weeks_sql
    )
    ids, x, y = load_feature_matrix(sample_logs, "features_wealth")
    x = x[np.isin(ids, actual.match_id)]
    y = y[np.isin(ids, actual.match_id)]
    for week_start, week in actual.groupby("week_start"):
        is_train = (actual.week_start < week_start).to_numpy()
        assert set(week.train_matches) == {is_train.sum()}
        if len(set(y[is_train])) < 2:
            assert week.probability.isna().all() and week.week_accuracy.isna().all()
            continue
        expected = ridge(x[is_train], y[is_train], x[week.index])
        assert week.probability.to_numpy() == pytest.approx(expected, abs=1e-3)
        is_correct = (expected > 0.5) == week.label
        assert week.week_accuracy.to_numpy() == pytest.approx(is_correct.mean())


@pytest.mark.parametrize("logs", ["sample_logs", "awkward_logs"])
def test_player_histories_match_self_join_reference(spark, request, logs):
    logs_dir = request.getfixturevalue(logs)
    result_df = studies.player_history_study(spark, logs_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:6]), logs_dir, studies_sql.PAST_RECORDS
    )
    if logs == "sample_logs":
        study = to_pandas_sorted_by_match(result_df)
        assert_study_consistent(study, request.getfixturevalue("headline"))
        x = study.iloc[:, 2:6].to_numpy()
        y = study.label.to_numpy()
        expected = compute_reference_oof_probabilities(
            x, y, study.fold.to_numpy(), ridge
        )
        assert study.probability.to_numpy() == pytest.approx(
            expected, abs=1e-4, nan_ok=True
        )


@pytest.mark.parametrize("logs", ["sample_logs", "tiny_logs", "awkward_logs"])
def test_sparse_model_is_optimal_and_ignores_unused_features(spark, request, logs):
    logs_dir = request.getfixturevalue(logs)
    coefficients = (
        win_model.sparse_logistic_model(spark, logs_dir)
        .toPandas()
        .sort_values("feature_index")
    )
    _, x, y = load_feature_matrix(logs_dir, "features_wealth")
    weights = coefficients.weight.to_numpy()
    assert plain.compute_l1_kkt_violation(x[y >= 0], y[y >= 0], weights, 10) < 1e-2
    assert not weights[1:][~x[y >= 0].any(axis=0)].any()
    assert (
        np.array_equal(coefficients.selected, weights != 0)
        and not coefficients.selected.all()
    )


@pytest.mark.parametrize("logs", ["sample_logs", "awkward_logs"])
def test_recommendations_are_top_unpicked_heroes(spark, request, logs):
    logs_dir = request.getfixturevalue(logs)
    ids, x, y = load_feature_matrix(logs_dir, "features_draft")
    hero_ids = [
        hero for (hero,) in run_query(logs_dir, "SELECT hero_id FROM heroes ORDER BY 1")
    ]
    radiant, dire = np.split(plain.fit_l2_logistic(x[y >= 0], y[y >= 0])[1:], 2)
    expected = {}
    gains = {"radiant": radiant, "dire": -dire}
    for (match, draft_flags), (side, gain) in product(zip(ids, x), gains.items()):
        is_picked = draft_flags.reshape(2, -1).any(axis=0)
        available = [
            idx for idx in np.argsort(-gain, kind="stable") if not is_picked[idx]
        ]
        expected |= {
            (match, side, rank, hero_ids[idx]): gain[idx]
            for rank, idx in enumerate(available[:3], 1)
        }
    actual = {
        row[:4]: row.gain
        for row in win_model.recommend_heroes(spark, logs_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-4)


def test_wealth_features_rank_highest_in_forest_importance(spark, sample_logs):
    importances = win_model.forest_feature_importance(spark, sample_logs).toPandas()
    assert sorted(importances.importance_rank) == list(range(1, 255))
    assert importances.importance.sum() == pytest.approx(1)
    assert set(importances[importances.importance_rank <= 10].feature_kind) == {
        "wealth"
    }


def get_verified_best_row(spark, scores_df, output_dir) -> pd.Series:
    """Return the single best row after checking that it matches the stored parameters."""
    scores = scores_df.toPandas()
    ((_, best),) = scores[scores.is_best].iterrows()
    assert best.accuracy == scores.accuracy.max() and scores.matches.nunique() == 1
    stored_params = spark.read.parquet(str(output_dir / "best_parameters")).first()
    assert stored_params.asDict() == best.drop("is_best").to_dict()
    return best


@pytest.mark.parametrize("logs", ["awkward_logs", "empty_logs"])
@pytest.mark.parametrize(
    "job",
    [
        studies.win_prediction_study,
        studies.random_forest_cv,
        studies.gradient_boosting_cv,
        studies.knn_draft_cv,
        studies.holdout_evaluation,
        studies.player_history_study,
    ],
)
def test_studies_keep_all_labeled_matches_on_edge_case_logs(spark, request, logs, job):
    logs_dir = request.getfixturevalue(logs)
    labeled_ids = run_query(
        logs_dir, "SELECT match_id FROM match_results WHERE radiant_win IS NOT NULL"
    )
    assert sorted((row.match_id,) for row in job(spark, logs_dir).collect()) == sorted(
        labeled_ids
    )
