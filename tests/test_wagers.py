"""Check isotonic calibration against its max-min formula, and odds against NumPy reference fits."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from earlygame.models.calibration import Calibration
from earlygame.plans import studies
from earlygame.plans.wagers import price_first_minute_wagers
from earlygame.sources.logs import SCHEMAS, MatchLogs
from tests.plain_models import sigmoid, fit_l2_logistic, add_intercept
from tests.second_opinion import load_feature_matrix


def compute_reference_isotonic_calibration(
    train: pd.DataFrame, probabilities
) -> np.ndarray:
    """Calibrate probabilities using the max-min formula for isotonic regression.

    The value at index i is the max over start <= i of the min over end >= i
    of the mean label in [start, end].
    """
    label_stats = train.groupby("probability").label.agg(["sum", "count"])
    cum_wins, cum_counts = (
        np.append(0, label_stats[name].cumsum()) for name in label_stats
    )

    def compute_fitted_value(idx: int) -> float:
        wins, counts = (
            sums[idx + 1 :] - sums[: idx + 1, None] for sums in (cum_wins, cum_counts)
        )
        return (wins / counts).min(axis=1).max()

    step_indices = np.maximum(
        np.searchsorted(label_stats.index, probabilities, "right") - 1, 0
    )
    return np.array(list(map(compute_fitted_value, step_indices)))


def test_calibration_matches_reference_isotonic_regression(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(3)
    probability = np.append(rng.uniform(0.1, 0.9, 600).round(2), [0.5] * 300)
    train = pd.DataFrame(
        {"probability": probability, "label": rng.binomial(1, probability**2)}
    )
    Calibration.fit(spark.createDataFrame(train)).save(spark, str(tmp_path))
    grid_df = spark.range(201).selectExpr("id / 200 AS probability")
    actual = Calibration.load(spark, str(tmp_path)).apply(grid_df).toPandas()
    assert len(actual) == 201
    assert actual.calibrated.to_numpy() == pytest.approx(
        compute_reference_isotonic_calibration(train, actual.probability)
    )


@pytest.fixture(scope="module")
def odds(spark, sample_logs) -> pd.DataFrame:
    return price_first_minute_wagers(spark, sample_logs).orderBy("match_id").toPandas()


@pytest.fixture(scope="module")
def altered_logs(spark, sample_logs, odds, tmp_path_factory) -> str:
    """The sample logs with `player_time` truncated to the first minute and holdout labels flipped."""
    logs_dir = tmp_path_factory.mktemp("altered")
    logs = MatchLogs(spark, sample_logs)
    results_df = logs.match_results
    flipped_label = results_df.radiant_win != results_df.match_id.isin(
        odds.match_id[odds.fold.isna()].tolist()
    )
    overrides = {
        "match_results": results_df.withColumn("radiant_win", flipped_label),
        "player_time": logs.player_time.where("times <= 60"),
    }
    for name in SCHEMAS:
        pq.write_table(
            overrides.get(name, logs.read(name)).toArrow(), logs_dir / f"{name}.parquet"
        )
    return str(logs_dir)


def test_odds_are_reciprocals_of_calibrated_probabilities(spark, sample_logs, odds):
    fold_by_match = dict(
        studies.win_prediction_study(spark, sample_logs)["match_id", "fold"].collect()
    )
    cv_rows = odds.dropna(subset="fold")
    assert dict(zip(cv_rows.match_id, cv_rows.fold)).items() <= fold_by_match.items()
    assert odds.calibrated.to_numpy() == pytest.approx(
        compute_reference_isotonic_calibration(cv_rows, odds.probability)
    )
    win_probabilities = odds.calibrated, 1 - odds.calibrated
    for side_odds, probability in zip(
        (odds.radiant_odds, odds.dire_odds), win_probabilities
    ):
        assert (side_odds.isna() == (probability == 0)).all()
        assert (side_odds * probability).dropna().to_numpy() == pytest.approx(1)


def test_matches_are_priced_out_of_sample(altered_logs, odds):
    ids, x, y = load_feature_matrix(altered_logs, "features_wealth")
    assert odds.match_id.tolist() == ids.tolist()
    for is_test in (odds.fold == 3, odds.fold.isna()):
        is_train = odds.fold.notna() & ~is_test
        expected = sigmoid(
            add_intercept(x[is_test]) @ fit_l2_logistic(x[is_train], y[is_train])
        )
        assert odds.probability[is_test].to_numpy() == pytest.approx(
            expected, abs=0.005
        )


def test_post_cutoff_data_and_holdout_labels_do_not_leak_into_odds(
    spark, altered_logs, odds
):
    altered_odds = (
        price_first_minute_wagers(spark, altered_logs).orderBy("match_id").toPandas()
    )
    assert not altered_odds.label.equals(odds.label)
    pd.testing.assert_frame_equal(
        altered_odds.drop(columns="label"), odds.drop(columns="label")
    )


def test_odds_are_null_without_labeled_matches(spark, logs_of):
    (row,) = price_first_minute_wagers(
        spark, logs_of(match_results=[{"match_id": 1}])
    ).collect()
    assert row == (1, None, None, 0.5, None, None, None)
