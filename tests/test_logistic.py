"""Check that logistic regression converges to the exact minimum of its objective."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from earlygame.models import logistic
from earlygame.models.logistic import Logistic, WinModel
from earlygame.models.passes import PassRunner, column
from tests.plain_models import (
    sigmoid,
    compute_l1_kkt_violation,
    make_synthetic_dataset,
    fit_l2_logistic,
    add_intercept,
)


@pytest.fixture(scope="module")
def examples(spark):
    return make_synthetic_dataset(spark)


def get_intercept_and_weights(model: WinModel) -> np.ndarray:
    return np.array([model.intercept, *model.weights])


@pytest.mark.parametrize("c", [0.01, 100])
def test_l2_weights_match_reference_solver(examples, c):
    features, x, y, _ = examples
    model = logistic.fit(features, Logistic("l2", c))
    assert get_intercept_and_weights(model) == pytest.approx(
        fit_l2_logistic(x, y, c), abs=1e-5
    )


@pytest.mark.parametrize("c", [0.2, 10])
def test_l1_weights_satisfy_kkt_conditions(examples, c):
    features, x, y, _ = examples
    weights = get_intercept_and_weights(logistic.fit(features, Logistic("l1", c)))
    assert compute_l1_kkt_violation(x, y, weights, c) < 1e-3
    assert c > 1 or (weights == 0).sum() >= 4


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_weights_match_mllib(examples, penalty):
    features, x, _, _ = examples
    reg_params = {"regParam": 1 / len(x), "elasticNetParam": float(penalty == "l1")}
    estimator = LogisticRegression(**reg_params, standardization=False, tol=1e-12)
    mllib_model = estimator.fit(features.vectors())
    weights = get_intercept_and_weights(logistic.fit(features, Logistic(penalty, 1)))
    assert weights == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-3
    )


def test_out_of_fold_fits_each_fold_and_candidate_separately(examples):
    features, x, y, fold_ids = examples
    candidates = [Logistic(c=5), Logistic(measures=(2,)), Logistic(measures=())]
    candidate_columns = [range(11), [*range(8), 10], range(8)]
    predictions = (
        logistic.out_of_fold(features, candidates, 3).toPandas().sort_values("match_id")
    )
    for candidate_idx, (candidate, columns) in enumerate(
        zip(candidates, candidate_columns)
    ):
        probabilities = predictions[
            predictions.candidate == candidate_idx
        ].probability.to_numpy()
        for test_mask in (fold_ids == fold for fold in range(3)):
            weights = fit_l2_logistic(
                x[~test_mask][:, columns], y[~test_mask], candidate.c
            )
            expected = sigmoid(add_intercept(x[test_mask][:, columns]) @ weights)
            assert probabilities[test_mask] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
@pytest.mark.parametrize(
    ("kept", "expected"), [("label = 1", 1), ("label = 0", 0), ("false", 0.5)]
)
def test_single_class_or_empty_input_gives_finite_weights(
    examples, penalty, kept, expected
):
    features = examples[0]
    model = logistic.fit(features.where(kept), Logistic(penalty))
    assert np.isfinite(get_intercept_and_weights(model)).all()
    probabilities = model.predict(features).toPandas().probability.to_numpy()
    assert probabilities == pytest.approx(expected, abs=1e-3)


def test_saved_model_round_trips_and_rejects_mismatched_features(
    spark, examples, tmp_path
):
    model = logistic.fit(examples[0])
    model.save(spark, str(tmp_path / "model"))
    assert WinModel.load(spark, str(tmp_path / "model")) == model
    with pytest.raises(ValueError, match="other features"):
        model.predict(examples[0].with_measures([0]))


def test_fit_raises_when_not_converged(examples, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.fit(examples[0])


def test_rejects_unknown_penalty():
    with pytest.raises(ValueError, match="penalty"):
        Logistic("elastic")


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 64), (11, 64), (11, 2)])
def test_pass_totals_are_independent_of_partitioning_and_fan_in(
    spark, partitions, fan_in
):
    def count_by_key(batch, keys):
        return (
            (key, np.array([(column(batch, "id") % 5 == key).sum(), 0])) for key in keys
        )

    runner = PassRunner(spark.range(0, 103, 1, partitions), fan_in)
    totals = runner.run(5, count_by_key, lambda key, total: total + key)
    assert {key: total.tolist() for key, total in totals.items()} == {
        key: [len(range(key, 103, 5)) + key, key] for key in range(5)
    }


def test_batch_size_per_task_is_bounded(spark, monkeypatch):
    features, x, y, _ = make_synthetic_dataset(spark, matches=5000, partitions=1)
    original_loss_sums = logistic._loss_sums

    def size_checked_loss_sums(fits, picks, measures, batch, keys):
        if len(batch) > 1_024:
            raise MemoryError(f"{len(batch)} matches at once")
        return original_loss_sums(fits, picks, measures, batch, keys)

    monkeypatch.setattr(logistic, "_loss_sums", size_checked_loss_sums)
    assert get_intercept_and_weights(logistic.fit(features)) == pytest.approx(
        fit_l2_logistic(x, y), abs=1e-5
    )
