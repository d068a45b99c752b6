"""Regularised logistic regression on unscaled features.

All folds and candidates are fitted together by Newton's method. One pass over the matches
aggregates every unconverged fit's gradient and Hessian, whose size depends only on the number of
features, and convergence takes five to fifteen passes. Fitting them one by one with a gradient
method takes tens to hundreds of passes for each of up to a hundred fits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS
from earlygame.models.passes import (
    KeyedArrays,
    PassRunner,
    column,
    measure_matrix,
    pick_entries,
)
from earlygame.operators.features import FeatureSet
from earlygame.sources.storage import collect_bounded, create_local_table, materialize

MAX_PASSES = 200
MAX_WEIGHTS = 10_000
# Limits the memory a task uses for partial aggregates.
FITS_AT_ONCE = 256
# Limits a task's working arrays, which take over 10 KB per match.
ROWS_AT_ONCE = 1_024
# A fit has converged once a step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-7
# Keeps the Hessian invertible despite collinear features: a team's picks always sum to five.
DAMPING = 1e-12
WEIGHT_SCHEMA = "feature_index INT, feature_name STRING, weight DOUBLE"


@dataclass(frozen=True)
class Logistic:
    """Minimises `c` times the summed log loss plus a penalty on all weights but the intercept.

    The penalty is the sum of absolute weights ('l1') or half the sum of their squares ('l2').
    `measures` limits the model to the measures at those indices; picks are always used.
    """

    penalty: str = "l2"
    c: float = 1.0
    measures: tuple[int, ...] | None = None

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError("the penalty must be 'l1' or 'l2', and c must be positive")


RIDGE = Logistic("l2", c=1)
LASSO = Logistic("l1", c=10)


@dataclass(frozen=True)
class WinModel:
    """A fitted model: the log-odds of a Radiant win are the intercept plus weighted features."""

    names: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    cutoff: int = CUTOFF_SECONDS

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as one row per feature, with the intercept at index -1."""
        rows = zip(range(len(self.names)), self.names, self.weights)
        return create_local_table(
            spark, [(-1, "intercept", self.intercept), *rows], WEIGHT_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the weights table and the cutoff to `path`, and return the weights table."""
        model_df = self.table(spark).withColumn("cutoff", F.lit(self.cutoff))
        return materialize(model_df.coalesce(1), path).drop("cutoff")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WinModel":
        """Read a saved model."""
        model_df = spark.read.schema(f"{WEIGHT_SCHEMA}, cutoff INT").parquet(path)
        rows = collect_bounded(
            model_df.fillna(CUTOFF_SECONDS, "cutoff"), MAX_WEIGHTS, "weights"
        )
        _, names, weights, cutoffs = zip(*sorted(rows))
        return cls(names[1:], weights[0], weights[1:], cutoffs[0])

    def predict(self, features: FeatureSet) -> DataFrame:
        """Return the feature set's rows with the `probability` of a Radiant win."""
        features.require(self.names, self.cutoff)
        literals = ", ".join(
            f"{weight!r}D" for weight in (self.intercept, *self.weights)
        )
        weights = F.expr(f"array({literals})")
        return features.rows.withColumn(
            "probability", _predict_probability(features, weights)
        )


def fit(examples: FeatureSet, candidate: Logistic = RIDGE) -> WinModel:
    """Fit one model to all examples, which must be labelled and materialized."""
    return fit_candidates(examples, [candidate])[0]


def fit_candidates(
    examples: FeatureSet, candidates: Sequence[Logistic]
) -> list[WinModel]:
    """Fit several models in shared passes. Each has only the features that its candidate uses."""
    solvers = [_NewtonSolver(examples, candidate) for candidate in candidates]
    models = []
    for solver, solution in zip(solvers, _minimise(examples, solvers)):
        intercept, *weights = solution[solver.columns].tolist()
        names = tuple(examples.names[index - 1] for index in solver.columns[1:])
        models.append(WinModel(names, intercept, tuple(weights), examples.cutoff))
    return models


def out_of_fold(
    examples: FeatureSet, candidates: Sequence[Logistic], folds: int
) -> DataFrame:
    """Predict every match with each candidate, using a model trained on the other folds."""
    return _predict_folds(examples, candidates, range(folds), np.not_equal)


def predict_expanding_window(
    examples: FeatureSet, candidate: Logistic, folds: Sequence[int]
) -> DataFrame:
    """Predict every match in the given folds, using a model trained on all earlier folds."""
    return _predict_folds(examples, [candidate], folds, np.greater)


def _predict_folds(
    examples: FeatureSet,
    candidates: Sequence[Logistic],
    folds: Sequence[int],
    is_train_fold: Callable,
) -> DataFrame:
    keys = [(index, fold) for index in range(len(candidates)) for fold in folds]
    solvers = [
        _NewtonSolver(examples, candidates[index], partial(is_train_fold, fold))
        for index, fold in keys
    ]
    models = create_local_table(
        examples.rows.sparkSession,
        [(*key, weights) for key, weights in zip(keys, _minimise(examples, solvers))],
        "candidate INT, fold INT, weights ARRAY<DOUBLE>",
    )
    probability = _predict_probability(examples, F.col("weights")).alias("probability")
    # Safe to broadcast: one row of weights per fit, regardless of the number of matches.
    joined = examples.rows.join(F.broadcast(models), "fold")
    return joined.select("candidate", "match_id", "label", "fold", probability)


def _predict_probability(features: FeatureSet, weights: Column) -> Column:
    """Return the sigmoid of a row's weighted features. `weights` starts with the intercept."""
    measure_weights = F.slice(
        weights, len(features.pick_names) + 2, len(features.measure_names)
    )
    terms = F.zip_with(
        "measures",
        measure_weights,
        lambda value, weight: F.coalesce(value, F.lit(0.0)) * weight,
    )
    pick_logit = F.aggregate(
        "picks", weights[0], lambda acc, pick: acc + weights[pick + 1]
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, pick_logit, lambda acc, term: acc + term))
    )


class _DesignMatrix:
    """The feature matrix of one batch. The intercept is encoded as a pick present in every match.

    Picks are sparse, so their block of the Hessian is accumulated over each match's pick pairs.
    """

    def __init__(self, batch: pa.RecordBatch, picks: int, measures: int):
        self.batch = batch
        self.measures = measure_matrix(batch, measures)
        self.flags = np.zeros((batch.num_rows, 1 + picks))
        rows, pick_indices = pick_entries(batch)
        self.flags[:, 0] = self.flags[rows, 1 + pick_indices] = 1
        self._rows, self._picked = np.nonzero(self.flags)
        row_starts = np.searchsorted(self._rows, self._rows)
        pair_counts = np.arange(len(row_starts)) - row_starts + 1
        offsets = (row_starts + pair_counts - pair_counts.cumsum()).repeat(pair_counts)
        higher = self._picked.repeat(pair_counts)
        lower = self._picked[np.arange(len(offsets)) + offsets]
        self._pair_rows = self._rows.repeat(pair_counts)
        self._pairs = higher * (higher + 1) // 2 + lower

    def pick_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return the contribution of the picks and intercept to each match's log-odds."""
        return np.bincount(self._rows, weights[self._picked])

    def pair_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the matches containing each pick pair, as a packed lower triangle."""
        width = self.flags.shape[1]
        return np.bincount(
            self._pairs, values[self._pair_rows], width * (width + 1) // 2
        )


class _NewtonSolver:
    """Newton solver state for one model, over the intercept, picks and selected measures."""

    def __init__(
        self,
        examples: FeatureSet,
        candidate: Logistic,
        uses_fold: Callable | None = None,
    ):
        first_measure = 1 + len(examples.pick_names)
        self.columns = np.arange(1 + len(examples.names))
        if candidate.measures is not None:
            measure_columns = first_measure + np.array(candidate.measures, int)
            self.columns = np.append(self.columns[:first_measure], measure_columns)
        reg_strength = (self.columns > 0) / candidate.c
        self.l1 = reg_strength * (candidate.penalty == "l1")
        self.l2 = reg_strength * (candidate.penalty == "l2")
        self.uses_fold = uses_fold
        self.trial = self.best = np.zeros(len(self.columns))
        self.lowest, self.promised = np.inf, np.inf

    @property
    def finished(self) -> bool:
        return self.promised < TOLERANCE * (1 + self.lowest)

    def loss_sums(self, design: _DesignMatrix) -> np.ndarray:
        """Return a batch's log loss, gradient and Hessian lower triangle at the trial weights."""
        label = column(design.batch, "label")
        width = design.flags.shape[1]
        x = design.measures.take(self.columns[width:] - width, axis=1)
        train_mask = self.uses_fold is None or self.uses_fold(
            column(design.batch, "fold")
        )
        logits = design.pick_odds(self.trial) + x @ self.trial[width:]
        positive_loss = np.logaddexp(0, -logits)
        negative_loss = np.logaddexp(0, logits)
        loss = np.sum(train_mask * np.where(label, positive_loss, negative_loss))
        residuals = train_mask * np.where(
            label, -np.exp(-negative_loss), np.exp(-positive_loss)
        )
        hessian_weights = train_mask * np.exp(-(positive_loss + negative_loss))
        weighted = np.vstack([residuals, x.T * hessian_weights])
        sums = np.hstack([weighted @ design.flags, weighted @ x])
        measure_rows = sums[1:][np.tri(*sums[1:].shape, width, dtype=bool)]
        return np.concatenate(
            [[loss], sums[0], design.pair_sums(hessian_weights), measure_rows]
        )

    def newton_step(self, sums: np.ndarray) -> np.ndarray:
        """Return the objective, predicted decrease, subgradient and next weights from total sums."""
        weights, size = self.trial, len(self.trial)
        hessian = np.zeros((size, size))
        hessian[np.tri(size, dtype=bool)] = sums[1 + size :]
        hessian += np.tril(hessian, -1).T
        hessian += np.diag(self.l2 + DAMPING * (1 + hessian.diagonal()))
        gradient = sums[1 : 1 + size] + self.l2 * weights
        objective = sums[0] + self.l1 @ np.abs(weights) + self.l2 @ weights**2 / 2
        predicted_decrease, next_weights = _minimise_l1_quadratic(
            weights, gradient, hessian, self.l1
        )
        return np.concatenate(
            [
                [objective, predicted_decrease],
                gradient + self.l1 * np.sign(weights),
                next_weights,
            ]
        )

    def advance(self, step: np.ndarray) -> None:
        """Take the Newton step, or backtrack if the trial weights increased the objective."""
        (objective, predicted_decrease), (subgradient, next_weights) = step[
            :2
        ], np.split(step[2:], 2)
        if objective <= self.lowest * (1 + TOLERANCE):
            self.best, self.lowest, self.trial, self.promised = (
                self.trial,
                objective,
                next_weights,
                predicted_decrease,
            )
        else:
            # Backtrack to where the endpoint tangents cross: halfway, or just before a sharp rise.
            direction = self.trial - self.best
            descent_rate = 2 * self.promised
            backtrack_fraction = (objective - self.lowest + descent_rate) / (
                subgradient @ direction + descent_rate
            )
            self.trial = self.trial - min(backtrack_fraction, 1 - DAMPING) * direction


def _minimise(examples: FeatureSet, fits: Sequence[_NewtonSolver]) -> np.ndarray:
    """Return the optimal weights as one row per fit, covering the intercept and all features."""
    runner = PassRunner(examples.rows, batch_rows=ROWS_AT_ONCE)
    feature_counts = len(examples.pick_names), len(examples.measure_names)
    for start in range(0, len(fits), FITS_AT_ONCE):
        _run_until_converged(runner, fits[start : start + FITS_AT_ONCE], feature_counts)
    solutions = np.zeros((len(fits), 1 + sum(feature_counts)))
    for solution, solver in zip(solutions, fits):
        solution[solver.columns] = solver.trial
    return solutions


def _run_until_converged(
    runner: PassRunner,
    solvers: Sequence[_NewtonSolver],
    feature_counts: tuple[int, int],
) -> None:
    for _ in range(MAX_PASSES):
        summarise = partial(_loss_sums, solvers, *feature_counts)
        finalise = partial(_newton_step, solvers)
        steps = runner.run(len(solvers), summarise, finalise)
        for key, step in steps.items():
            solvers[key].advance(step)
        solvers = [solvers[key] for key in sorted(steps) if not solvers[key].finished]
        if not solvers:
            return
    raise ArithmeticError(
        f"logistic regression did not converge within {MAX_PASSES} passes"
    )


def _loss_sums(
    fits, picks: int, measures: int, batch: pa.RecordBatch, keys: range
) -> KeyedArrays:
    design = _DesignMatrix(batch, picks, measures)
    return ((key, fits[key].loss_sums(design)) for key in keys)


def _newton_step(fits, key: int, sums: np.ndarray) -> np.ndarray:
    return fits[key].newton_step(sums)


def _minimise_l1_quadratic(start, gradient, hessian, l1) -> tuple[float, np.ndarray]:
    """Minimise a quadratic plus an L1 penalty; return the objective decrease and the minimiser.

    Uses an active-set method: with the signs fixed, the problem is a linear system. Each iteration
    moves towards its solution and clamps weights that would change sign to exactly 0, until the
    objective stops improving.
    """

    def objective(points: np.ndarray) -> np.ndarray:
        deltas = points - start
        return ((gradient + deltas @ hessian / 2) * deltas).sum(-1) + np.abs(
            points
        ) @ l1

    point, penalised = start, l1 > 0
    for _ in range(4 * len(start)):
        point_gradient = gradient + hessian @ (point - start)
        sign = penalised * np.sign(np.where(point != 0, point, -point_gradient))
        free = (point != 0) | (np.abs(point_gradient) > l1)
        while True:
            direction = np.zeros_like(point)
            direction[free] = -np.linalg.solve(
                hessian[np.ix_(free, free)], (point_gradient + l1 * sign)[free]
            )
            blocked = (point == 0) & (direction * sign < 0)
            if not blocked.any():
                break
            free &= ~blocked
        zero_crossings = np.divide(
            -point,
            direction,
            out=np.full_like(point, np.inf),
            where=direction * sign < 0,
        )
        step_sizes = np.append(1.0, zero_crossings[zero_crossings < 1])[:, None]
        trial_points = np.where(
            step_sizes >= zero_crossings, 0.0, point + step_sizes * direction
        )
        best = objective(trial_points).argmin()
        decrease = objective(point) - objective(trial_points[best])
        point = trial_points[best]
        if best == 0 and decrease <= 1e-4 * abs(objective(start) - objective(point)):
            break
    total_decrease = objective(start) - objective(point)
    return (total_decrease, point) if total_decrease > 0 else (0.0, start)
