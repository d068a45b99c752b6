"""Skill ratings adjusted for the strength of teammates and opponents.

A match's margin is the winners' ratings minus the losers'. The ratings minimise the total logistic
loss ln(1 + exp(-margin)) plus an L2 penalty of half their sum of squares. There is one parameter
per account, so ratings, gradients and the L-BFGS history all stay on the executors. Only their dot
products are collected, as in Chen et al., "Large-scale L-BFGS using MapReduce" (2014).
"""

from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.functions.sides import side_won
from earlygame.models.rating_blocks import RatingBlocks
from earlygame.operators.matches import filter_decided
from earlygame.operators.players import filter_identified_accounts, with_side
from earlygame.sources.storage import scratch_table

TOLERANCE = 0.01
MAX_ITERATIONS = 500
# Number of previous steps used to compute the next search direction.
LBFGS_HISTORY_SIZE = 3


def build_appearances(match_results: DataFrame, players: DataFrame) -> DataFrame:
    """Return the win flag and margin sign for each identified account in each decided match."""
    return (
        with_side(filter_identified_accounts(players))
        .join(filter_decided(match_results), "match_id")
        .groupBy("match_id", "account_id")
        .agg(F.bool_or(side_won()).alias("won"), F.bool_or(~side_won()).alias("lost"))
        .selectExpr("match_id", "account_id", "won", "int(won) - int(lost) AS sign")
    )


def fit_skill_ratings(
    appearances: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit ratings to `build_appearances` output and return matches, wins and rating per account.

    The L2 penalty makes the objective strongly convex, so the gradient norm bounds the error of
    every rating. Optimisation stops once that norm is within `tolerance`.
    """
    with closing(
        RatingBlocks(scratch_table(appearances), LBFGS_HISTORY_SIZE)
    ) as blocks:
        for _ in range(MAX_ITERATIONS):
            gram, gradient_norm = blocks.dot_products()
            if gradient_norm <= tolerance:
                return blocks.table()
            blocks.move(_lbfgs_direction_coefficients(gram))
    raise ArithmeticError(
        f"the ratings did not converge within {MAX_ITERATIONS} iterations"
    )


def _lbfgs_direction_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return the next step's basis coefficients, using the two-loop recursion or backtracking."""
    coeffs = np.zeros(len(gram))
    step_indices = range(1, len(gram), 2)
    if not step_indices:
        return coeffs - 0.5
    # Fraction of the last step that overshot the minimum along its search direction.
    overshoot = gram[0, 1] / gram[1, 2]
    if overshoot > 0.45:
        coeffs[1] = -overshoot
        return coeffs
    coeffs[0], alphas = -1.0, {}
    for i in step_indices:
        alphas[i] = gram[i] @ coeffs / gram[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    coeffs *= gram[1, 2] / gram[2, 2]
    for i in reversed(step_indices):
        coeffs[i] += alphas[i] - gram[i + 1] @ coeffs / gram[i, i + 1]
    return coeffs
