"""Distributed minimum covariance determinant (MCD) estimation for many groups of points.

Each point is a row with a `scope` grouping key and coordinates x0, x1, ... Each estimate is a row
with the location m0, m1, ... and the Cholesky factor l0_0, l1_0, ... of the scatter matrix, so
neither the points nor the scopes need to fit on one machine. See Rousseeuw and Van Driessen, "A Fast
Algorithm for the Minimum Covariance Determinant Estimator" (1999).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.llm.bisection import bisect
from earlygame.llm.shuffles import stage_to_disk
from earlygame.operators.joins import lookup_join

REWEIGHT_LEVEL = 0.975
_BINS_PER_LOG_UNIT = 64
# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349
_ESTIMATE_COLUMNS = ("scope", "start", "points", "log_det")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at a positive value."""
    shape, x = dof / 2, value / 2
    terms = range(int(x + 10 * math.sqrt(x)) + 30)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(level: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance covering a fraction `level` of normal data."""
    return bisect(
        lambda value: chi_square_cdf(value, dof) >= level, 0.0, 10.0 * dof + 100
    )


@dataclass(frozen=True)
class RobustCovariance:
    """Per-scope MCD estimator of location and covariance.

    dimensions: number of coordinates.
    least_spread: lower bound on a coordinate's standard deviation, conditional on the preceding
        coordinates. Keeps the scatter matrix invertible when a coordinate is constant for most
        points in a scope.
    support: fraction of a scope's points used for the estimate; the rest may be arbitrary outliers.
    random_starts: number of initializations from small random subsets, in addition to three
        deterministic ones.
    tolerance: iteration stops once no scope's log determinant decreases by more than this.
    """

    dimensions: int
    least_spread: float
    support: float = 0.6
    random_starts: int = 3
    tolerance: float = 0.01

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one estimate per scope, with its `points` count. The input should be materialized.

        The estimate is reweighted: it is refit on all inliers of the raw estimate from `tightest`.
        """
        return stage_to_disk(self._reweighted(points, self.tightest(points)))

    def tightest(self, points: DataFrame) -> DataFrame:
        """Return the raw MCD estimate per scope, from the support with the smallest determinant found.

        A concentration step (C-step) recomputes the mean and covariance from the points closest to
        the previous estimate. Each initialization gets two C-steps, then the best one is iterated
        until convergence.
        """
        estimates = stage_to_disk(
            self._concentrated(points, stage_to_disk(self._starts(points)))
        )
        rank = F.row_number().over(
            Window.partitionBy("scope").orderBy("log_det", "start")
        )
        ranked = self._concentrated(points, estimates).withColumn("rank", rank)
        estimates = stage_to_disk(ranked.where("rank = 1").drop("rank"))
        while True:
            max_gain, total_gain = estimates.agg(F.max("gain"), F.sum("gain")).first()
            if max_gain is None or max_gain <= self.tolerance or total_gain <= 0:
                return estimates
            estimates = stage_to_disk(self._concentrated(points, estimates))

    def with_distance(
        self, points: DataFrame, estimates: DataFrame, by: str = "x0"
    ) -> DataFrame:
        """Add the squared Mahalanobis `distance`, null where the scope has no estimate."""
        whitened = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{k} * z{k}' for k in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        distance = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return (
            lookup_join(points, estimates, "scope", by, "left")
            .selectExpr(*points.columns, *_ESTIMATE_COLUMNS[1:], *whitened)
            .selectExpr(
                *points.columns, *_ESTIMATE_COLUMNS[1:], f"{distance} AS distance"
            )
        )

    @property
    def _axes(self) -> range:
        return range(self.dimensions)

    @property
    def _lower_triangle(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    @property
    def _moments(self) -> dict[str, str]:
        first_moments = {f"m{i}": f"x{i}" for i in self._axes}
        return first_moments | {
            f"p{i}_{j}": f"x{i} * x{j}" for i, j in self._lower_triangle
        }

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build initial estimates from quartiles, distance-weighted points, all points and random subsets."""
        quartile_estimates = stage_to_disk(self._from_quartiles(points))
        coordinates = ", ".join(f"x{i}" for i in self._axes)
        subset_size = 2 * (self.dimensions + 1)
        draws = (
            f"pmod(xxhash64({seed}, {coordinates}), points)"
            for seed in range(self.random_starts)
        )
        subset_weights = (f"double({draw} < {subset_size})" for draw in draws)
        weights = F.expr(
            f"array({', '.join(['1 / (1 + distance)', '1D', *subset_weights])})"
        )
        means = (
            f"sum(w * {term}) / sum(w) AS {name}"
            for name, term in self._moments.items()
        )
        moments = (
            self.with_distance(points, quartile_estimates)
            .drop("start")
            .select("*", F.posexplode(weights).alias("start", "w"))
            .where("w > 0")
            .groupBy(*_ESTIMATE_COLUMNS)
            .agg(*map(F.expr, means))
        )
        weighted_estimates = self._estimates(moments, self.support)
        return quartile_estimates.union(
            weighted_estimates.select(quartile_estimates.columns)
        )

    def _from_quartiles(self, points: DataFrame) -> DataFrame:
        """Build a diagonal estimate from each coordinate's median and interquartile range.

        Values are rounded to limit the number of distinct values the exact percentile must track.
        """

        def cholesky_entry(i: int, j: int) -> str:
            scale = f"(q{i}[2] - q{i}[0]) / {1000 * _NORMAL_IQR}D"
            return f"greatest({scale}, {self.least_spread}D)" if i == j else "0D"

        quartiles = (
            f"percentile(rint(x{i} * 1000), array(.25, .5, .75)) q{i}"
            for i in self._axes
        )
        scope_stats = points.groupBy("scope").agg(
            F.count("*").alias("points"), *map(F.expr, quartiles)
        )
        return scope_stats.selectExpr(
            "scope",
            "-1 AS start",
            "points",
            "0D AS log_det",
            *(f"q{i}[1] / 1000 AS m{i}" for i in self._axes),
            *(f"{cholesky_entry(i, j)} AS l{i}_{j}" for i, j in self._lower_triangle),
        )

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step, aggregating points into narrow distance bins so only the bins need sorting.

        The bin that straddles the support cutoff gets a fractional weight.
        """
        distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
        sums = (
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        )
        means = (
            F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
            for name in self._moments
        )
        moments = (
            self.with_distance(points, estimates)
            .groupBy(*_ESTIMATE_COLUMNS, distance_bin)
            .agg(F.count("*").alias("n"), *sums)
            .withColumn("part", self._part_of_ring())
            .groupBy(*_ESTIMATE_COLUMNS)
            .agg(*means)
        )
        return self._estimates(moments, self.support)

    def _part_of_ring(self) -> Column:
        window = Window.partitionBy("scope", "start")
        n_closer = F.sum("n").over(window.orderBy("ring")) - F.col("n")
        fraction = (self.support * F.sum("n").over(window) - n_closer) / F.col("n")
        return F.greatest(F.least(fraction, F.lit(1.0)), F.lit(0.0))

    def _reweighted(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        is_inlier = F.col("distance") <= chi_square_quantile(
            REWEIGHT_LEVEL, self.dimensions
        )
        means = (
            F.expr(f"avg({term}) AS {name}") for name, term in self._moments.items()
        )
        inliers = self.with_distance(points, estimates).where(is_inlier)
        return self._estimates(
            inliers.groupBy(*_ESTIMATE_COLUMNS).agg(*means), REWEIGHT_LEVEL
        )

    def _estimates(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Cholesky-factor the covariances, correcting for truncation to the innermost `fraction` of points."""
        dof = self.dimensions
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )

        def cholesky_entry(i: int, j: int) -> str:
            previous_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            residual = (
                f"{consistency_factor}D * (p{i}_{j} - m{i} * m{j}){previous_terms}"
            )
            diagonal = f"sqrt(greatest({residual}, {self.least_spread**2}D))"
            return diagonal if i == j else f"({residual}) / l{j}_{j}"

        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return moments.selectExpr(
            *_ESTIMATE_COLUMNS[:-1],
            "log_det AS before",
            *(f"m{i}" for i in self._axes),
            *(f"{cholesky_entry(i, j)} AS l{i}_{j}" for i, j in self._lower_triangle),
        ).selectExpr("*", f"{log_det} AS log_det", "before - log_det AS gain")
