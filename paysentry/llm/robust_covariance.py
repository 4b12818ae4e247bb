"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in the DataFrame API.

The MCD estimate is the mean and covariance of the most concentrated half of a cohort. It is fitted
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) starting from the
coordinate-wise median, and then reweighted. Each covariance is regularised by adding the identity
(following Boudt et al., 2020), so that a mostly constant coordinate doesn't make it singular.

Each step is one aggregation over all points. It sums their moments by cohort and distance bin
(`ring`), then selects bins by increasing distance, so no task has to hold a whole cohort's points.
"""

from functools import reduce
from itertools import combinations_with_replacement
from math import ceil, exp, lgamma, log
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.relations import join_lookup
from paysentry.session import truncate_lineage

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975
_BINS_PER_LOG_UNIT = 64
_LOG_DETERMINANT_TOLERANCE = 0.01
_COHORTS_PER_TASK = 2_000


def fit_robust_covariance(
    points: DataFrame, n_dims: int, max_steps: int = 30
) -> DataFrame:
    """Fit an `estimate` per `cohort` from a `point` array and a well-distributed `spread` salt key.

    An estimate holds the cohort's row count (`rows`), `centre`, row-major `precision` matrix and
    covariance `log_determinant`. Coordinates should be scaled so that one unit is the smallest
    meaningful deviation. The points are read once per step, so they should be materialised.
    """
    point, axes = F.col("point"), range(n_dims)
    initial_estimate = F.struct(
        F.count("*").alias("rows"),
        F.array(*(F.median(F.round(point[i], 1)) for i in axes)).alias("centre"),
        F.lit([float(i == j) for i in axes for j in axes]).alias("precision"),
        F.lit(float("inf")).alias("log_determinant"),
    )
    estimates = truncate_lineage(
        points.groupBy("cohort").agg(initial_estimate.alias("estimate"))
    )
    n_partitions = max(1, ceil(estimates.count() / _COHORTS_PER_TASK))
    distance = squared_mahalanobis_distance(point, F.col("estimate"), n_dims)
    distance_bin = F.floor(F.log1p(distance) * _BINS_PER_LOG_UNIT).alias("ring")
    moments = _distance_bin_moments(n_dims)

    def refit(
        estimates: DataFrame, bin_weight: Column, estimate_expr: Column
    ) -> DataFrame:
        improvement = F.col("previous") - F.col("estimate.log_determinant")
        return truncate_lineage(
            join_lookup(points, estimates, "cohort", "spread")
            .groupBy("cohort", distance_bin)
            .agg(*moments)
            .repartition(n_partitions, "cohort")
            .withColumn("weight", bin_weight)
            .groupBy("cohort")
            .agg(estimate_expr.alias("estimate"), F.max("previous").alias("previous"))
            .select(
                "cohort",
                "estimate",
                (improvement > _LOG_DETERMINANT_TOLERANCE).alias("moving"),
            )
        )

    cohort_window = Window.partitionBy("cohort")
    n_closer = F.sum("n").over(cohort_window.orderBy("ring")) - F.col("n")
    remaining_support = (
        F.ceil(F.sum("n").over(cohort_window) * _SUPPORT_FRACTION) - n_closer
    )
    support_weight = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), remaining_support / F.col("n"))
    )
    c_step_estimate = _weighted_estimate(n_dims, _SUPPORT_FRACTION)
    for _ in range(max_steps):
        estimates = refit(estimates, support_weight, c_step_estimate)
        if not estimates.agg(F.bool_or("moving")).first()[0]:
            break

    cutoff_bin = (
        log(1 + chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims)) * _BINS_PER_LOG_UNIT
    )
    inlier_weight = F.greatest(
        support_weight, (F.col("ring") <= cutoff_bin).cast("double")
    )
    reweighted_estimate = _weighted_estimate(n_dims, _REWEIGHTING_QUANTILE)
    return refit(estimates, inlier_weight, reweighted_estimate).drop("moving")


def squared_mahalanobis_distance(
    point: Column, estimate: Column, n_dims: int
) -> Column:
    """Compute the squared Mahalanobis distance of a point from an estimate's centre."""
    delta = [point[i] - estimate["centre"][i] for i in range(n_dims)]
    terms = (
        delta[i]
        * delta[j]
        * estimate["precision"][i * n_dims + j]
        * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(reduce(add, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for `dof` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    half_x, shape = x / 2, dof / 2
    return sum(
        exp((shape + k) * log(half_x) - half_x - lgamma(shape + k + 1))
        for k in range(1000)
    )


def _distance_bin_moments(n_dims: int) -> list[Column]:
    point, axes = F.col("point"), range(n_dims)
    pairs = combinations_with_replacement(axes, 2)
    return [
        F.count("*").alias("n"),
        F.max("estimate.log_determinant").alias("previous"),
        *(F.sum(point[i]).alias(f"sum_{i}") for i in axes),
        *(F.sum(point[i] * point[j]).alias(f"sum_{i}_{j}") for i, j in pairs),
    ]


def _weighted_estimate(n_dims: int, fraction: float) -> Column:
    """Aggregate weighted bins into an estimate, corrected for using only the closest `fraction`."""
    correction = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )
    weight, axes = F.col("weight"), range(n_dims)

    def mean(moment: str) -> Column:
        return F.sum(weight * F.col(moment)) / F.sum(weight * F.col("n"))

    centre = [mean(f"sum_{i}") for i in axes]
    upper_triangle = {
        (i, j): (mean(f"sum_{i}_{j}") - centre[i] * centre[j]) * correction
        + float(i == j)
        for i, j in combinations_with_replacement(axes, 2)
    }
    covariance = F.array(
        *(upper_triangle[min(i, j), max(i, j)] for i in axes for j in axes)
    )
    initial = F.struct(
        F.sum("n").alias("rows"),
        F.array(*centre).alias("centre"),
        covariance.alias("precision"),
        F.lit(0.0).alias("log_determinant"),
    )
    return F.aggregate(
        F.lit(list(axes)), initial, lambda acc, k: _gauss_jordan_step(acc, k, n_dims)
    )


def _gauss_jordan_step(estimate: Column, k: Column, n_dims: int) -> Column:
    """Apply an in-place Gauss-Jordan step at pivot `k`. One step per axis inverts the matrix."""
    matrix = estimate["precision"]
    pivot = matrix[k * n_dims + k]

    def update_entry(value: Column, index: Column) -> Column:
        i = F.floor(index / n_dims).cast("int")
        j = index % n_dims
        return (
            F.when((i == k) & (j == k), 1 / pivot)
            .when(i == k, value / pivot)
            .when(j == k, -value / pivot)
            .otherwise(value - matrix[i * n_dims + k] * matrix[k * n_dims + j] / pivot)
        )

    return estimate.withField("precision", F.transform(matrix, update_entry)).withField(
        "log_determinant", estimate["log_determinant"] + F.log(pivot)
    )
