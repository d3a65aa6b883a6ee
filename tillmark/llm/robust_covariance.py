"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose covariance has
the smallest determinant. It is found with concentration steps (C-steps): select the points nearest to the
current estimate, then refit. Each step aggregates moments by group and distance bin, so a group's points
are never sorted or collected, and the estimates stay in a DataFrame.

Every covariance is regularized by adding the identity matrix. Points must therefore be scaled so that 1 is
the smallest meaningful difference. The matrix stays invertible even if a feature is constant for most points.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    min_by,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize, union_all

_DISTANCE_BINS_PER_DOUBLING = 8
_LOG_DETERMINANT_TOLERANCE = 0.01
# With many outliers the raw MCD covariance is inflated, and one reweighting step does not fully correct it.
_REWEIGHTING_STEPS = 2


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the correction factor for a covariance estimated from the central ``fraction`` of Gaussian data."""
    variance = 2 / (9 * (dof + 2))
    cube_root = (chi_square_quantile(fraction, dof) / (dof + 2)) ** (1 / 3)
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(size) for column in range(row + 1)]


def squared_distance(n_features: int) -> Column:
    """Compute the squared Mahalanobis distance from the ``point``, ``center`` and ``precision`` columns."""
    deltas = [f"(point[{axis}] - center[{axis}])" for axis in range(n_features)]
    terms = [
        f"{1 + (i != j)} * {deltas[i]} * {deltas[j]} * precision[{i * n_features + j}]"
        for i, j in _lower_triangle_indices(n_features)
    ]
    return greatest(expr(" + ".join(terms)), lit(0.0))


def _moment_expressions(n_features: int) -> dict[str, str]:
    """Return SQL expressions for a point's contribution to the count, sums and sums of products."""
    sums = {f"sum_{axis}": f"point[{axis}]" for axis in range(n_features)}
    return {
        "points": "1D",
        **sums,
        **{
            f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _lower_triangle_indices(n_features)
        },
    }


def _sum_moments(n_features: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(n_features).items()
    ]


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return ``inverse`` and ``log_determinant`` of a flattened positive definite matrix (Gauss-Jordan elimination)."""

    def apply_pivot(state: Column, k: Column) -> Column:
        current = state["inverse"]
        pivot = current[k * size + k]

        def update_entry(value: Column, i: Column) -> Column:
            row, column = (i / size).cast("int"), i % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - current[row * size + k] * current[k * size + column] / pivot
                )
            )

        log_determinant = state["log_determinant"] + log(pivot)
        return struct(
            transform(current, update_entry).alias("inverse"),
            log_determinant.alias("log_determinant"),
        )

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<inverse: array<double>, log_determinant: double>"
    )
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, apply_pivot)


def _estimate_from_moments(
    moments: DataFrame, n_features: int, correction_factor: float = 1.0
) -> DataFrame:
    """Compute ``center``, ``precision`` and ``log_determinant`` from aggregated moments."""
    mean = [f"(sum_{axis} / points)" for axis in range(n_features)]
    covariance = [
        f"{correction_factor}D * (sum_{max(i, j)}_{min(i, j)} / points - {mean[i]} * {mean[j]}) + {int(i == j)}"
        for i in range(n_features)
        for j in range(n_features)
    ]
    inverted = _invert_matrix(expr(f"array({', '.join(covariance)})"), n_features)
    return moments.select(
        *[
            name
            for name in moments.columns
            if name not in _moment_expressions(n_features)
        ],
        expr(f"array({', '.join(mean)}) AS center"),
        inline(array(inverted)).alias("precision", "log_determinant"),
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Refit on the nearest ``support_fraction`` of each group. The distance bin at the cutoff gets partial weight."""
    distance_bin = floor(
        log2(squared_distance(n_features) + 1e-3) * _DISTANCE_BINS_PER_DOUBLING
    ).alias("ring")
    trial_keys = ["group", "start", "previous"]
    bin_moments = (
        join_lookup(
            points,
            estimates.withColumn("previous", col("log_determinant")),
            "group",
            "point",
        )
        .groupBy(*trial_keys, distance_bin)
        .agg(*_sum_moments(n_features))
    )
    trial_window = Window.partitionBy(*trial_keys)
    preceding_count = F.sum("points").over(trial_window.orderBy("ring")) - col("points")
    bin_weight = least(
        (support_fraction * F.sum("points").over(trial_window) - preceding_count)
        / col("points"),
        lit(1.0),
    )
    support_moments = (
        bin_moments.withColumn("taken", bin_weight)
        .filter("taken > 0")
        .groupBy(*trial_keys)
        .agg(
            *[
                expr(f"sum(taken * {name}) AS {name}")
                for name in _moment_expressions(n_features)
            ]
        )
    )
    return _estimate_from_moments(
        support_moments, n_features, _consistency_factor(support_fraction, n_features)
    )


def _approximate_medians(points: DataFrame) -> DataFrame:
    """Return each group's coordinate-wise median as ``center``, using a histogram of values rounded to integers."""
    axis_window = Window.partitionBy("group", "axis")
    return (
        points.select("group", posexplode("point").alias("axis", "value"))
        .groupBy("group", "axis", rint("value").alias("value"))
        .count()
        .withColumn(
            "share",
            F.sum("count").over(axis_window.orderBy("value"))
            / F.sum("count").over(axis_window),
        )
        .filter("share >= 0.5")
        .groupBy("group", "axis")
        .agg(F.min("value").alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("center"))
    )


def _initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    """Return two initial estimates per group: the empirical estimate, and the median with identity covariance."""
    empirical = _estimate_from_moments(
        points.groupBy("group").agg(*_sum_moments(n_features)), n_features
    )
    spherical = _approximate_medians(points).withColumn(
        "precision",
        lit([float(i == j) for i in range(n_features) for j in range(n_features)]),
    )
    return union_all(
        estimate.withColumns({"start": lit(start_id), "log_determinant": lit(math.inf)})
        for start_id, estimate in enumerate([empirical, spherical])
    )


def fit_robust_covariances(
    points: DataFrame,
    n_features: int,
    support_fraction: float = 0.5,
    inlier_quantile: float = 0.975,
) -> DataFrame:
    """Estimate a robust ``center`` and flattened ``precision`` matrix for each ``group``.

    ``points`` should be materialized and have ``point`` arrays of length ``n_features``. Each initial
    estimate is refined with C-steps on ``support_fraction`` of its group until the determinant converges,
    and the one with the lower determinant is selected. It is then refit on all points within its
    ``inlier_quantile``, which recovers the statistical efficiency lost by fitting on a subset.
    """
    is_improving = col("previous") - col("log_determinant") > _LOG_DETERMINANT_TOLERANCE
    active = materialize(_initial_estimates(points, n_features))
    converged = []
    while not converged or not active.isEmpty():
        updated = materialize(
            _run_concentration_step(points, active, n_features, support_fraction)
        )
        active = updated.filter(is_improving)
        converged.append(updated.filter(~is_improving))
    best = min_by(
        struct("center", "precision"), struct("log_determinant", "start")
    ).alias("best")
    estimates = materialize(
        union_all(converged).groupBy("group").agg(best).select("group", "best.*")
    )
    is_inlier = squared_distance(n_features) <= chi_square_quantile(
        inlier_quantile, n_features
    )
    for _ in range(_REWEIGHTING_STEPS):
        inlier_points = join_lookup(points, estimates, "group", "point").filter(
            is_inlier
        )
        moments = inlier_points.groupBy("group").agg(*_sum_moments(n_features))
        estimates = materialize(
            _estimate_from_moments(
                moments, n_features, _consistency_factor(inlier_quantile, n_features)
            ).drop("log_determinant")
        )
    return estimates
