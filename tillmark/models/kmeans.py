"""K-means with multiple restarts and several values of k in a few table scans.

``pyspark.ml`` fits one restart at a time, so ten restarts for five values of k would scan the points
a few thousand times. Here each restart first converges on a fixed-size cell summary of all points.
The restarts then run Lloyd iterations over the full table, sharing one scan per iteration,
until all of them have converged.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, expr

from tillmark.errors import InsufficientTrainingDataError
from tillmark.models.geometry import (
    Cells,
    sum_over_blocks,
    as_matrix,
    compute_cell_moments,
    cells_from_moments,
    squared_distances,
)

_MAX_ITERATIONS = 300
_SEEDING_TRIALS = 4

# A fit has converged when at most this fraction of the points is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A fitted model. Points are assigned to the nearest of ``centres``; ``clusters`` holds cluster statistics."""

    coordinates: Sequence[str]
    centres: np.ndarray
    clusters: Cells

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster mean."""
        return float(self.clusters.sizes @ self.clusters.spreads)

    def ordered_by(self, coordinate: str) -> "KMeansFit":
        """Return a copy with the clusters renumbered by descending mean of ``coordinate``."""
        means = self.clusters.means.round(9)
        order = np.lexsort((*means.T, -means[:, self.coordinates.index(coordinate)]))
        clusters = Cells(*(values[order] for values in self.clusters))
        return KMeansFit(self.coordinates, self.centres[order], clusters)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` and the ``squared_distance`` to its mean, using native Spark expressions."""

        def build_distance_sql(target: np.ndarray) -> str:
            pairs = zip(self.coordinates, target.tolist())
            return " + ".join(
                f"pow(`{name}` - ({value!r}D), 2)" for name, value in pairs
            )

        candidates = [
            f"struct({build_distance_sql(centre)} AS distance, {cluster_id} AS cluster)"
            for cluster_id, centre in enumerate(self.centres)
        ]
        distances_to_means = array(
            [expr(build_distance_sql(mean)) for mean in self.clusters.means]
        )
        nearest = array_min(array([expr(candidate) for candidate in candidates]))[
            "cluster"
        ]
        return points.withColumn("cluster", nearest).withColumn(
            "squared_distance", distances_to_means[col("cluster")]
        )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return _direct_squared_distances(centres, points).argmin(axis=0)


def _direct_squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared distances by direct subtraction, which stays accurate for nearly identical points."""
    return sum(
        np.square(centre[:, None] - point) for centre, point in zip(centres.T, points.T)
    )


def _summarize_cells(points: DataFrame, landmarks: np.ndarray) -> Cells:
    coordinates = points.columns

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch, coordinates)
        cell_ids = squared_distances(block, landmarks).argmin(axis=1)
        return compute_cell_moments(
            block - landmarks[cell_ids], cell_ids, len(landmarks)
        )

    cells = cells_from_moments(
        sum_over_blocks(
            points, compute_batch_moments, (len(landmarks), len(coordinates) + 2)
        ),
        landmarks,
    )
    if cells.sizes.all():
        return cells
    # Rounding error merged nearly identical landmarks. They are distinct points, so use them as the cell means.
    return cells._replace(sizes=np.maximum(cells.sizes, 1), means=landmarks)


def _init_centres(cells: Cells, k: int, rng: np.random.Generator) -> np.ndarray:
    """Seed with greedy k-means++ (Arthur and Vassilvitskii, 2007), then run to convergence on the weighted cells."""
    weights, means = cells.sizes, cells.means
    centres = means[rng.choice(len(means), 1, p=weights / weights.sum())]
    while len(centres) < k:
        min_distances = _direct_squared_distances(centres, means).min(axis=0)
        sampling_weights = weights * min_distances
        candidates = means[
            rng.choice(
                len(means), _SEEDING_TRIALS, p=sampling_weights / sampling_weights.sum()
            )
        ]
        costs = (
            np.minimum(_direct_squared_distances(candidates, means), min_distances)
            @ weights
        )
        centres = np.vstack([centres, candidates[costs.argmin()]])

    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels = labels
        labels = nearest_centre(means, centres)
        member_weights = (labels == np.arange(k)[:, None]) * weights
        if np.array_equal(prev_labels, labels) or not member_weights.any(axis=1).all():
            break
        centres = member_weights @ means / member_weights.sum(axis=1, keepdims=True)
    return centres[np.lexsort(centres.round(9).T)]


def _run_lloyd_iteration(
    points: DataFrame, steps: Sequence[tuple[np.ndarray, np.ndarray | None]]
) -> list[tuple[KMeansFit, float]]:
    """Compute the fit and the fraction of reassigned points for each (centres, previous centres) in one scan."""
    coordinates = points.columns
    max_k = max(len(centres) for centres, _ in steps)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = np.asfortranarray(as_matrix(batch, coordinates))
        batch_sums = []
        for centres, prev_centres in steps:
            labels = nearest_centre(block, centres)
            reassigned = (
                labels[:0]
                if prev_centres is None
                else labels[labels != nearest_centre(block, prev_centres)]
            )
            moments = compute_cell_moments(
                block - centres.T.take(labels, axis=1).T, labels, max_k
            )
            batch_sums.append(
                np.column_stack([moments, np.bincount(reassigned, minlength=max_k)])
            )
        return np.array(batch_sums)

    results = []
    for (centres, _), sums in zip(
        steps,
        sum_over_blocks(
            points, aggregate_batch, (len(steps), max_k, len(coordinates) + 3)
        ),
    ):
        clusters = cells_from_moments(sums[: len(centres), :-1], centres)
        results.append(
            (
                KMeansFit(coordinates, centres, clusters),
                sums[:, -1].sum() / clusters.sizes.sum(),
            )
        )
    return results


def _update_centres(fit: KMeansFit, landmarks: np.ndarray) -> np.ndarray:
    """Return the cluster means as the new centres, reseeding each empty cluster at the farthest landmark."""
    centres = fit.clusters.means.copy()
    for cluster_id in np.flatnonzero(fit.clusters.sizes == 0):
        centres[cluster_id] = landmarks[
            _direct_squared_distances(centres, landmarks).min(axis=0).argmax()
        ]
    return centres


def fit_kmeans_restarts(
    points: DataFrame,
    coordinates: Sequence[str],
    landmarks: np.ndarray,
    cluster_counts: Iterable[int],
    num_restarts: int = 10,
    seed: int = 42,
) -> list[KMeansFit]:
    """Run ``num_restarts`` fits per k to convergence on all ``points``, deduplicating identical initial centres.

    ``landmarks`` must be distinct points, at least as many as the largest k.
    """
    k_values = sorted(set(cluster_counts))
    if not k_values:
        return []
    points = points.select(*coordinates)
    cells = _summarize_cells(points, landmarks)
    initial_centres = [
        _init_centres(cells, k, np.random.default_rng([seed, k, n]))
        for k in k_values
        for n in range(num_restarts)
    ]
    unique_centres = {
        centres.round(9).tobytes(): centres for centres in initial_centres
    }.values()
    active_fits = [
        fit
        for fit, _ in _run_lloyd_iteration(
            points, [(centres, None) for centres in unique_centres]
        )
    ]

    converged_fits = []
    for _ in range(_MAX_ITERATIONS):
        results = _run_lloyd_iteration(
            points,
            [(_update_centres(fit, landmarks), fit.centres) for fit in active_fits],
        )
        prev_fits, active_fits = active_fits, []
        for fit, (next_fit, reassigned_fraction) in zip(prev_fits, results):
            if (
                reassigned_fraction <= _CONVERGENCE_TOLERANCE
                and fit.clusters.sizes.all()
            ):
                converged_fits.append(fit)
            else:
                active_fits.append(next_fit)
        if not active_fits:
            return converged_fits
    raise InsufficientTrainingDataError(
        f"K-means did not settle within {_MAX_ITERATIONS} iterations"
    )


def fit_kmeans(
    points: DataFrame,
    coordinates: Sequence[str],
    landmarks: np.ndarray,
    cluster_counts: Iterable[int],
    num_restarts: int = 10,
    seed: int = 42,
) -> list[KMeansFit]:
    """Return the lowest-inertia fit from :func:`fit_kmeans_restarts` for each k, in ascending order of k."""
    fits = fit_kmeans_restarts(
        points, coordinates, landmarks, cluster_counts, num_restarts, seed
    )
    # Round so that inertias differing only by summation order tie. Ties go to the restart that converged first.
    fits.sort(key=lambda fit: (fit.k, float(f"{fit.inertia:.9e}")))
    return [next(fits_for_k) for _, fits_for_k in groupby(fits, key=lambda fit: fit.k)]
