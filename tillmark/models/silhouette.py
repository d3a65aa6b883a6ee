"""Mean silhouette scores (Rousseeuw, 1987) using Euclidean distance, computed in two scans.

The exact score needs all pairwise distances. Spark's ``ClusteringEvaluator`` avoids that only by
using squared distances, which is a different metric. Here the first scan summarizes the points of
each label into small cells. The second scores every point against those cells, approximating its mean
distance to a cell's points as ``sqrt(squared distance to the cell mean + cell spread)``. This is exact
for cells of identical points; otherwise the mean score is typically accurate to within 0.005.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.models.geometry import (
    Cells,
    sum_over_blocks,
    as_matrix,
    compute_cell_moments,
    cells_from_moments,
    squared_distances,
)

_ROUNDING_TOLERANCE = 1e-12


class Labelling(NamedTuple):
    """A cluster assignment: the ``landmarks`` per label, and a function ``of`` mapping batch rows to label indices."""

    landmarks: Sequence[np.ndarray]
    of: Callable[[pa.RecordBatch], np.ndarray]


class SilhouetteTotals(NamedTuple):
    """The point count and sum of silhouette scores for each label."""

    sizes: np.ndarray
    sums: np.ndarray

    @property
    def mean(self) -> float:
        """The mean score of all points."""
        return float(self.sums.sum() / self.sizes.sum())


def _build_label_cells(moments: np.ndarray, landmarks: np.ndarray) -> Cells:
    """Build one label's cells from the moments of the points near, and exactly equal to, each landmark.

    A point shared by many customers is likely to be a landmark. Its duplicates get a separate
    cell, since a few neighbours would otherwise inflate the estimated distance between them.
    """
    neighbours = moments[:, 0]
    exact_matches = moments[:, 1]
    duplicates = exact_matches * (exact_matches[:, :1] > 1)
    remaining = neighbours + exact_matches - duplicates
    return cells_from_moments(
        np.vstack([remaining, duplicates]), np.vstack([landmarks, landmarks])
    ).occupied()


def _scores(
    block: np.ndarray, labels: np.ndarray, cells_by_label: Sequence[Cells]
) -> np.ndarray:
    def sum_distances(cells: Cells) -> np.ndarray:
        squares = squared_distances(block, cells.means)
        squares += cells.spreads - _ROUNDING_TOLERANCE
        return np.sqrt(np.maximum(squares, 0, out=squares), out=squares) @ cells.sizes

    sizes = np.array([cells.sizes.sum() for cells in cells_by_label])
    distance_sums = np.column_stack([sum_distances(cells) for cells in cells_by_label])
    label_mask = labels[:, None] == np.arange(len(sizes))
    peer_counts = sizes[labels] - 1
    intra_distance = distance_sums[label_mask] / np.maximum(peer_counts, 1)
    inter_distance = np.where(label_mask, np.inf, distance_sums / sizes).min(axis=1)
    scale = np.maximum(intra_distance, inter_distance)
    is_defined = (peer_counts > 0) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_distance - intra_distance,
        scale,
        out=np.zeros(len(block)),
        where=is_defined,
    )


def _compute_landmark_offsets(
    block: np.ndarray, labels: np.ndarray, landmarks: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest landmark within its label, and its offset from that landmark."""
    nearest = np.empty(len(block), np.intp)
    offsets = np.empty_like(block)
    for label in np.unique(labels):
        label_mask = labels == label
        nearest[label_mask] = squared_distances(
            block[label_mask], landmarks[label]
        ).argmin(axis=1)
        offsets[label_mask] = block[label_mask] - landmarks[label][nearest[label_mask]]
    return nearest, offsets


def compute_silhouettes(
    points: DataFrame, coordinates: Sequence[str], labellings: Sequence[Labelling]
) -> list[SilhouetteTotals]:
    """Score several ``labellings`` of the same points in shared scans. Every label must have at least one point."""
    if not labellings:
        return []
    max_labels = max(len(labelling.landmarks) for labelling in labellings)
    grid = (
        max_labels,
        max(
            len(landmarks)
            for labelling in labellings
            for landmarks in labelling.landmarks
        ),
        2,
    )
    shape = (len(labellings), *grid, len(coordinates) + 2)

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        block, moments = as_matrix(batch, coordinates), []
        for labelling in labellings:
            labels = labelling.of(batch)
            nearest, offsets = _compute_landmark_offsets(
                block, labels, labelling.landmarks
            )
            cell_ids = np.ravel_multi_index(
                (labels, nearest, ~offsets.any(axis=1)), grid
            )
            moments.append(compute_cell_moments(offsets, cell_ids, math.prod(grid)))
        return np.reshape(moments, shape)

    summaries = [
        [
            _build_label_cells(moments[: len(landmarks)], landmarks)
            for landmarks, moments in zip(labelling.landmarks, label_moments)
        ]
        for labelling, label_moments in zip(
            labellings, sum_over_blocks(points, compute_batch_moments, shape)
        )
    ]

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch, coordinates)
        totals = []
        for labelling, summary in zip(labellings, summaries):
            labels = labelling.of(batch)
            scores = _scores(block, labels, summary)
            totals.append(
                [np.bincount(labels, weights, max_labels) for weights in (None, scores)]
            )
        return np.array(totals)

    return [
        SilhouetteTotals(*totals[:, : len(labelling.landmarks)])
        for labelling, totals in zip(
            labellings,
            sum_over_blocks(points, score_batch, (len(labellings), 2, max_labels)),
        )
    ]
