"""Fixed-size summaries of point sets, shared by k-means and silhouette scoring.

Sampled *landmarks* divide the feature space into Voronoi cells, with each point assigned to its
nearest landmark. A single scan computes the count, mean and variance of every cell. All points
contribute to the summary, but its size depends only on the number of landmarks.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# Limits a block's distance matrix to a few megabytes with a thousand landmarks.
_BLOCK_ROWS = 1024


class Cells(NamedTuple):
    """Per-cell statistics: point count, centroid and mean squared distance to the centroid."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def occupied(self) -> "Cells":
        """Return the non-empty cells."""
        return Cells(*(values[self.sizes > 0] for values in self))


def sum_over_blocks(
    df: DataFrame,
    aggregate_block: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum ``aggregate_block`` over all row blocks, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                totals += aggregate_block(batch.slice(start, _BLOCK_ROWS))
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [indices, totals.ravel()[indices]], names=["slot", "total"]
        )

    sums = (
        df.mapInArrow(sum_partition, "slot long, total double")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def as_matrix(
    batch: pa.RecordBatch | pa.Table, feature_cols: Sequence[str]
) -> np.ndarray:
    """Convert ``feature_cols`` to a NumPy matrix with one row per point."""
    return np.column_stack([batch[name].to_numpy() for name in feature_cols])


def squared_distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, accurate to about twelve decimal places."""
    distances = points @ (-2 * reference_points.T)
    distances += np.square(reference_points).sum(axis=1)
    distances += np.square(points).sum(axis=1, keepdims=True)
    return distances


def compute_cell_moments(
    offsets: np.ndarray, cell_ids: np.ndarray, num_cells: int
) -> np.ndarray:
    """Compute the per-cell count, sum and sum of squared norms of the points' ``offsets`` from a fixed origin."""
    columns = [None, *offsets.T, np.square(offsets).sum(axis=1)]
    return np.column_stack(
        [np.bincount(cell_ids, weights, num_cells) for weights in columns]
    )


def cells_from_moments(moments: np.ndarray, origins: np.ndarray) -> Cells:
    """Convert summed :func:`compute_cell_moments` results into per-cell counts, means and variances."""
    sizes = moments[:, 0]
    averages = moments[:, 1:] / np.maximum(sizes, 1)[:, None]
    mean_offsets = averages[:, :-1]
    return Cells(
        sizes,
        origins + mean_offsets,
        np.maximum(averages[:, -1] - np.square(mean_offsets).sum(axis=1), 0),
    )


def _assign_sampling_keys(
    points: DataFrame,
    feature_cols: Sequence[str],
    seed: int,
    key: str,
    *group_cols: str
) -> DataFrame:
    """Deduplicate points and assign each a weighted random sampling key, ``draw``. Lower keys are sampled first."""
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2**52
    weight = sum(
        (col(name) * col(name) for name in feature_cols), lit(len(feature_cols))
    )
    return points.groupBy(*group_cols, *feature_cols).agg(
        F.min(-log(uniform) / weight).alias("draw")
    )


def sample_landmarks(
    points: DataFrame,
    feature_cols: Sequence[str],
    count: int,
    seed: int,
    key: str = "customer_id",
) -> np.ndarray:
    """Sample up to ``count`` distinct points, returned in random order.

    Sampling is weighted towards frequent points and points far from the origin, so rare outliers
    still get their own cells (Bachem, Lucic and Krause, 2018). Randomness comes from hashing each
    row's ``key``, so the sample is independent of partitioning. Spark runs this as a top-k query,
    with each task emitting at most ``count`` rows.
    """
    sampled_df = (
        _assign_sampling_keys(points, feature_cols, seed, key)
        .orderBy("draw")
        .limit(count)
    )
    return as_matrix(sampled_df.toArrow().sort_by("draw"), feature_cols)


def sample_landmarks_by_label(
    points: DataFrame,
    feature_cols: Sequence[str],
    count: int,
    seed: int,
    label_col: str,
    key: str = "customer_id",
) -> dict[str, np.ndarray]:
    """Sample landmarks per label as in :func:`sample_landmarks`, returned in ascending label order."""
    sample_rank = row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    sampled_df = (
        _assign_sampling_keys(points, feature_cols, seed, key, label_col)
        .withColumn("place", sample_rank)
        .filter(col("place") <= count)
    )
    table = sampled_df.toArrow().sort_by(
        [(label_col, "ascending"), ("place", "ascending")]
    )
    group_starts = np.flatnonzero(table["place"].to_numpy() == 1)
    return dict(
        zip(
            table[label_col].take(group_starts).to_pylist(),
            np.split(as_matrix(table, feature_cols), group_starts[1:]),
        )
    )
