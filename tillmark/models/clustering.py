"""K-means clustering of customer behaviour, and silhouette scores for existing labels."""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillmark.models.geometry import (
    as_matrix,
    sample_landmarks_by_label,
    sample_landmarks,
)
from tillmark.models.kmeans import KMeansFit, fit_kmeans, nearest_centre
from tillmark.models.silhouette import Labelling, compute_silhouettes
from tillmark.operators.clusters import COORDINATES, cluster_features
from tillmark.runtime import create_local_df
from tillmark.schemas import CLUSTER_COLUMNS_SCHEMA, build_schema

# Candidate values of k for model selection and for the elbow table, respectively.
CLUSTER_COUNTS = (2, 3, 4, 5, 6)
SWEEP_COUNTS = (2, 3, 4, 5, 6, 7)

_KMEANS_LANDMARKS = 1024
_SILHOUETTE_LANDMARKS = 256
_LANDMARKS_PER_LABEL = 128


def _assign_clusters(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return nearest_centre(as_matrix(batch, COORDINATES), centres)


def _fit_and_score_kmeans(
    points: DataFrame, cluster_counts: Iterable[int], num_starts: int, seed: int
) -> list[tuple[KMeansFit, float]]:
    """Return a k-means fit and its mean silhouette score for each k below the number of distinct points."""
    requested_ks = list(cluster_counts)
    landmarks = sample_landmarks(
        points,
        COORDINATES,
        max(_KMEANS_LANDMARKS, max(requested_ks, default=0) + 1),
        seed,
    )
    valid_ks = [k for k in requested_ks if k < len(landmarks)]
    fits = fit_kmeans(points, COORDINATES, landmarks, valid_ks, num_starts, seed)
    shared_landmarks = landmarks[:_SILHOUETTE_LANDMARKS]
    labellings = [
        Labelling([shared_landmarks] * fit.k, partial(_assign_clusters, fit.centres))
        for fit in fits
    ]
    scores = compute_silhouettes(points.select(*COORDINATES), COORDINATES, labellings)
    return [(fit, score.mean) for fit, score in zip(fits, scores)]


def kmeans_clusters(
    customers: DataFrame, k: int = 4, num_starts: int = 10, seed: int = 42
) -> DataFrame:
    """Fit ``k`` clusters and return each customer's cluster and squared distance to its centroid.

    Cluster 0 has the highest spend. With fewer than ``k`` distinct points, each forms its own cluster.
    """
    points = cluster_features(customers)
    landmarks = sample_landmarks(points, COORDINATES, max(_KMEANS_LANDMARKS, k), seed)
    if not len(landmarks):
        schema = "customer_id long, cluster int, squared_distance double"
        return create_local_df(customers.sparkSession, [], schema)
    (fit,) = fit_kmeans(
        points, COORDINATES, landmarks, [min(k, len(landmarks))], num_starts, seed
    )
    return (
        fit.ordered_by("z_monetary")
        .assign(points)
        .select("customer_id", "cluster", "squared_distance")
    )


def customer_clusters(
    customers: DataFrame,
    cluster_counts: Iterable[int] = CLUSTER_COUNTS,
    num_starts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Add ``cluster``, ``k`` and ``silhouette`` from the fit with the highest silhouette score.

    Ties go to the smaller k, and cluster 0 has the highest spend. The result is empty if there are
    too few distinct points for every k in ``cluster_counts``.
    """
    schema = build_schema(customers.schema, CLUSTER_COLUMNS_SCHEMA)
    points = cluster_features(customers)
    candidates = _fit_and_score_kmeans(points, cluster_counts, num_starts, seed)
    if not candidates:
        return create_local_df(customers.sparkSession, [], schema)
    best_fit, silhouette = max(candidates, key=lambda candidate: round(candidate[1], 9))
    clustered_df = best_fit.ordered_by("z_monetary").assign(points)
    return clustered_df.withColumns(
        {"k": lit(best_fit.k), "silhouette": lit(silhouette)}
    ).select(schema.names)


def cluster_sweep(
    customers: DataFrame,
    cluster_counts: Iterable[int] = SWEEP_COUNTS,
    num_starts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return the inertia and silhouette score for each k, for use with the elbow method."""
    rows = [
        (fit.k, int(fit.clusters.sizes.sum()), fit.inertia, silhouette)
        for fit, silhouette in _fit_and_score_kmeans(
            cluster_features(customers), cluster_counts, num_starts, seed
        )
    ]
    schema = "k int, customers long, inertia double, silhouette double"
    return create_local_df(customers.sparkSession, rows, schema)


def label_silhouette(
    customers: DataFrame, label_col: str = "segment", seed: int = 42
) -> DataFrame:
    """Return the mean silhouette score per label and overall (``All``); null if there is only one label.

    Landmarks are sampled per label, so small groups are estimated as accurately as large ones.
    Customers with a null label are excluded.
    """
    points = (
        cluster_features(customers)
        .withColumn(label_col, col(label_col).cast("string"))
        .dropna(subset=label_col)
    )
    landmarks = sample_landmarks_by_label(
        points, COORDINATES, _LANDMARKS_PER_LABEL, seed, label_col
    )
    labels = list(landmarks)

    def encode_labels(batch: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(batch[label_col], pa.array(labels)).to_numpy()

    rows = []
    if labels:
        labelled_df = points.select(label_col, *COORDINATES)
        ((sizes, sums),) = compute_silhouettes(
            labelled_df,
            COORDINATES,
            [Labelling(list(landmarks.values()), encode_labels)],
        )
        rows = [
            (label, int(size), float(total / size) if len(labels) > 1 else None)
            for label, size, total in [
                *zip(labels, sizes, sums),
                ("All", sizes.sum(), sums.sum()),
            ]
        ]
    schema = f"`{label_col}` string, customers long, mean_silhouette double"
    return create_local_df(customers.sparkSession, rows, schema)
