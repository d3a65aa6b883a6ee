"""Brute-force reference implementations used to validate the distributed statistics."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

from tillmark.schemas import CHURN_FEATURE_COLUMNS


def quantile(values: Sequence, level: str) -> Fraction:
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(level) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for point, point_label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = cluster_masks[point_label].sum() - 1
        intra_dist = distances[cluster_masks[point_label]].sum() / max(
            n_other_members, 1
        )
        inter_dist = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scale = max(intra_dist, inter_dist)
        scores.append(
            (inter_dist - intra_dist) / scale if n_other_members and scale else 0.0
        )
    return np.array(scores)


def best_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Run Lloyd's algorithm to convergence from ``n_init`` random initializations and return the lowest inertia."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        prev_centroids = None
        while not np.array_equal(centroids, prev_centroids):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            prev_centroids = centroids
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


class ReferenceLogisticModel:
    """Class-balanced, L2-regularized logistic regression, fitted with damped Newton steps."""

    def __init__(
        self,
        train_df: pd.DataFrame,
        feature_columns: Sequence[str] = CHURN_FEATURE_COLUMNS,
    ):
        features_df = train_df[list(feature_columns)].astype(float)
        self.medians = features_df.median().fillna(0)
        imputed_df = features_df.fillna(self.medians)
        self.means = imputed_df.mean()
        self.deviations = imputed_df.std(ddof=0).replace(0, 1)

        design_matrix = self._design(train_df)
        labels = train_df.churn.to_numpy()
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([0.0] + [1.0] * len(feature_columns))
        self.terms = np.zeros(len(penalty))
        for _ in range(200):
            probs = self.probabilities(train_df)
            gradient = (
                design_matrix.T @ (weights * (probs - labels)) + penalty @ self.terms
            )
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
                + penalty
            )
            self.terms -= np.linalg.solve(hessian, gradient) / 2

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        imputed_df = df[self.medians.index].astype(float).fillna(self.medians)
        return np.column_stack(
            [np.ones(len(df)), (imputed_df - self.means) / self.deviations]
        )

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self._design(df) @ self.terms / 2)) / 2
