"""Histogram gradient-boosted trees with logistic loss, stored as flat arrays.

All trees are complete and have the same depth, so node ``n`` has children ``2n + 1`` and ``2n + 2``. A batch
can then traverse all trees in one vectorized step per level, and Spark SQL can traverse the same arrays.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit

from tillmark.llm.expressions import bind, nested_literal
from tillmark.llm.training import sigmoid

_BINS = 128
# Fraction of features sampled per tree, so that the model does not rely on a single feature.
_FEATURE_FRACTION = 0.5
_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 0.5
# Threshold for a node with no useful split: every row goes to the left child.
_NO_SPLIT_THRESHOLD = float(np.finfo(np.float64).max)


class BoostedTrees(NamedTuple):
    """Tree ensemble with one array row per tree: split ``feature``, threshold (``cut``) and ``leaf`` values."""

    prior: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.cut.shape[1].bit_length()

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``features``."""
        tree_ids = np.arange(len(self.leaf))
        node = np.zeros((len(features), len(tree_ids)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[tree_ids, node], axis=1)
            node = 2 * node + 1 + (values > self.cut[tree_ids, node])
        return self.prior + self.leaf[tree_ids, node - self.cut.shape[1]].sum(axis=1)

    def margin_column(self, features: Column) -> Column:
        """Build an expression that predicts the log-odds for a feature array column in the JVM."""
        tree_arrays = zip(self.feature.tolist(), self.cut.tolist(), self.leaf.tolist())
        ensemble = nested_literal(
            [
                {"feature": feature, "cut": threshold, "leaf": leaf}
                for feature, threshold, leaf in tree_arrays
            ],
            "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>",
        )

        def predict_tree(tree: Column, row: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["feature"][node]] > tree["cut"][node]).cast("int")
                )

            leaf_node = aggregate(
                array_repeat(lit(0), self.depth), lit(0), select_child
            )
            return tree["leaf"][leaf_node - self.cut.shape[1]]

        return bind(
            features,
            lambda row: aggregate(
                ensemble,
                lit(self.prior),
                lambda acc, tree: acc + predict_tree(tree, row),
            ),
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints between distinct values, or between quantiles at high cardinality."""
    points = np.unique(values)
    if len(points) > _BINS:
        points = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
        )
    edges = (points[1:] + points[:-1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=_NO_SPLIT_THRESHOLD)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
):
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""
    hist_ids = bins + node * _BINS
    left_grad, left_hess = (
        np.stack(
            [
                np.bincount(ids, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
                for ids in hist_ids
            ],
            1,
        ).cumsum(2)
        for values in (gradient, hessian)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    score = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    gain = np.where(
        np.minimum(left_hess, right_hess) >= _MIN_LEAF_HESSIAN,
        score - score[..., -1:],
        0,
    )
    feature, split_bin = np.divmod(gain.reshape(n_nodes, -1).argmax(1), _BINS)
    return feature, np.where(gain.max((1, 2)) > 1e-9, split_bin, _BINS - 1)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees to ``labels`` in [0, 1] with Newton boosting. With no training rows, every probability is 0.5."""
    edges = np.stack([_compute_bin_edges(column) for column in features.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(features), prior)
    row_ids = np.arange(len(features))
    trees = []
    rng = np.random.default_rng(0)
    for _ in range(n_trees):
        sampled_features = rng.permutation(len(bins))[
            : math.ceil(_FEATURE_FRACTION * len(bins))
        ]
        probabilities = sigmoid(margins)
        gradient = probabilities - labels
        hessian = probabilities * (1 - probabilities)
        node = np.zeros(len(features), np.intp)
        split_features = []
        thresholds = []
        for level in range(depth):
            best_index, split_bin = _find_best_splits(
                bins[sampled_features], node, 2**level, gradient, hessian
            )
            feature = sampled_features[best_index]
            node = 2 * node + (bins[feature[node], row_ids] > split_bin[node])
            split_features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
        leaf = (
            -rate
            * np.bincount(node, gradient, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + _L2_PENALTY)
        )
        margins += leaf[node]
        trees.append((split_features, thresholds, leaf))
    return BoostedTrees(prior, *map(np.array, zip(*trees)))
