"""Test bootstrap sampling in the random forest used for large datasets."""

import numpy as np
import pytest

from tillmark.models import forest


@pytest.fixture
def rows(spark):
    """Return rows with five ``x`` values, one per bin, in (bin, label) groups of about 20 to several hundred rows."""
    return spark.range(64, 2048).selectExpr(
        "double(floor(log2(id + 0.5))) AS x", "int(id % 3 = 0) AS label"
    )


def test_bootstrap_runs_once_per_tree_regardless_of_depth(spark, rows, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_bootstrap = forest._bootstrap
    monkeypatch.setattr(
        forest,
        "_bootstrap",
        lambda *args: call_count.add(1) or original_bootstrap(*args),
    )
    trees = forest.grow_trees(rows, ["x"], "label", [1, 1], trees=40, depth=3, seed=1)
    assert all(len(tree.left) > 3 for tree in trees)
    assert call_count.value == 40


def test_groups_are_weighted_by_bootstrap_counts_without_uint8_overflow(rows):
    group_counts = np.array(sorted(rows.groupBy("x", "label").count().collect()))
    trees = forest.grow_trees(rows, ["x"], "label", [1, 1], trees=40, depth=1, seed=1)
    bootstrap_weights = [
        np.random.default_rng([1, tree_id, 0, 2]).poisson(group_counts[:, 2])
        for tree_id in range(40)
    ]
    assert np.max(bootstrap_weights) > 255
    assert [tree.share[0] for tree in trees] == [
        weights @ group_counts[:, 1] / weights.sum() for weights in bootstrap_weights
    ]
