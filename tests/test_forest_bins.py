"""Test feature binning in the random forest used for large datasets."""

from collections import Counter

from tests.comparing import assert_rows_equal
from tillmark.models import forest


def test_bin_index_equals_number_of_edges_below_value(spark):
    edges = [[-3.0, 0.0, 0.5, 7.0], [2.0]]
    train_df = spark.range(-10, 10).selectExpr(
        "double(id) AS x", "pmod(id, 4) AS y", "int(id > 2) AS label"
    )
    expected = Counter(
        (sum(n > edge for edge in edges[0]), int(n % 4 > 2), int(n > 2))
        for n in range(-10, 10)
    )
    assert_rows_equal(
        forest._count_binned_rows(train_df, ["x", "y"], "label", edges),
        [(*key, count) for key, count in expected.items()],
    )


def test_binning_avoids_linear_scan_of_edges(spark, monkeypatch, capsys):
    original_materialize = forest.materialize
    monkeypatch.setattr(
        forest, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    train_df = spark.range(1000).selectExpr("double(id) AS x", "int(id > 499) AS label")
    (tree,) = forest.grow_trees(
        train_df, ["x"], "label", [1, 1], trees=1, depth=1, seed=1
    )
    assert tree.cut[0] == 499
    assert capsys.readouterr().out.count(" > ") < 5
