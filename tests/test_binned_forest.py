"""Tests for the binned random forest used on large datasets, against known class frequencies and Spark ML's forest."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.test_forest_layout import STUMP, make_separable_customers
from tillmark.models import churn as models
from tillmark.models import forest
from tillmark.runtime import create_local_df
from tillmark.schemas import CHURN_FEATURE_COLUMNS

SETTINGS = models.ForestSettings(trees=48, max_depth=5)


def fit_binned(train, settings=SETTINGS):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "_ROWS_FITTED_SINGLY", 0)
        patch.setattr(forest, "_CELLS_PER_BLOCK", 500)
        return models.fit_random_forest(train, forest=settings)


@pytest.fixture(scope="module")
def train(churn_data):
    return churn_data.where("pmod(hash(customer_id), 3) > 0")


@pytest.fixture(scope="module")
def binned(train):
    return fit_binned(train)


def test_large_training_set_uses_binned_forest(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    model = models.fit_random_forest(
        make_separable_customers(spark, 60_000), forest=STUMP
    )
    scored_df = model.score(make_separable_customers(spark, 2))
    assert_rows_equal(
        scored_df.select("churn", "churn_probability"), [(0, 0.0), (1, 1.0)]
    )


def test_weighted_leaf_probabilities_include_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(forest, "_CELLS_PER_BLOCK", 2)
    df = spark.range(200_000).selectExpr(
        "double(id % 4) AS x", "int(id div 4 % 5 <= id % 4) AS label"
    )
    trees = forest.grow_trees(df, ["x"], "label", [1, 3], trees=2, depth=4, seed=1)
    positive_rates = np.array([0.2, 0.4, 0.6, 0.8])
    for tree in trees:
        leaf_probabilities = tree.share[tree.leaves_of(np.arange(4.0)[:, None])]
        assert len(tree.left) == 7
        assert leaf_probabilities == pytest.approx(
            3 * positive_rates / (1 + 2 * positive_rates), abs=0.01
        )
    assert not np.array_equal(trees[0].share, trees[1].share)


def test_split_isolates_rare_value_below_dominant_value(spark):
    df = create_local_df(
        spark, [(0.0, 1)] * 20 + [(5.0, 0)] * 980, "x double, label int"
    )
    (tree,) = forest.grow_trees(df, ["x"], "label", [1, 1], trees=1, depth=1, seed=1)
    assert list(tree.share[tree.leaves_of(np.array([[0.0], [5.0]]))]) == [1, 0]


def test_scores_and_importances_agree_with_spark_ml_forest(
    spark, churn_data, train, binned
):
    fitted_models = (binned, models.fit_random_forest(train, forest=SETTINGS))
    holdout_df = churn_data.where("pmod(hash(customer_id), 3) = 0")
    binned_pdf, spark_ml_pdf = (
        model.score(holdout_df).toPandas().sort_values("customer_id")
        for model in fitted_models
    )
    assert (
        np.corrcoef(binned_pdf.churn_probability, spark_ml_pdf.churn_probability)[0, 1]
        > 0.97
    )
    aucs = [
        brute_force.roc_auc(pdf.churn_probability, pdf.churn)
        for pdf in (binned_pdf, spark_ml_pdf)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.02)
    importances = [
        dict(model.feature_importance(spark).select("feature", "importance").collect())
        for model in fitted_models
    ]
    assert sum(importances[0].values()) == pytest.approx(1)
    assert importances[0] == pytest.approx(importances[1], abs=0.1)


def test_seeded_binned_forest_is_independent_of_partitioning(train, binned):
    assert_rows_equal(
        fit_binned(train.repartition(3)).score(train), binned.score(train)
    )


def test_save_and_load_preserves_scores_and_importances(
    spark, binned, customers, tmp_path
):
    binned.save(spark, str(tmp_path / "model"))
    loaded = models.ChurnModel.load(spark, str(tmp_path / "model"))
    assert (loaded.name, loaded.input_names) == (
        "random_forest",
        list(CHURN_FEATURE_COLUMNS),
    )
    assert_rows_equal(
        loaded.score(customers.where("frequency = 1")),
        binned.score(customers).where("frequency = 1"),
    )
    assert_rows_equal(
        loaded.feature_importance(spark), binned.feature_importance(spark)
    )
