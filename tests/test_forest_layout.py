"""Test random forest partitioning and row ordering, which determine performance on large datasets."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, spark_partition_id, when

from tillmark.models import churn as models
from tillmark.schemas import CHURN_FEATURE_COLUMNS

STUMP = models.ForestSettings(trees=1, max_depth=1)


def make_separable_customers(spark, count):
    """Create synthetic customers where every second one churns and has much larger feature values."""
    customers_df = spark.range(count).selectExpr(
        "id AS customer_id", "int(id % 2) AS churn"
    )
    return customers_df.withColumns(
        {name: 1 + 1000 * col("churn") for name in CHURN_FEATURE_COLUMNS}
    )


def test_large_training_set_uses_few_partitions_sorted_by_features(spark):
    fit_inputs = []
    original_fit = RandomForestRegressor.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestRegressor,
            "fit",
            lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
        )
        models.fit_random_forest(make_separable_customers(spark, 50_000), forest=STUMP)
    (train_df,) = fit_inputs
    assert train_df.rdd.getNumPartitions() == 1
    assert (
        train_df.select("churn").toArrow()["churn"].to_pylist()
        == [0] * 25_000 + [1] * 25_000
    )


def test_forest_scores_similar_customers_consecutively(spark):
    customers_df = make_separable_customers(spark, 100).coalesce(1)
    predictions = (
        models.fit_random_forest(customers_df, forest=STUMP)
        .score(customers_df)
        .collect()
    )
    assert [(row.churn, row.predicted_churn) for row in predictions] == [
        (0, 0)
    ] * 50 + [(1, 1)] * 50


def test_holdout_set_is_partitioned_across_all_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    split_df = make_separable_customers(spark, 500 * num_cores).withColumn(
        "split_name",
        when(col("customer_id") < 400 * num_cores, "train").otherwise("test"),
    )
    partition_sizes = dict(
        models.held_out(split_df).groupBy(spark_partition_id()).count().collect()
    )
    assert (len(partition_sizes), sum(partition_sizes.values())) == (
        num_cores,
        100 * num_cores,
    )
