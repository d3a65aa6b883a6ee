"""Tests that joining a large ledger to a large lookup keeps partition sizes bounded. All data is synthetic."""

import math
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests import samples
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark.operators import gateways, joins
from tillmark.queries import inputs, products
from tillmark.runtime import materialize
from tillmark.sources import partitioning, storage
from tillmark.sources.tables import write_table


@pytest.fixture
def as_large(spark, monkeypatch):
    """Disable broadcast joins and yield a helper that makes a saved table count as large.

    The helper lowers the bytes-per-task target and returns the expected partition count.
    """

    def simulate_large_table(saved_df) -> int:
        input_bytes = storage.estimate_input_bytes(saved_df)
        bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 12)
        monkeypatch.setattr(partitioning, "_FILE_BYTES_PER_TASK", bytes_per_task)
        return math.ceil(input_bytes / bytes_per_task)

    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield simulate_large_table
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_partitions_are_balanced_and_scale_with_input_size(
    spark, tmp_path, as_large, how
):
    skewed_key = when(col("id") % 3 == 0, 1).when(col("id") % 50 > 0, col("id") % 2500)
    fact_df = write_table(
        spark.range(6000).withColumn("key", skewed_key), str(tmp_path / "rows")
    )
    lookup_df = spark.range(2000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    num_partitions = as_large(fact_df)
    joined_df = joins.join_lookup(fact_df, lookup_df, "key", "id", how=how)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == num_partitions
    assert max(partition_sizes) < 2 * sum(partition_sizes) / num_partitions
    assert_rows_equal(joined_df, fact_df.join(lookup_df, "key", how))


def test_first_order_join_uses_one_shuffle_sized_by_input(
    spark, tmp_path, monkeypatch, capsys, as_large
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    folder = samples.write_data_dir(tmp_path, *samples.messy_ledger_and_feed())
    transactions_df = write_table(
        inputs.transactions(spark, folder), str(tmp_path / "clean")
    )
    num_partitions = as_large(transactions_df)
    monkeypatch.setattr(gateways, "materialize", explain_and_materialize)
    purchases_df = gateways.first_purchases(transactions_df)
    exchange_partitions = re.findall(
        r"Exchange hashpartitioning\(order#\d+, _salt#\d+, (\d+)\)",
        capsys.readouterr().out,
    )
    assert exchange_partitions == [str(num_partitions)] * 2
    assert_matches_sql(
        gateways.gateway_products(purchases_df), products.GATEWAY_PRODUCTS_SQL, folder
    )
