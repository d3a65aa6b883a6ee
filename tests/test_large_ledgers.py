"""Tests that analyses deduplicate a large ledger in partitions of bounded size. All data is synthetic."""

import math
import re
from unittest import mock

import pytest

from tests.samples import SMALL_SHOP, create_lines_df
from tests.stopping import Stopped
from tillmark.queries import inputs, jobs, ledger, products, revenue
from tillmark.sources import partitioning, storage, tables


@pytest.mark.parametrize(
    "analysis",
    [
        revenue.approx_monthly_activity,
        products.approx_product_reach,
        jobs.sql_analysis_suite,
        revenue.total_revenue,
        ledger.transactions_csv_round_trip,
        products.gateway_products,
    ],
)
def test_lines_are_repartitioned_by_input_size_before_aggregation(
    spark, tmp_path, monkeypatch, capsys, analysis
):
    create_lines_df(spark, SMALL_SHOP).coalesce(1).write.parquet(
        inputs.table_path(str(tmp_path), "invoice_lines")
    )
    input_bytes = storage.estimate_input_bytes(
        inputs.load_raw_lines(spark, str(tmp_path))
    )
    bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 12)
    monkeypatch.setattr(partitioning, "_FILE_BYTES_PER_TASK", bytes_per_task)
    with mock.patch.object(
        tables, "write_table", side_effect=Stopped
    ) as mock_write, pytest.raises(Stopped):
        mock_write(analysis(spark, str(tmp_path)))
    mock_write.call_args.args[0].explain()
    first_operator = re.findall("(?:Exchange|Aggregate).*", capsys.readouterr().out)[-1]
    assert re.match(
        rf"Exchange hashpartitioning\(_key#\d+, {math.ceil(input_bytes / bytes_per_task)}\)",
        first_operator,
    )
