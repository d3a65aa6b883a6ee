"""Test that sketch-based estimates stay within their error bounds."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    floor,
    lit,
    log,
    randn,
)

from tests.comparing import assert_rows_equal
from tests.samples import create_transactions_df, line
from tillmark.operators import rfm, sketches
from tillmark.schemas import RFM_MEASURES


def test_monthly_estimates(transactions):
    lines_pdf = transactions.dropna(subset="invoice_date").toPandas()
    months = lines_pdf.invoice_date.dt.strftime("%Y-%m")
    actual = sketches.approx_monthly_activity(transactions).collect()
    assert {row.sales_month for row in actual} == set(months)
    for month, revenue, *estimates in actual:
        month_pdf = lines_pdf[months == month]
        cumulative_pdf = lines_pdf[months <= month]
        expected = [
            month_pdf.invoice_no.nunique(),
            month_pdf.customer_id.nunique(),
            cumulative_pdf.customer_id.nunique(),
        ]
        assert revenue == month_pdf.revenue.sum()
        assert estimates == pytest.approx(expected, rel=0.03, abs=1)


def test_approx_product_reach_is_accurate_at_low_and_high_cardinality(spark):
    lines_df = spark.range(1, 200_000).select(
        floor(log(1.3, "id")).cast("string").alias("stock_code"),
        col("id").cast("string").alias("invoice_no"),
        floor(col("id") / 3).alias("customer_id"),
        lit(2).alias("quantity"),
        lit(5).alias("revenue"),
    )
    exact_df = lines_df.groupBy("stock_code").agg(
        count_distinct("customer_id").alias("buyers"), count("*").alias("n")
    )
    for row in (
        sketches.approx_product_reach(lines_df)
        .join(exact_df, "stock_code", "full")
        .collect()
    ):
        assert (row.revenue, row.total_qty) == (5 * row.n, 2 * row.n)
        assert (row.approx_buyers, row.approx_invoices) == pytest.approx(
            (row.buyers, row.n), rel=0.05
        )


def test_estimates_do_not_depend_on_row_order_or_partitioning(spark):
    lines_df = spark.range(12_000).selectExpr(
        "string(id % 2) AS stock_code",
        "string(id) AS invoice_no",
        "id DIV 5 AS customer_id",
        "make_timestamp_ntz(2023, id % 2 + 1, 1, 0, 0, 0) AS invoice_date",
        "1 AS quantity",
        "1 AS revenue",
    )
    for estimate in (sketches.approx_monthly_activity, sketches.approx_product_reach):
        assert_rows_equal(
            estimate(lines_df.coalesce(1)), estimate(lines_df.repartition(13))
        )


def test_invoice_count_includes_empty_strings_and_excludes_nulls(spark):
    lines_df = create_transactions_df(
        spark, [line(invoice_no, 1, "2023-01-02") for invoice_no in ("", " ", None)]
    )
    assert_rows_equal(sketches.approx_product_reach(lines_df), [("A", 3.0, 3, 1, 2)])


def test_approx_thresholds_are_within_rank_error_bound(spark):
    num_rows = 60_000
    customers_df = spark.range(num_rows).select(
        (F.abs(F.hash("id")) % 400).alias("recency"),
        (col("id") % 3 + 1).alias("frequency"),
        exp(randn(1) + 5).cast("decimal(38,4)").alias("monetary"),
    )
    customers_pdf = customers_df.toPandas()
    thresholds = rfm.approx_rfm_thresholds(customers_df).collect()
    assert len(thresholds) == 4 * len(RFM_MEASURES)
    for measure, percentile, threshold in thresholds:
        sorted_values = np.sort(customers_pdf[measure].astype(float))
        rank = percentile * (num_rows - 1) // 100
        assert (
            sorted_values[rank - num_rows // 1000]
            <= float(threshold)
            <= sorted_values[rank + num_rows // 1000]
        )


def test_approx_segments_match_exact_segments_away_from_quintile_boundaries(customers):
    customers_pdf = customers.toPandas()
    away_from_boundaries = lit(True)
    for measure, level in itertools.product(RFM_MEASURES, rfm.QUINTILE_LEVELS):
        sorted_values = sorted(customers_pdf[measure])
        rank = int(level * (len(customers_pdf) - 1))
        away_from_boundaries &= ~col(measure).between(
            sorted_values[rank - 1], sorted_values[rank + 1]
        )

    exact_df = rfm.rfm_segments(customers).where(away_from_boundaries)
    assert exact_df.count() > 100
    assert_rows_equal(
        rfm.rfm_segments(customers, exact=False).where(away_from_boundaries), exact_df
    )
    assert rfm.rfm_segments(customers.where("false"), exact=False).isEmpty()
