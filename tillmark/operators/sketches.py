"""Approximate distinct counts using HyperLogLog sketches, so refreshes avoid shuffling every key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from tillmark.functions.times import format_year_month, truncate_to_month


def _build_sketch(col_name: str, precision: int) -> Column:
    """Build an HLL sketch of non-null values, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), precision
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_monthly_activity(transactions: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact revenue and approximate order, customer and cumulative customer counts per month.

    The standard error is about ``1 / sqrt(2 ** precision)``. Cumulative customer counts come from
    merging the monthly sketches, without rescanning the transactions.
    """
    monthly_sketches = (
        transactions.filter(col("invoice_date").isNotNull())
        .groupBy(truncate_to_month("invoice_date").alias("month"))
        .agg(
            F.sum("revenue").alias("revenue"),
            _build_sketch("invoice_no", precision).alias("orders"),
            _build_sketch("customer_id", precision).alias("customers"),
        )
    )
    cumulative_sketch = hll_union_agg("customers").over(Window.orderBy("month"))
    return monthly_sketches.select(
        format_year_month("month").alias("sales_month"),
        "revenue",
        _estimate_distinct_count("orders").alias("approx_orders"),
        _estimate_distinct_count("customers").alias("approx_customers"),
        _estimate_distinct_count(cumulative_sketch).alias("approx_customers_to_date"),
    )


def approx_product_reach(transactions: DataFrame, precision: int = 13) -> DataFrame:
    """Return exact revenue and quantity, and approximate buyer and invoice counts, per non-null stock code."""
    return (
        transactions.filter(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("total_qty"),
            _estimate_distinct_count(_build_sketch("customer_id", precision)).alias(
                "approx_buyers"
            ),
            _estimate_distinct_count(_build_sketch("invoice_no", precision)).alias(
                "approx_invoices"
            ),
        )
    )
