"""Best-selling products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, desc

from tillmark.sources.partitioning import repartition_if_large


def _aggregate_by_description(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("stock_code", "description").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("total_qty")
    )


def product_sales(transactions: DataFrame) -> DataFrame:
    """Return quantity, revenue and the lexicographically last description per stock code, including null.

    Materialize the result to reuse it as ``totals`` across rankings of the same transactions.
    """
    # max() on strings forces a sort-based aggregate, so pre-aggregate by description to sort fewer rows.
    return (
        _aggregate_by_description(transactions)
        .groupBy("stock_code")
        .agg(
            F.max("description").alias("description"),
            F.sum("total_qty").alias("total_qty"),
            F.round(F.sum("revenue"), 2).alias("revenue"),
        )
    )


def _aggregate_by_product(
    transactions: DataFrame,
    distinct_col: str,
    count_alias: str,
    totals: DataFrame | None,
) -> DataFrame:
    """Return each product's sales totals and its distinct count of ``distinct_col``."""
    if totals is None:
        totals = product_sales(transactions)
    # Nearly every pair is unique, so partial aggregation before the shuffle would hold a whole split in memory.
    pairs = repartition_if_large(
        transactions.select("stock_code", distinct_col), "stock_code", distinct_col
    )
    counts = (
        pairs.groupBy("stock_code")
        .agg(count_distinct(distinct_col))
        .toDF("code", count_alias)
    )
    products = totals.join(counts, col("stock_code").eqNullSafe(col("code")))
    return products.select(
        "stock_code", "description", count_alias, "total_qty", "revenue"
    )


def _select_top_by_revenue(products: DataFrame, n: int) -> DataFrame:
    return products.orderBy(
        desc("revenue"), asc_nulls_last("stock_code"), "description"
    ).limit(n)


def top_products(
    transactions: DataFrame, n: int = 20, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` products by revenue, with distinct buyer counts and units sold."""
    return _select_top_by_revenue(
        _aggregate_by_product(transactions, "customer_id", "unique_buyers", totals), n
    )


def frequent_products(
    transactions: DataFrame,
    min_orders: int = 100,
    n: int = 30,
    *,
    totals: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` products by revenue among those on more than ``min_orders`` invoices."""
    products = _aggregate_by_product(
        transactions, "invoice_no", "order_appearances", totals
    )
    return _select_top_by_revenue(
        products.filter(col("order_appearances") > min_orders), n
    )


def top_product_variants(transactions: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` (stock code, description) pairs by revenue, excluding nulls."""
    valid_lines = transactions.filter(
        col("stock_code").isNotNull() & col("description").isNotNull()
    )
    return _select_top_by_revenue(_aggregate_by_description(valid_lines), n)
