"""Summary KPIs and revenue by month, hour and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    hour,
    lit,
    row_number,
    when,
)

from tillmark.functions.exact import (
    decimal_mean,
    percentage,
    revenue_sum,
    rounded_ratio,
)
from tillmark.functions.times import format_year_month, truncate_to_month
from tillmark.operators.features import line_count


def total_revenue(transactions: DataFrame) -> DataFrame:
    """Return one row with the unrounded total revenue of all lines."""
    return transactions.agg(F.sum("revenue").alias("total_revenue"))


def revenue_summary(
    transactions: DataFrame, *, products: DataFrame | None = None
) -> DataFrame:
    """Return one row with total and mean line revenue and exact customer, order and product counts.

    If a table of sold ``products`` is provided, ``transactions`` can be pre-aggregated purchase totals.
    """
    product_count = count_distinct("stock_code")
    return transactions.agg(
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("invoice_no").alias("unique_orders"),
        (
            product_count if products is None else products.agg(product_count).scalar()
        ).alias("unique_products"),
        revenue_sum().alias("unrounded_revenue"),
        F.round(revenue_sum(), 2).alias("total_revenue"),
        rounded_ratio(revenue_sum(), line_count(transactions), 2).alias(
            "avg_line_revenue"
        ),
    )


def _aggregate_by_order(transactions: DataFrame, group_col: Column | str) -> DataFrame:
    """Sum revenue per order within each ``group_col`` group.

    Spark replicates its input for every distinct count, so pre-aggregating to orders leaves far fewer rows to copy.
    """
    return transactions.groupBy(group_col, "customer_id", "invoice_no").agg(
        F.sum("revenue").alias("revenue")
    )


def kpi_summary(transactions: DataFrame) -> DataFrame:
    """Return one row of KPIs. Lines without an invoice number count towards revenue but not order value."""
    invoiced_revenue = F.sum(when(col("invoice_no").isNotNull(), col("revenue")))
    return _aggregate_by_order(transactions, "country").agg(
        coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("invoice_no").alias("orders"),
        decimal_mean(invoiced_revenue, count_distinct("invoice_no")).alias(
            "avg_order_value"
        ),
        count_distinct("country").alias("countries"),
    )


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Return revenue, orders and active customers per month with sales; undated lines have a null month."""
    return (
        _aggregate_by_order(
            transactions, truncate_to_month("invoice_date").alias("sales_month")
        )
        .groupBy("sales_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
            count_distinct("customer_id").alias("active_customers"),
        )
        .withColumn("sales_month", format_year_month("sales_month"))
        .orderBy("sales_month")
    )


def hourly_pattern(transactions: DataFrame) -> DataFrame:
    """Return line count and revenue per wall-clock hour of the day; undated lines have a null hour."""
    return (
        transactions.groupBy(hour("invoice_date").alias("hour_of_day"))
        .agg(
            line_count(transactions).alias("transactions"),
            F.round(revenue_sum(), 2).alias("revenue"),
        )
        .orderBy("hour_of_day")
    )


def _aggregate_by_country(transactions: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by country.

    Country is a line-level attribute, so a customer or invoice can be counted in several countries.
    """
    return transactions.groupBy("country").agg(
        count_distinct("customer_id").alias("customers"),
        count_distinct("invoice_no").alias("orders"),
        revenue_sum().alias("revenue"),
    )


def country_revenue(transactions: DataFrame) -> DataFrame:
    """Return customers, orders, revenue, revenue share and averages per country, including null."""
    grand_total = F.sum("revenue").over(Window.partitionBy())
    countries = _aggregate_by_country(transactions).select(
        "country",
        "customers",
        "orders",
        F.round("revenue", 2).alias("revenue"),
        rounded_ratio("revenue", "customers", 2).alias("revenue_per_customer"),
        rounded_ratio("revenue", "orders", 2).alias("avg_order_value"),
        percentage("revenue", grand_total).alias("pct_revenue"),
    )
    return countries.orderBy(desc("revenue"), "country")


def _select_top_countries(
    transactions: DataFrame, metrics: Sequence[str], n: int
) -> DataFrame:
    order_by: list[Column] = [desc(metrics[0]), asc("country")]
    lines_with_country = transactions.filter(col("country").isNotNull())
    top_countries = (
        _aggregate_by_country(lines_with_country)
        .select("country", *metrics)
        .orderBy(order_by)
        .limit(n)
    )
    position = row_number().over(Window.orderBy(order_by))
    return top_countries.select("country", position.alias("list_position"), *metrics)


def top_countries_by_revenue(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` non-null countries by revenue, with their customer counts."""
    return _select_top_countries(transactions, ["revenue", "customers"], n)


def top_countries_by_customers(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` non-null countries by customer count."""
    return _select_top_countries(transactions, ["customers"], n)
