"""Repeat-purchase metrics by the products and themes in a customer's first purchase."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from tillmark.functions.exact import ratio
from tillmark.functions.times import days
from tillmark.operators.features import order_rollup
from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize


class FirstPurchases(NamedTuple):
    """Each customer's repeat-purchase ``outcomes`` and the distinct ``products`` in their first purchase."""

    outcomes: DataFrame
    products: DataFrame


def first_purchases(transactions: DataFrame, within_days: int = 30) -> FirstPurchases:
    """Compute each customer's first-purchase products and repeat-purchase outcomes.

    A first purchase includes all orders at the customer's earliest timestamp; later orders are repeats.
    A customer is observed if the data extends at least ``within_days`` past their first purchase, and
    converted if they are observed and placed a repeat order within that window.
    """
    orders = materialize(order_rollup(transactions).dropna(subset="order_date"))
    first_dates = materialize(
        orders.groupBy("customer_id").agg(F.min("order_date").alias("first_purchase"))
    )
    enriched_orders = join_lookup(orders, first_dates, "customer_id", "invoice_no")
    is_repeat = col("order_date") > col("first_purchase")
    deadline = col("first_purchase") + days(within_days)
    outcomes = (
        enriched_orders.groupBy("customer_id", "first_purchase")
        .agg(
            bool_or(is_repeat).alias("repeated"),
            F.sum(when(is_repeat, col("order_value")).otherwise(0)).alias(
                "later_revenue"
            ),
            bool_or(is_repeat & (col("order_date") <= deadline)).alias("in_time"),
        )
        .withColumn("observed", deadline <= orders.agg(F.max("order_date")).scalar())
        .withColumn("converted", col("observed") & col("in_time"))
    )
    order_key = struct("customer_id", "invoice_no").alias("order")
    lines = transactions.select(order_key, "stock_code").dropna()
    products = join_lookup(
        lines,
        materialize(enriched_orders.filter(~is_repeat).select(order_key)),
        "order",
        "stock_code",
    )
    customer_products = products.select("order.customer_id", "stock_code").distinct()
    return FirstPurchases(materialize(outcomes), materialize(customer_products))


def _aggregate_outcomes(
    customer_groups: DataFrame, outcomes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate outcomes per ``by`` group. ``customer_groups`` must have one row per customer and group."""
    conversion_rate = ratio(count_if("converted"), count_if("observed"))
    return (
        join_lookup(customer_groups, outcomes, "customer_id", by[0])
        .groupBy(*by)
        .agg(
            count("*").alias("new_customers"),
            count_if("repeated").alias("repeat_customers"),
            ratio(count_if("repeated"), count("*")).alias("repeat_rate"),
            ratio(F.sum("later_revenue"), count("*")).alias("avg_later_revenue"),
            count_if("observed").alias("observed_customers"),
            count_if("converted").alias("converted_customers"),
            conversion_rate.alias("conversion_rate"),
        )
        .withColumn(
            "conversion_lift",
            ratio("conversion_rate", outcomes.agg(conversion_rate).scalar()),
        )
    )


def gateway_products(purchases: FirstPurchases) -> DataFrame:
    """Return repeat-purchase metrics per first-purchase product, with conversion lift over all customers."""
    return _aggregate_outcomes(purchases.products, purchases.outcomes, ["stock_code"])


def gateway_themes(purchases: FirstPurchases, catalogue: DataFrame) -> DataFrame:
    """Return repeat-purchase metrics per theme in a materialized ``catalogue``.

    Each customer is counted once per theme.
    """
    theme_cols = ["theme", "theme_label"]
    customer_themes = join_lookup(
        purchases.products, catalogue, "stock_code", "customer_id"
    ).select("customer_id", *theme_cols)
    return _aggregate_outcomes(
        customer_themes.distinct(), purchases.outcomes, theme_cols
    )
