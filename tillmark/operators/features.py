"""Order rollups and per-customer features: recency, frequency, spend and time between orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from tillmark.functions.exact import decimal_mean, ratio
from tillmark.functions.times import (
    TimestampLike,
    truncate_to_day,
    days,
    as_timestamp_ntz,
    whole_days_between,
)
from tillmark.operators.ordering import rank_rows
from tillmark.schemas import CUSTOMER_FEATURES_SCHEMA


def preaggregate_lines(transactions: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer, invoice and timestamp, dropping product detail.

    This much smaller table produces the same orders, features and churn data.
    """
    return transactions.groupBy("customer_id", "invoice_no", "invoice_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )


def purchase_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate like :func:`preaggregate_lines`, also grouping by country and adding a ``lines`` count.

    This table produces the same revenue, invoice counts and customer counts per period, country or customer.
    """
    return transactions.groupBy(
        "customer_id", "invoice_no", "invoice_date", "country"
    ).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )


def line_count(transactions: DataFrame) -> Column:
    """Return an aggregate that counts lines in either line-level ``transactions`` or :func:`purchase_totals`."""
    return (
        coalesce(F.sum("lines"), lit(0))
        if "lines" in transactions.columns
        else count("*")
    )


def order_rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate lines to one order per customer and invoice number, using the earliest line's timestamp.

    Lines without an invoice number are excluded.
    """
    return (
        transactions.filter(col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("order_date"),
            F.sum("revenue").alias("order_value"),
            F.sum("quantity").alias("order_items"),
        )
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Aggregate orders to one row per customer and date; undated orders are grouped under a null date.

    This bounds each customer's window partition by the number of calendar days, limiting skew from
    high-volume customers such as wholesalers.
    """
    return orders.groupBy(
        "customer_id", truncate_to_day("order_date").alias("order_day")
    ).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        count("*").alias("orders"),
        F.sum("order_value").alias("order_value"),
        F.sum("order_items").alias("order_items"),
    )


def snapshot_time(transactions: DataFrame) -> DataFrame:
    """Return one row with the default ``snapshot``: 24 hours after the latest line."""
    return transactions.agg((F.max("invoice_date") + days(1)).alias("snapshot"))


def customer_rollup(orders: DataFrame) -> DataFrame:
    """Compute the snapshot-independent features for customers with at least one dated order.

    Gaps between orders are measured in whole days, so same-day gaps are 0. Only the gap from one
    date's last order to the next date's first contributes to the total.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_day")
    dated_order_count = F.sum(when(col("order_day").isNotNull(), col("orders")))
    return (
        order_days(orders)
        .withColumn("previous_order", lag("last_order").over(customer_window))
        .withColumn(
            "gap_days",
            coalesce(whole_days_between("previous_order", "first_order"), lit(0)),
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_order").alias("last_purchase"),
            F.min("first_order").alias("first_purchase"),
            F.sum("orders").alias("frequency"),
            F.sum("order_value").alias("monetary"),
            F.sum("order_items").alias("total_items"),
            ratio(F.sum("gap_days"), dated_order_count - 1).alias(
                "avg_days_between_orders"
            ),
        )
        .filter(col("last_purchase").isNotNull())
        .withColumn("avg_order_value", decimal_mean("monetary", "frequency"))
    )


def with_recency_and_lifetime(
    customers: DataFrame, snapshot: TimestampLike
) -> DataFrame:
    """Add or overwrite recency (last purchase to ``snapshot``) and lifetime (first to last purchase) in whole days."""
    return customers.withColumns(
        {
            "recency": whole_days_between("last_purchase", as_timestamp_ntz(snapshot)),
            "customer_lifetime_days": whole_days_between(
                "first_purchase", "last_purchase"
            ),
        }
    )


def customer_features(
    transactions: DataFrame, snapshot: TimestampLike | None = None
) -> DataFrame:
    """Return one row of features per customer with a dated order.

    Recency is measured as of ``snapshot``, which defaults to :func:`snapshot_time` and does not filter lines.
    """
    if snapshot is None:
        snapshot = snapshot_time(transactions).scalar()
    customers = customer_rollup(order_rollup(transactions))
    return with_recency_and_lifetime(customers, snapshot).select(
        CUSTOMER_FEATURES_SCHEMA.names
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Return each dated order with the number of whole days since the customer's previous order.

    A ``lag`` partitioned by customer would put all of a wholesaler's orders in one task. Numbering
    the orders globally and self-joining on adjacent positions avoids that skew.
    """
    sort_keys = ["customer_id", "order_date", "invoice_no"]
    dated_orders = orders.filter(col("order_date").isNotNull()).select(sort_keys)
    ranked_orders = rank_rows(dated_orders, sort_keys).rows
    previous_orders = ranked_orders.select(
        "customer_id",
        (col("position") + 1).alias("position"),
        col("order_date").alias("previous_order_date"),
    )
    return ranked_orders.join(
        previous_orders, ["customer_id", "position"], "left"
    ).select(
        "customer_id",
        "invoice_no",
        "order_date",
        "previous_order_date",
        whole_days_between("previous_order_date", "order_date").alias("gap_days"),
    )
