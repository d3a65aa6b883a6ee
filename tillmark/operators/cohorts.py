"""Monthly acquisition cohorts and their retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    map_from_entries,
    month,
    struct,
    try_element_at,
    when,
    year,
)

from tillmark.functions.exact import ratio
from tillmark.functions.times import days, format_year_month, truncate_to_month
from tillmark.operators.features import order_days


def cohort_activity(transactions: DataFrame) -> DataFrame:
    """Return one row per customer and active month, with ``cohort_month`` and ``cohort_index``.

    The cohort is the month of the first purchase, which has index 1. Lines with a null date are ignored.
    """
    active_months = (
        transactions.filter(col("invoice_date").isNotNull())
        .select("customer_id", truncate_to_month("invoice_date").alias("month"))
        .distinct()
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_elapsed = (
        12 * (year("month") - year("first")) + month("month") - month("first")
    )
    return active_months.select(
        "customer_id",
        format_year_month("first").alias("cohort_month"),
        (months_elapsed + 1).alias("cohort_index"),
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each cohort. Months with no active customers have no row."""
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    return (
        cohort_activity(transactions)
        .groupBy("cohort_month", "cohort_index")
        .agg(count("*").alias("active_customers"))
        .withColumn("base", cohort_size)
        .withColumn("retention", ratio("active_customers", "base"))
    )


def cohort_sizes(
    transactions: DataFrame, *, totals: DataFrame | None = None
) -> DataFrame:
    """Count new customers per month; customers with no dated lines have a null month.

    Pass precomputed customer ``totals`` for the same lines to reuse their first purchase timestamps.
    """
    if totals is None:
        totals = transactions.groupBy("customer_id").agg(
            F.min("invoice_date").alias("first_purchase")
        )
    return (
        totals.groupBy(format_year_month("first_purchase").alias("cohort_month"))
        .agg(count("*").alias("cohort_size"))
        .orderBy("cohort_month")
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Return one row per cohort for every index present in any cohort; missing cells are null, not 0."""
    all_indexes = collect_set("cohort_index").over(Window.partitionBy())
    cohorts = (
        retention.withColumn("indexes", all_indexes)
        .groupBy("cohort_month", "indexes")
        .agg(
            map_from_entries(collect_list(struct("cohort_index", "retention"))).alias(
                "cells"
            )
        )
    )
    return cohorts.withColumn("cohort_index", explode("indexes")).select(
        "cohort_month",
        "cohort_index",
        try_element_at("cells", "cohort_index").alias("retention"),
    )


def wide_cohort_matrix(retention: DataFrame) -> DataFrame:
    """Pivot retention for a heat map: one row per cohort and one column per index, in ascending order."""
    return (
        retention.groupBy("cohort_month").pivot("cohort_index").agg(F.max("retention"))
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    """Compute the unweighted mean retention per index across the cohorts active at that index."""
    return retention.groupBy("cohort_index").agg(
        count("*").alias("cohorts"), avg("retention").alias("avg_retention")
    )


def second_purchase_conversion(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute the share of new customers who reorder within ``within_days``, by month of first order.

    Only customers whose full conversion window is covered by the data count as observed. An order
    with the same timestamp as the first is not a second purchase.
    """
    first_purchase = col("first_purchase")
    deadline = col("first_purchase") + days(within_days)
    # On the first purchase date any later order is within the window, so use the last; otherwise use the earliest.
    candidate_ts = when(
        col("first_order") > first_purchase, col("first_order")
    ).otherwise(col("last_order"))
    customers = (
        order_days(orders.filter(col("order_date").isNotNull()))
        .withColumn(
            "first_purchase",
            F.min("first_order").over(Window.partitionBy("customer_id")),
        )
        .groupBy("customer_id", "first_purchase")
        .agg(
            bool_or((candidate_ts > first_purchase) & (candidate_ts <= deadline)).alias(
                "came_back"
            )
        )
        .withColumn("observed", deadline <= orders.agg(F.max("order_date")).scalar())
    )
    return (
        customers.groupBy(format_year_month(first_purchase).alias("first_order_month"))
        .agg(
            count("*").alias("new_customers"),
            count_if("observed").alias("observed_customers"),
            count_if(col("observed") & col("came_back")).alias("converted_customers"),
        )
        .withColumn(
            "conversion_rate", ratio("converted_customers", "observed_customers")
        )
    )
