"""Gap-filled daily and monthly time series.

Transactions are aggregated to one row per period first, so the size of the unpartitioned windows
depends on the number of periods rather than the number of transactions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from tillmark.functions.exact import decimal_mean, revenue_sum
from tillmark.functions.times import truncate_to_day, truncate_to_month


def fill_calendar(
    totals: DataFrame, period_col: str, unit: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each missing period between the first and the last, with ``metric_cols`` set to zero."""
    interval = expr(f"INTERVAL 1 {unit}")
    next_period = lead(period_col).over(Window.orderBy(period_col))
    period_range = sequence(
        period_col, coalesce(date_sub("following", 1), period_col), interval
    )
    return (
        totals.withColumn("following", next_period)
        .select(*metric_cols, posexplode(period_range).alias("idle", period_col))
        .select(
            period_col,
            *[
                when(col("idle") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Return the distinct invoice count and total revenue for each date with sales."""
    return (
        transactions.filter(col("invoice_date").isNotNull())
        .groupBy(truncate_to_day("invoice_date").alias("sales_date"))
        .agg(
            count_distinct("invoice_no").alias("invoices"),
            revenue_sum().alias("revenue"),
        )
    )


def revenue_moving_average(daily_revenue: DataFrame, days: int = 7) -> DataFrame:
    """Add the trailing average ``revenue_ma<days>`` to a gap-filled series; null until the window is full."""
    window = Window.orderBy("sales_date").rowsBetween(1 - days, 0)
    rolling_sum = when(count("*").over(window) == days, F.sum("revenue").over(window))
    return daily_revenue.withColumn(
        f"revenue_ma{days}", decimal_mean(rolling_sum, lit(days))
    )


def daily_series(totals: DataFrame) -> DataFrame:
    """Zero-fill missing dates in the daily totals and add the seven-day moving average of revenue."""
    return revenue_moving_average(
        fill_calendar(totals, "sales_date", "DAY", ["invoices", "revenue"])
    )


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Return a gap-filled daily series of invoice count, revenue and its seven-day moving average."""
    return daily_series(daily_totals(transactions))


def monthly_revenue_series(transactions: DataFrame) -> DataFrame:
    """Return revenue for every month from the first sale to the last, keyed by month-end date."""
    totals = (
        transactions.filter(col("invoice_date").isNotNull())
        .groupBy(truncate_to_month("invoice_date").alias("month"))
        .agg(revenue_sum().alias("revenue"))
    )
    filled_totals = fill_calendar(totals, "month", "MONTH", ["revenue"])
    return filled_totals.select(last_day("month").alias("month_end"), "revenue")
