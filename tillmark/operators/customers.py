"""Customer rankings, revenue concentration and rule-based segments, computed from per-customer totals.

To run several of them on the same lines, materialize :func:`customer_totals` once and pass it as ``totals``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    row_number,
    when,
)

from tillmark.functions.exact import (
    as_decimal,
    percentage,
    ratio,
    revenue_sum,
    rounded_ratio,
)
from tillmark.functions.times import (
    TimestampLike,
    truncate_to_day,
    fractional_days_between,
    truncated_days_between,
    as_timestamp_ntz,
)
from tillmark.operators.features import line_count
from tillmark.operators.ordering import Ranking, rank_rows, ntile_from_position
from tillmark.runtime import materialize


class SegmentRule(NamedTuple):
    """A segment label and the recency, frequency and spend thresholds a customer must meet."""

    segment: str
    max_recency_days: int
    min_orders: int = 0
    min_spend: int = 0


# Business rules in order of precedence; customers who match none get DEFAULT_SEGMENT.
SEGMENT_RULES = (
    SegmentRule("Champion", max_recency_days=30, min_orders=10, min_spend=1000),
    SegmentRule("Loyal", max_recency_days=60, min_orders=5),
    SegmentRule("Potential Loyalist", max_recency_days=90),
    SegmentRule("At Risk", max_recency_days=180),
)
DEFAULT_SEGMENT = "Lost"


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate all lines per customer. Unlike customer features, this includes lines with no invoice number."""
    return transactions.groupBy("customer_id").agg(
        count_distinct("invoice_no").alias("orders"),
        line_count(transactions).alias("lines"),
        revenue_sum().alias("revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def _totals(transactions: DataFrame, totals: DataFrame | None) -> DataFrame:
    return customer_totals(transactions) if totals is None else totals


def _resolve_as_of(transactions: DataFrame, as_of: TimestampLike | None) -> Column:
    """Return ``as_of`` as a timestamp, defaulting to the start of the last trading date."""
    if as_of is None:
        as_of = transactions.agg(truncate_to_day(F.max("invoice_date"))).scalar()
    return as_timestamp_ntz(as_of)


def top_customers(
    transactions: DataFrame, n: int = 20, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the customers ranked in the top ``n`` by rounded revenue, with their cumulative revenue share.

    Ties get the same rank and share, so the result can exceed ``n`` rows. Ranks are computed over
    the ``n`` highest distinct amounts, which keeps the window small however many customers tie.
    """
    customers = materialize(
        _totals(transactions, totals).select(
            "customer_id", "orders", F.round("revenue", 2).alias("revenue")
        )
    )
    revenue_window = Window.orderBy(desc("revenue"))
    revenue_ranks = (
        customers.groupBy("revenue")
        .agg(count("*").alias("tied"), F.sum("revenue").alias("together"))
        .orderBy(desc("revenue"))
        .limit(n)
        .select(
            "revenue",
            (F.sum("tied").over(revenue_window) - col("tied") + 1).alias(
                "revenue_rank"
            ),
            F.sum("together").over(revenue_window).alias("cumulative"),
        )
        .filter(col("revenue_rank") <= n)
    )
    grand_total = lit(customers.agg(F.sum("revenue")).first()[0] or 0)
    top_ranked = customers.join(broadcast(revenue_ranks), "revenue").orderBy(
        "revenue_rank", "customer_id"
    )
    return top_ranked.select(
        "customer_id",
        "orders",
        "revenue",
        "revenue_rank",
        percentage("cumulative", grand_total).alias("cumulative_pct"),
    )


def repeat_customers(
    transactions: DataFrame, *, totals: DataFrame | None = None
) -> DataFrame:
    """Count one-time customers (exactly one invoice) and repeat customers (all others)."""
    customer_type = when(col("orders") == 1, "One-Time").otherwise("Repeat")
    total_customers = F.sum("n_customers").over(Window.partitionBy())
    return (
        _totals(transactions, totals)
        .groupBy(customer_type.alias("customer_type"))
        .agg(count("*").alias("n_customers"))
        .withColumn("pct", percentage("n_customers", total_customers))
    )


def customer_ranking(
    transactions: DataFrame,
    as_of: TimestampLike | None = None,
    n: int = 30,
    *,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` customers by revenue, with overall rank and quintile and days since last purchase."""
    customers = materialize(customer_totals(transactions)) if totals is None else totals
    sort_keys = [desc("total_revenue"), asc("customer_id")]
    top_ranked = (
        customers.withColumn("total_revenue", F.round("revenue", 2))
        .orderBy(sort_keys)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(sort_keys)))
    )
    recency_days = fractional_days_between(
        "last_purchase", _resolve_as_of(transactions, as_of)
    )
    return top_ranked.select(
        "customer_id",
        "orders",
        "total_revenue",
        rounded_ratio("revenue", "lines", 2).alias("avg_revenue"),
        "first_purchase",
        "last_purchase",
        rank()
        .over(Window.orderBy(desc("total_revenue")))
        .cast("long")
        .alias("revenue_rank"),
        ntile_from_position(col("position"), customers.count(), 5).alias(
            "revenue_quintile"
        ),
        recency_days.alias("days_since_last_purchase"),
    )


def revenue_quintiles(
    transactions: DataFrame, tiles: int = 5, *, totals: DataFrame | None = None
) -> DataFrame:
    """Compute customer count and revenue per ntile bucket, highest spenders first."""
    customers = _totals(transactions, totals).select(
        "customer_id", F.round("revenue", 2).alias("revenue")
    )
    ranking = rank_rows(customers, [desc("revenue"), "customer_id"])
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return (
        ranking.rows.groupBy(
            ntile_from_position(col("position"), ranking.size, tiles).alias("quintile")
        )
        .agg(count("*").alias("customers"), F.sum("revenue").alias("total_revenue"))
        .withColumn("pct_revenue", percentage("total_revenue", grand_total))
        .orderBy("quintile")
    )


def rule_segments(
    transactions: DataFrame,
    as_of: TimestampLike | None = None,
    rules: Sequence[SegmentRule] = SEGMENT_RULES,
    *,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Assign each customer the segment of the first matching rule in ``rules``."""
    customers = _totals(transactions, totals).select(
        "customer_id",
        truncated_days_between(
            "last_purchase", _resolve_as_of(transactions, as_of)
        ).alias("recency_days"),
        col("orders").alias("frequency"),
        F.round("revenue", 2).alias("monetary"),
    )
    rule_matches = [
        when(
            (col("recency_days") <= rule.max_recency_days)
            & (col("frequency") >= rule.min_orders)
            & (col("monetary") >= rule.min_spend),
            rule.segment,
        )
        for rule in rules
    ]
    return customers.withColumn(
        "segment", coalesce(*rule_matches, lit(DEFAULT_SEGMENT))
    )


def rank_customers_by_revenue(transactions: DataFrame) -> Ranking:
    """Rank customers by revenue. Both Pareto functions can reuse the materialized result as ``ranking``."""
    customers = customer_totals(transactions).select("customer_id", "revenue")
    return rank_rows(customers, [desc("revenue"), "customer_id"], running="revenue")


def pareto_curve(
    transactions: DataFrame, *, ranking: Ranking | None = None
) -> DataFrame:
    """Return all customers ranked by revenue, with cumulative revenue and customer shares."""
    ranking = ranking or rank_customers_by_revenue(transactions)
    return ranking.rows.select(
        "customer_id",
        "revenue",
        col("position").alias("customer_position"),
        ratio("running_revenue", lit(ranking.total)).alias("cum_revenue_share"),
        ratio("position", lit(ranking.size)).alias("cum_customer_share"),
    )


def pareto_threshold(
    transactions: DataFrame, share: float = 0.8, *, ranking: Ranking | None = None
) -> DataFrame:
    """Return the minimum number of customers needed to reach ``share`` of revenue; empty if there are none."""
    ranking = ranking or rank_customers_by_revenue(transactions)
    numerator, denominator = as_decimal(share).as_integer_ratio()
    target = lit(ranking.total) * numerator
    running_total = col("running_revenue")
    previous_total = col("running_revenue") - col("revenue")
    return ranking.rows.filter(
        (running_total * denominator >= target)
        & (previous_total * denominator < target)
    ).select(
        col("position").alias("customers_needed"),
        lit(ranking.size).cast("long").alias("customers"),
        ratio(col("position") * 100, lit(ranking.size)).alias("pct_customers"),
    )
