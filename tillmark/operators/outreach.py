"""Customer contact lists and alerts for the retention team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    desc,
    lit,
    min_by,
    stack,
    when,
)

from tillmark.functions.exact import as_decimal
from tillmark.operators.features import order_days
from tillmark.operators.ordering import rank_rows
from tillmark.operators.rfm import AT_RISK_SEGMENT

# The top fraction of customers by spend who are VIPs, and the churn probability threshold for outreach.
VIP_SHARE = 0.2
HIGH_RISK = 0.7

_CONTACT_COLUMNS = ("monetary", "frequency", "last_purchase", "recency")


def with_value_position(
    customers: DataFrame, vip_share: float = VIP_SHARE
) -> DataFrame:
    """Add ``value_position`` (1 for the highest spend) and a ``high_value`` flag for the top ``vip_share``."""
    ranking = rank_rows(customers, [desc("monetary"), "customer_id"], "value_position")
    vip_count = int(as_decimal(vip_share) * ranking.size)
    return ranking.rows.withColumn("high_value", col("value_position") <= vip_count)


def vip_silence_alerts(
    customers: DataFrame, min_inactive_days: int = 30, vip_share: float = VIP_SHARE
) -> DataFrame:
    """Return the highest-spending customers who have not ordered for at least ``min_inactive_days``."""
    return (
        with_value_position(
            customers.select("customer_id", *_CONTACT_COLUMNS), vip_share
        )
        .filter(col("high_value") & (col("recency") >= min_inactive_days))
        .select("customer_id", "value_position", *_CONTACT_COLUMNS)
    )


def win_back_list(segments: DataFrame, min_spend: float = 500) -> DataFrame:
    """Return all at-risk customers who spent at least ``min_spend``, ranked by descending spend."""
    eligible = segments.filter(
        (col("segment") == AT_RISK_SEGMENT) & (col("monetary") >= as_decimal(min_spend))
    ).select("customer_id", "rfm_score", *_CONTACT_COLUMNS)
    ranked = rank_rows(
        eligible, [desc("monetary"), "customer_id"], "list_position"
    ).rows
    return ranked.select("customer_id", "list_position", "rfm_score", *_CONTACT_COLUMNS)


def route_outreach(
    churn_scores: DataFrame,
    risk_threshold: float = HIGH_RISK,
    vip_share: float = VIP_SHARE,
) -> DataFrame:
    """Route high-risk VIPs to an agent and other high-risk customers to an automated campaign."""
    route = (
        when(col("churn_probability") <= risk_threshold, "none")
        .when(col("high_value"), "agent")
        .otherwise("automated")
    )
    ranked = with_value_position(
        churn_scores.select("customer_id", "monetary", "churn_probability"), vip_share
    )
    return ranked.select(
        "customer_id",
        "monetary",
        "high_value",
        "churn_probability",
        route.alias("route"),
    )


def frequency_drop_alerts(
    orders: DataFrame,
    window_days: int = 60,
    min_rate_ratio: float = 0.5,
    min_history_days: int = 60,
    min_history_orders: int = 2,
) -> DataFrame:
    """Return customers whose rolling order rate ever fell below ``min_rate_ratio`` times their historical rate.

    All dates up to the latest order in the dataset are covered, but only a few are evaluated. A
    customer's counts change only when an order enters the window or ages out into the history. Between
    those events the historical rate only decreases, so an alert can start only on an event date or on
    the first date with enough history. The last date is also evaluated, to compute ``alert_now``.
    """
    customer_window = Window.partitionBy("customer_id")
    order_day = col("order_day")
    order_count = col("orders")
    zero = lit(0).cast("long")
    first_eligible_date = date_add("first_day", min_history_days + window_days - 1)
    is_first_day = order_day == col("first_day")
    events = stack(
        lit(4),
        *(order_day, order_count, zero),
        *(date_add(order_day, window_days), -order_count, order_count),
        *(when(is_first_day, first_eligible_date), zero, zero),
        *(when(is_first_day, col("last_day")), zero, zero),
    )
    # The default RANGE frame includes all events on a date, so rows with the same date get the same totals.
    cumulative_window = customer_window.orderBy("date")
    rolling_counts = (
        order_days(orders.filter(col("order_date").isNotNull()))
        .withColumn("first_day", F.min(order_day).over(customer_window))
        .withColumn("last_day", orders.agg(F.max("order_date").cast("date")).scalar())
        .select(
            "customer_id",
            "first_day",
            "last_day",
            events.alias("date", "entering", "ageing"),
        )
        .filter(col("date") <= col("last_day"))
        .withColumns(
            {
                "window_orders": F.sum("entering").over(cumulative_window),
                "history_orders": F.sum("ageing").over(cumulative_window),
                "history_days": (datediff("date", "first_day") - window_days + 1).cast(
                    "long"
                ),
            }
        )
    )
    alert_threshold = col("history_orders") * lit(
        as_decimal(min_rate_ratio) * window_days
    )
    alerts = rolling_counts.filter(
        (col("history_days") >= min_history_days)
        & (col("history_orders") >= min_history_orders)
        & (col("window_orders") * col("history_days") < alert_threshold)
    )
    return alerts.groupBy("customer_id").agg(
        F.min("date").alias("first_alert_date"),
        *[
            min_by(name, "date").alias(name)
            for name in ("window_orders", "history_orders", "history_days")
        ],
        bool_or(col("date") == col("last_day")).alias("alert_now"),
    )
