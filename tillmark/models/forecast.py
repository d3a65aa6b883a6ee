"""Daily revenue forecasts per value segment.

Each forecast is a level multiplied by a weekday seasonality factor. The level is an exponentially
weighted mean of the history, with its half-life selected per segment by rolling-origin backtests.
All segments, backtests and half-lives are computed as groups in a single aggregation.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillmark.functions.times import truncate_to_day, next_month_start
from tillmark.operators.migration import segment_history, segment_transitions
from tillmark.operators.rfm import NEW_SEGMENT

HALF_LIVES = (7, 14, 28, 56, 112)
_DAYS_PER_WEEK = 7


def segment_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue by date and the customer's segment at the start of that month (``New`` if none).

    Using current segments would introduce selection bias. Customers are labelled at risk because
    they have no recent purchases, so their history would greatly underestimate their future spend.
    """
    transitions = segment_transitions(segment_history(transactions))
    # Pre-aggregate to one row per customer and date so high-volume customers do not skew the join.
    customer_daily_revenue = (
        transactions.filter(col("invoice_date").isNotNull())
        .groupBy("customer_id", truncate_to_day("invoice_date").alias("sales_date"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        customer_daily_revenue.withColumn("as_of", next_month_start("sales_date"))
        .join(transitions, ["customer_id", "as_of"], "left")
        .groupBy(
            coalesce("from_segment", lit(NEW_SEGMENT)).alias("segment"), "sales_date"
        )
        .agg(F.sum("revenue").alias("revenue"))
    )


def _build_revenue_calendar(daily_revenue: DataFrame, horizon: int) -> DataFrame:
    """Build a zero-filled daily series per segment. ``day`` 0 is the last observed date; future revenue is null."""
    global_window = Window.partitionBy()
    revenue_entry = struct(
        datediff("sales_date", "last_date"), col("revenue").cast("double")
    )
    series = (
        daily_revenue.withColumn("last_date", F.max("sales_date").over(global_window))
        .withColumn(
            "first_day", datediff(F.min("sales_date").over(global_window), "last_date")
        )
        .groupBy("segment", "first_day", "last_date")
        .agg(map_from_entries(collect_list(revenue_entry)).alias("sales"))
    )
    revenue = when(col("day") <= 0, coalesce(try_element_at("sales", "day"), lit(0.0)))
    day_offsets = explode(sequence("first_day", lit(horizon)))
    return (
        series.withColumn("day", day_offsets)
        .withColumn("revenue", revenue)
        .drop("sales")
    )


def _build_candidate_forecasts(
    calendar: DataFrame, horizon: int, num_backtests: int, half_lives: Sequence[int]
) -> DataFrame:
    """Forecast the ``horizon`` days after each ``origin``, using only data up to that origin."""
    run_keys = ["segment", "origin", "half_life_days"]
    run_window = Window.partitionBy(run_keys)
    weekday_window = Window.partitionBy(*run_keys, pmod("day", lit(_DAYS_PER_WEEK)))
    age_days = col("origin") - col("day")
    weight = when(age_days >= 0, F.pow(lit(0.5), age_days / col("half_life_days")))
    level = try_divide(
        F.sum(weight * col("known")).over(run_window),
        F.sum(weight * col("weekday_mean")).over(run_window),
    )
    return (
        calendar.withColumn(
            "origin", explode(lit([-horizon * n for n in range(num_backtests + 1)]))
        )
        .filter(
            (col("origin") == 0)
            | (col("origin") - col("first_day") >= 2 * _DAYS_PER_WEEK)
        )
        .withColumn("half_life_days", explode(lit(list(half_lives))))
        .withColumn("known", when(age_days >= 0, col("revenue")))
        .withColumn("overall_mean", avg("known").over(run_window))
        .withColumns(
            {
                "weekday_mean": coalesce(
                    avg("known").over(weekday_window), "overall_mean"
                ),
                "week_before": F.max(
                    when(age_days < _DAYS_PER_WEEK, col("known"))
                ).over(weekday_window),
            }
        )
        .withColumn("forecast_revenue", coalesce(level * col("weekday_mean"), lit(0.0)))
        .filter(age_days.between(-horizon, -1))
    )


def forecast_revenue(
    daily_revenue: DataFrame,
    horizon: int = 28,
    num_backtests: int = 3,
    half_lives: Sequence[int] = HALF_LIVES,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast daily revenue per segment for the next ``horizon`` days, with a ``coverage`` prediction interval.

    ``backtest_mae`` is the selected half-life's mean absolute error on held-out days. ``naive_mae`` is that of a
    seasonal naive baseline repeating the last week. Both, and the interval, are null if the history is too short.
    """
    forecast = col("forecast_revenue")
    error = col("revenue") - forecast
    backtest_window = Window.partitionBy("segment", "half_life_days")
    segment_window = Window.partitionBy("segment")
    ranking_window = segment_window.orderBy(
        F.round("backtest_mae", 6), desc("half_life_days")
    )
    # Non-trading weekdays are known to be 0, so they get no margin and are excluded to avoid understating the RMSE.
    trading_rmse = sqrt(
        avg(when(col("weekday_mean") > 0, error * error)).over(backtest_window)
    )
    margin = (
        signum("weekday_mean") * trading_rmse * NormalDist().inv_cdf((1 + coverage) / 2)
    )
    lower = forecast - col("margin")
    upper = forecast + col("margin")
    return (
        _build_candidate_forecasts(
            _build_revenue_calendar(daily_revenue, horizon),
            horizon,
            num_backtests,
            half_lives,
        )
        .withColumns(
            {
                "backtest_mae": avg(F.abs(error)).over(backtest_window),
                "naive_mae": avg(F.abs(col("revenue") - col("week_before"))).over(
                    backtest_window
                ),
                "margin": margin,
            }
        )
        .filter(col("origin") == 0)
        .withColumn("preference", dense_rank().over(ranking_window))
        .filter(col("preference") == 1)
        .select(
            "segment",
            date_add("last_date", "day").alias("forecast_date"),
            col("day").alias("days_ahead"),
            forecast,
            when(lower < 0, 0.0).otherwise(lower).alias("lower_revenue"),
            upper.alias("upper_revenue"),
            "half_life_days",
            "backtest_mae",
            "naive_mae",
        )
    )
