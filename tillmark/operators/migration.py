"""Month-over-month customer migration between RFM segments.

All monthly snapshots are scored in one job. Features come from each customer's cumulative monthly
totals, so transaction lines are aggregated once rather than once per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from tillmark.functions.times import (
    next_month_start,
    as_timestamp_ntz,
    whole_days_between,
)
from tillmark.operators import rfm
from tillmark.runtime import materialize
from tillmark.schemas import RFM_MEASURES


def _compute_cumulative_features(dated_lines: DataFrame) -> DataFrame:
    """Return cumulative totals per customer, valid from month start ``since`` to ``until`` (exclusive)."""
    order_months = (
        dated_lines.filter(col("invoice_no").isNotNull())
        .groupBy(
            "customer_id", "invoice_no", next_month_start("invoice_date").alias("since")
        )
        .agg(F.min("invoice_date").alias("earliest"), F.sum("revenue").alias("revenue"))
    )
    # An order counts in the month of its first line; later lines only add revenue.
    first_line_date = F.min("earliest").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    customer_months = (
        order_months.withColumn(
            "order_date", when(col("earliest") == first_line_date, col("earliest"))
        )
        .groupBy("customer_id", "since")
        .agg(
            F.max("order_date").alias("last_order"),
            count("order_date").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("since")
    return customer_months.select(
        "customer_id",
        "since",
        lead("since").over(cumulative_window).alias("until"),
        F.max("last_order").over(cumulative_window).alias("last_purchase"),
        F.sum("orders").over(cumulative_window).alias("frequency"),
        F.sum("revenue").over(cumulative_window).alias("monetary"),
    )


def segment_history(
    transactions: DataFrame, bands: rfm.Bands = rfm.SEGMENT_BANDS
) -> DataFrame:
    """Return each customer's RFM measures, scores and segment at the end of every month with sales.

    ``as_of`` is the first day of the following month. Each snapshot uses only lines before that date,
    and its thresholds are computed from the customers seen by then.
    """
    dated_lines = transactions.filter(col("invoice_date").isNotNull())
    months = dated_lines.agg(
        sort_array(collect_set(next_month_start("invoice_date"))).cast("array<string>")
    )
    month_starts = lit(months.first()[0]).cast("array<date>")
    as_of = col("as_of")
    start_index = array_position(month_starts, col("since"))
    end_index = coalesce(
        array_position(month_starts, col("until")), size(month_starts) + 1
    )
    snapshots = materialize(
        _compute_cumulative_features(dated_lines)
        .withColumn(
            "as_of",
            explode(F.slice(month_starts, start_index, end_index - start_index)),
        )
        .withColumn(
            "recency", whole_days_between("last_purchase", as_timestamp_ntz(as_of))
        )
        .select("as_of", "customer_id", *RFM_MEASURES)
    )
    threshold_cols = {measure: f"{measure}_thresholds" for measure in RFM_MEASURES}
    monthly_thresholds = (
        rfm.rfm_thresholds(snapshots, ["as_of"])
        .groupBy("as_of")
        .agg(
            *[
                collect_list(when(col("measure") == measure, col("threshold"))).alias(
                    name
                )
                for measure, name in threshold_cols.items()
            ]
        )
    )
    boundaries = {
        measure: [col(name)[index] for index in range(len(rfm.QUINTILE_LEVELS))]
        for measure, name in threshold_cols.items()
    }
    scored = rfm.rfm_scores(
        snapshots.join(broadcast(monthly_thresholds), "as_of"), boundaries
    )
    return rfm.with_segment(scored, bands).drop(*threshold_cols.values())


def segment_transitions(history: DataFrame) -> DataFrame:
    """Return the customer's previous and current segment for each row of :func:`segment_history`."""
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    prev_segment = lag("segment", 1, rfm.NEW_SEGMENT).over(customer_window)
    return history.select(
        "as_of",
        "customer_id",
        prev_segment.alias("from_segment"),
        col("segment").alias("to_segment"),
    )


def segment_migration(
    transactions: DataFrame, bands: rfm.Bands = rfm.SEGMENT_BANDS
) -> DataFrame:
    """Count customers by previous and current segment at each month start, including unchanged segments."""
    history = segment_history(transactions, bands)
    transition_counts = (
        segment_transitions(history)
        .groupBy("as_of", "from_segment", "to_segment")
        .count()
    )
    # Forward-fill months without sales: every recency increases equally, so no customer changes segment.
    later_months_window = Window.orderBy(unix_date("as_of").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    fill_end_date = coalesce(
        date_sub(F.min("as_of").over(later_months_window), 1), "as_of"
    )
    months = sequence("as_of", "last_idle", expr("INTERVAL 1 MONTH"))
    from_segment = when(col("idle") == 0, col("from_segment")).otherwise(
        col("to_segment")
    )
    return (
        transition_counts.withColumn("last_idle", fill_end_date)
        .select(
            "from_segment",
            "to_segment",
            "count",
            posexplode(months).alias("idle", "as_of"),
        )
        .groupBy("as_of", from_segment.alias("from_segment"), "to_segment")
        .agg(F.sum("count").alias("customers"))
    )
