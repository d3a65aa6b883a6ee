"""Queries for retention campaign targeting and experiment results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.models.churn import fit_logistic
from tillmark.operators import churn, cleaning, experiments, features, outreach
from tillmark.plans.campaigns import run_campaign
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import (
    get_output_tables,
    cast_decimals_to_double,
    table_path,
)
from tillmark.runtime import materialize


def vip_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the top spend quintile who have not ordered for at least 30 days."""
    features_df = features.customer_features(inputs.transactions(spark, data_dir))
    return cast_decimals_to_double(outreach.vip_silence_alerts(features_df))


VIP_SILENCE_ALERTS_SQL = sql.statement(
    sql.VALUE_RANK_CTE,
    """SELECT customer_id, value_position, monetary::DOUBLE AS monetary, frequency, last_purchase,
              recency
       FROM valued WHERE high_value AND recency >= 30""",
)


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk customers whose past spend qualifies them for a win-back campaign."""
    return cast_decimals_to_double(
        outreach.win_back_list(inputs.segments(spark, data_dir))
    )


WIN_BACK_LIST_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    """SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS list_position,
              rfm_score, monetary::DOUBLE AS monetary, frequency, last_purchase, recency
       FROM segments WHERE segment = 'At Risk/Lost' AND monetary >= 500""",
)


def churn_outreach_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with logistic regression and route high-risk customers to outreach by value."""
    lines_df = inputs.load_preaggregated_lines(spark, data_dir)
    model = fit_logistic(materialize(churn.churn_dataset(lines_df)))
    return cast_decimals_to_double(
        outreach.route_outreach(model.score(features.customer_features(lines_df)))
    )


def frequency_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose order rate fell by more than half in any rolling 60-day window."""
    return outreach.frequency_drop_alerts(inputs.orders(spark, data_dir))


FREQUENCY_DROP_ALERTS_SQL = sql.statement(
    sql.ORDERS_CTE,
    """tested AS (
        SELECT customer_id, first_day, last_day,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT customer_id, min(order_date)::DATE AS first_day,
                     (max(max(order_date)) OVER ())::DATE AS last_day
              FROM orders GROUP BY customer_id))""",
    """counted AS (
        SELECT customer_id, day, last_day, day - first_day - 59 AS history_days,
               count(*) FILTER (order_date::DATE BETWEEN day - 59 AND day) AS window_orders,
               count(*) FILTER (order_date::DATE < day - 59) AS history_orders
        FROM tested JOIN orders USING (customer_id) GROUP BY customer_id, day, first_day, last_day)""",
    """SELECT customer_id, min(day) AS first_alert_date, arg_min(window_orders, day) AS window_orders,
              arg_min(history_orders, day) AS history_orders,
              arg_min(history_days, day) AS history_days, bool_or(day = last_day) AS alert_now
       FROM counted
       WHERE history_days >= 60 AND history_orders >= 2
             AND 2 * window_orders * history_days < 60 * history_orders
       GROUP BY customer_id""",
)


def retention_campaign_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every customer's retention actions and export the audiences for a marketing platform."""
    return run_campaign(
        spark,
        table_path(data_dir, "invoice_lines"),
        get_output_tables(spark, output).root,
    )


def retention_experiment_readout(
    spark: SparkSession, data_dir: str, arms: DataFrame | None = None
) -> DataFrame:
    """Estimate, per segment, the effect of a treatment applied at ledger close on later sales in the feed.

    ``arms`` has columns ``customer_id`` and ``treated``. If omitted, odd IDs form a placeholder treatment group.
    """
    segments_df = inputs.segments(spark, data_dir)
    cutoff = (
        cleaning.keep_sales(inputs.load_raw_lines(spark, data_dir))
        .agg(F.max("invoice_date"))
        .scalar()
    )
    post_cutoff_df = cleaning.clean_transactions(
        inputs.feed(spark, data_dir).filter(col("invoice_date") > cutoff)
    )
    return experiments.experiment_readout(
        experiments.assign_arms_by_parity(segments_df) if arms is None else arms,
        segments_df,
        post_cutoff_df,
    )


RETENTION_EXPERIMENT_READOUT_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    sql.clean(
        "(FROM invoice_feed WHERE invoice_date > (SELECT max(invoice_date) FROM clean))",
        "later",
    ),
    """outcomes AS (
        SELECT segment, customer_id % 2 <> 0 AS odd, unnest(['revenue', 'retained']) AS metric,
               unnest([coalesce(spent, 0), (spent IS NOT NULL)::INT]) AS value
        FROM segments
        LEFT JOIN (SELECT customer_id, sum(revenue)::DOUBLE AS spent FROM later GROUP BY ALL) USING (customer_id))""",
    """SELECT coalesce(segment, 'All') AS segment, metric, count(*) FILTER (odd) AS treated,
              count(*) FILTER (NOT odd) AS controls, avg(value) FILTER (odd) AS treated_mean,
              avg(value) FILTER (NOT odd) AS control_mean, treated_mean - control_mean AS effect,
              sqrt(var_samp(value) FILTER (odd) / treated + var_samp(value) FILTER (NOT odd) / controls) AS std_error,
              effect - 1.96 * std_error AS ci_low, effect + 1.96 * std_error AS ci_high
       FROM outcomes GROUP BY metric, ROLLUP (outcomes.segment)""",
)
