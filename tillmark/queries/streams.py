"""Streaming jobs that process all available files in the data directory and then stop.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.churn import ChurnModel, fit_logistic
from tillmark.operators import features
from tillmark.operators.churn import churn_dataset
from tillmark.plans.analysis import MODEL_FOLDER
from tillmark.plans.deliveries import CustomerFeatureStore
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import (
    get_output_tables,
    cast_decimals_to_double,
    table_path,
)
from tillmark.runtime import materialize
from tillmark.streaming.customers import LiveChurnScores, LiveCustomerFeatures
from tillmark.streaming.job import StreamingJob
from tillmark.streaming.silences import LiveVipSilences
from tillmark.streaming.sources import feed_stream, workbook_stream
from tillmark.streaming.totals import LiveDailyActivity, LiveSegmentRevenue
from tillmark.streaming.transactions import LiveTransactions, LiveWorkbooks


def _run_feed_job(job: StreamingJob, data_dir: str) -> DataFrame:
    return cast_decimals_to_double(
        job.catch_up(feed_stream(job.spark, table_path(data_dir, "invoice_feed")))
    )


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest spreadsheet exports into the clean transactions table."""
    job = LiveWorkbooks(spark, get_output_tables(spark, output).root)
    return cast_decimals_to_double(
        job.catch_up(workbook_stream(spark, table_path(data_dir, "invoice_workbooks")))
    )


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate the feed, writing each invoice line to the output table exactly once."""
    return _run_feed_job(
        LiveTransactions(spark, get_output_tables(spark, output).root), data_dir
    )


STREAM_CLEAN_TRANSACTIONS_SQL = sql.statement(
    sql.clean("invoice_feed"), f"SELECT {sql.LINES_AS_DOUBLES} FROM clean"
)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily invoice counts, revenue and the seven-day moving average from the feed."""
    return _run_feed_job(
        LiveDailyActivity(spark, get_output_tables(spark, output).root), data_dir
    )


STREAM_DAILY_ACTIVITY_SQL = sql.statement(sql.clean("invoice_feed"), sql.DAILY_SERIES)


def stream_customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update customer features using only the feed."""
    return _run_feed_job(
        LiveCustomerFeatures(spark, get_output_tables(spark, output).root), data_dir
    )


STREAM_CUSTOMER_FEATURES_SQL = sql.statement(
    sql.clean("invoice_feed"),
    sql.features(),
    f"SELECT {sql.FEATURES_AS_DOUBLES} FROM features",
)


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate feed revenue by month and customer segment, using segments computed from the ledger."""
    job = LiveSegmentRevenue(
        spark, get_output_tables(spark, output).root, inputs.segments(spark, data_dir)
    )
    return _run_feed_job(job, data_dir)


STREAM_SEGMENT_REVENUE_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    sql.clean("invoice_feed", "arrived"),
    """SELECT strftime(invoice_date, '%Y-%m') AS sales_month, coalesce(segment, 'New') AS segment,
              count(*) AS line_count, count(DISTINCT customer_id) AS customers,
              sum(revenue)::DOUBLE AS revenue
       FROM arrived LEFT JOIN segments USING (customer_id)
       WHERE invoice_date IS NOT NULL GROUP BY ALL""",
)


def stream_vip_silences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alert when a top-20% spender is inactive for 30 days, and close it on their next purchase."""
    features_df = features.customer_features(inputs.transactions(spark, data_dir))
    return _run_feed_job(
        LiveVipSilences(spark, get_output_tables(spark, output).root, features_df),
        data_dir,
    )


STREAM_VIP_INACTIVITY_ALERTS_SQL = sql.statement(
    sql.VALUE_RANK_CTE,
    sql.clean("invoice_feed", "arrived"),
    """purchases AS (
        SELECT customer_id, last_purchase AS silent_from FROM valued WHERE high_value
        UNION SELECT customer_id, invoice_date FROM arrived JOIN valued USING (customer_id)
        WHERE high_value AND invoice_date > last_purchase)""",
    """SELECT customer_id, silent_from, silent_from + INTERVAL 720 HOUR AS alert_at,
              lead(silent_from) OVER (PARTITION BY customer_id ORDER BY silent_from) AS ended_at
       FROM purchases
       QUALIFY coalesce(ended_at, (SELECT max(received_at) FROM invoice_feed)) >= alert_at""",
)


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap customer features and a logistic model from the ledger, then update churn scores from the feed."""
    tables = get_output_tables(spark, output)
    model_path = tables.path(MODEL_FOLDER)
    history_df = inputs.load_raw_lines(spark, data_dir)
    if not ChurnModel.is_saved(spark, model_path):
        transactions_df = CustomerFeatureStore(
            spark, tables.root.rstrip("/")
        ).start_from(history_df)
        fit_logistic(materialize(churn_dataset(transactions_df))).save(
            spark, model_path
        )
    return _run_feed_job(
        LiveChurnScores(spark, tables.root, model_path, history_df), data_dir
    )
