"""Queries for customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import forecast
from tillmark.operators import migration, rfm
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import get_output_tables, cast_decimals_to_double
from tillmark.schemas import RFM_MEASURES

_SCORE_COLUMNS = (
    "customer_id",
    *RFM_MEASURES,
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
)


def get_rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quintile boundaries used for RFM scoring."""
    return cast_decimals_to_double(
        rfm.rfm_thresholds(inputs.customers(spark, data_dir))
    )


RFM_THRESHOLDS_SQL = sql.statement(
    sql.FEATURES_CTE,
    sql.thresholds(),
    f"SELECT measure, quantile_pct, threshold / {sql.SCALE_FACTOR} AS threshold FROM thresholds",
)


def rfm_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score and segment every customer, and save the scores together with all features."""
    segments_df = get_output_tables(spark, output).write(
        "rfm_segments", inputs.segments(spark, data_dir)
    )
    return cast_decimals_to_double(segments_df.select(*_SCORE_COLUMNS))


RFM_SEGMENTS_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    f"SELECT {sql.FEATURES_AS_DOUBLES} FROM (SELECT {', '.join(_SCORE_COLUMNS)} FROM segments)",
)


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using approximate quantiles, for very large customer bases."""
    segments_df = rfm.rfm_segments(inputs.customers(spark, data_dir), exact=False)
    return cast_decimals_to_double(segments_df.select(*_SCORE_COLUMNS))


def get_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count per segment, in descending order."""
    return rfm.segment_counts(inputs.segments(spark, data_dir))


SEGMENT_COUNTS_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    "SELECT segment, count(*) AS customers FROM segments GROUP BY segment",
)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and revenue by segment."""
    return cast_decimals_to_double(
        rfm.segment_revenue(inputs.segments(spark, data_dir))
    )


SEGMENT_REVENUE_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    f"""SELECT segment, count(*) AS customers, avg(monetary)::DOUBLE AS avg_revenue,
               sum(monetary)::DOUBLE AS total_revenue,
               {sql.rounded_ratio("100 * sum(monetary)", "sum(sum(monetary)) OVER ()", 1)} AS pct_revenue
        FROM segments GROUP BY segment""",
)


def get_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RFM measures and total revenue per segment, including empty segments."""
    return cast_decimals_to_double(
        rfm.segment_profile(inputs.segments(spark, data_dir))
    )


_ROUNDED_TOTAL_EXPR = "round(coalesce(sum(monetary), 0), 2)"
SEGMENT_PROFILE_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    f"""SELECT segment, count(customer_id) AS customers,
               {sql.rounded_ratio("sum(recency)", "customers", 2)} AS avg_recency,
               {sql.rounded_ratio("sum(frequency)", "customers", 2)} AS avg_frequency,
               {sql.rounded_ratio("sum(monetary)", "customers", 2)} AS avg_monetary,
               {_ROUNDED_TOTAL_EXPR}::DOUBLE AS total_revenue,
               {sql.rounded_ratio(f"100 * {_ROUNDED_TOTAL_EXPR}", f"sum({_ROUNDED_TOTAL_EXPR}) OVER ()", 1)}
                   AS pct_revenue
        FROM (SELECT unnest({list(rfm.SEGMENT_BANDS)}) AS segment)
        LEFT JOIN segments USING (segment) GROUP BY segment""",
)


def get_segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RFM measures per segment, min-max scaled to [0, 1]."""
    return rfm.segment_comparison(inputs.segments(spark, data_dir))


_SCALED_MEAN_EXPRS = ", ".join(
    f"""(avg({measure}) - min(avg({measure})) OVER ())
        / nullif(max(avg({measure})) OVER () - min(avg({measure})) OVER (), 0) AS {measure}_scaled"""
    for measure in RFM_MEASURES
)
SEGMENT_COMPARISON_SQL = sql.statement(
    sql.SEGMENTS_CTE,
    f"SELECT segment, {_SCALED_MEAN_EXPRS} FROM segments GROUP BY segment",
)


_MONTHLY_SEGMENTS_CTE = f"""{sql.CLEAN_CTE},
    month_starts AS (
        SELECT unnest(generate_series(last_day(min(invoice_date)) + 1, last_day(max(invoice_date)) + 1,
                                      INTERVAL 1 MONTH)) AS as_of
        FROM clean),
    {sql.features("clean JOIN month_starts ON invoice_date < as_of", "as_of", "as_of,")},
    {sql.segments("as_of,")}"""


def get_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every customer's RFM scores and segment after each month with sales."""
    return cast_decimals_to_double(
        migration.segment_history(inputs.transactions(spark, data_dir))
    )


SEGMENT_HISTORY_SQL = sql.statement(
    _MONTHLY_SEGMENTS_CTE,
    f"""SELECT {sql.FEATURES_AS_DOUBLES}
        FROM (SELECT as_of::DATE AS as_of, {", ".join(_SCORE_COLUMNS)} FROM segments)
        WHERE as_of IN (SELECT last_day(invoice_date) + 1 FROM clean)""",
)


def get_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment transition between consecutive month-start snapshots."""
    return migration.segment_migration(inputs.transactions(spark, data_dir))


SEGMENT_MIGRATION_SQL = sql.statement(
    _MONTHLY_SEGMENTS_CTE,
    """SELECT as_of::DATE AS as_of, from_segment, segment AS to_segment, count(*) AS customers
       FROM (SELECT *, lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY as_of)
                           AS from_segment FROM segments)
       GROUP BY ALL""",
)


def segment_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 28 days of revenue per segment and for new customers, with backtest errors."""
    return forecast.forecast_revenue(
        forecast.segment_daily_revenue(inputs.load_preaggregated_lines(spark, data_dir))
    )
