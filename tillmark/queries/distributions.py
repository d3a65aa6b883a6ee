"""Queries for distributions and correlations of invoice line and customer measures."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import distributions
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import cast_decimals_to_double
from tillmark.schemas import CUSTOMER_MEASURES, RFM_MEASURES


def _histogram_sql(
    source: str, scale: str, groups: str, cap: str, bins: int, figures: str
) -> str:
    """Build histogram SQL over the capped values in ``measured``, with bin edges per ``scale`` group."""
    return sql.statement(
        source,
        f"""scales AS (
            SELECT {scale}, {cap} AS cap, {sql.quantile(50)} / {sql.SCALE_FACTOR} AS median_value,
                   least(min(units), cap) AS low, least(max(units), cap) AS high,
                   if(low = high, {sql.SCALE_FACTOR}::HUGEINT // 2, 0) AS margin
            FROM measured GROUP BY {scale})""",
        f"""bins AS (
            SELECT *, (low - margin) * {bins} + (high - low + 2 * margin) * (bin_no - 1) AS opens,
                   opens + high - low + 2 * margin AS closes
            FROM (SELECT *, unnest(generate_series(1, {bins}))::INT AS bin_no FROM scales))""",
        f"""SELECT {groups}, bin_no, opens / {bins} / {sql.SCALE_FACTOR} AS bin_start,
                   closes / {bins} / {sql.SCALE_FACTOR} AS bin_end,
                   sum(if(least(units, cap) * {bins} >= opens
                          AND (least(units, cap) * {bins} < closes OR bin_no = {bins}), copies, 0))::BIGINT
                       AS {figures}
            FROM (SELECT {groups}, units, count(*) AS copies FROM measured GROUP BY ALL)
            JOIN bins USING ({scale}) GROUP BY ALL""",
    )


_CUSTOMER_VALUES_CTE = (
    f"{sql.FEATURES_CTE}, {sql.measured('features', CUSTOMER_MEASURES, 'customer_id,')}"
)
_CHURN_VALUES_CTE = (
    f"{sql.CHURN_CTE}, {sql.measured('churn_data', RFM_MEASURES, 'churn,')}"
)


def line_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of line revenue, quantity and unit price, clipping long tails to the last bin."""
    return distributions.line_histograms(inputs.transactions(spark, data_dir))


LINE_HISTOGRAMS_SQL = _histogram_sql(
    source=f"{sql.CLEAN_CTE}, {sql.measured('clean', ('revenue', 'quantity', 'unit_price'))}",
    scale="measure",
    groups="measure",
    cap=f"CASE measure WHEN 'revenue' THEN 500 WHEN 'quantity' THEN 100 ELSE 50 END * {sql.SCALE_FACTOR}::HUGEINT",
    bins=80,
    figures="line_count",
)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and median of each of the six customer measures."""
    return cast_decimals_to_double(
        distributions.feature_histograms(inputs.customers(spark, data_dir))
    )


FEATURE_HISTOGRAMS_SQL = _histogram_sql(
    _CUSTOMER_VALUES_CTE,
    "measure",
    "measure",
    sql.quantile(95),
    50,
    "customers, median_value",
)


def churn_histograms_own_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM histograms for churned and active customers, with separate bin edges per group."""
    return distributions.churn_histograms(
        inputs.churn_data(spark, data_dir), shared_bins=False
    )


CHURN_HISTOGRAMS_OWN_BINS_SQL = _histogram_sql(
    _CHURN_VALUES_CTE,
    "churn, measure",
    "churn, measure",
    sql.quantile(95),
    40,
    "customers",
)


def churn_histograms_shared_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM histograms for churned and active customers, with shared bin edges."""
    return distributions.churn_histograms(
        inputs.churn_data(spark, data_dir), shared_bins=True
    )


CHURN_HISTOGRAMS_SHARED_BINS_SQL = _histogram_sql(
    _CHURN_VALUES_CTE, "measure", "churn, measure", sql.quantile(95), 40, "customers"
)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each customer measure."""
    return cast_decimals_to_double(
        distributions.feature_summary(inputs.customers(spark, data_dir))
    )


def _round_to_hundredths_sql(scaled_expr: str) -> str:
    return f"(({scaled_expr}) * 200 + {sql.SCALE_FACTOR}::HUGEINT) // (2 * {sql.SCALE_FACTOR}::HUGEINT) / 100"


_SUMMARY_QUANTILES_SQL = ", ".join(
    f"{_round_to_hundredths_sql(sql.quantile(round(100 * level)))} AS {name}"
    for name, level in distributions.SUMMARY_QUANTILES.items()
)
FEATURE_SUMMARY_SQL = sql.statement(
    _CUSTOMER_VALUES_CTE,
    f"""SELECT measure, count(units) AS customers,
               {_round_to_hundredths_sql("sum(units) // count(*)")} AS mean_value,
               round(stddev_samp(units / {sql.SCALE_FACTOR}), 2) AS std_value, {_SUMMARY_QUANTILES_SQL}
        FROM (SELECT unnest({list(CUSTOMER_MEASURES)}) AS measure)
        LEFT JOIN measured USING (measure) GROUP BY measure""",
)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six customer measures."""
    return distributions.feature_correlation(inputs.customers(spark, data_dir))


FEATURE_CORRELATION_SQL = sql.statement(
    sql.FEATURES_CTE,
    " UNION ALL ".join(f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b,
                   if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
            FROM features""" for a in CUSTOMER_MEASURES for b in CUSTOMER_MEASURES),
)
