"""Queries for revenue totals, trends and breakdowns by country."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import revenue, sketches, timeseries
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import cast_decimals_to_double, transactions


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded total revenue of all clean transactions."""
    return cast_decimals_to_double(revenue.total_revenue(transactions(spark, data_dir)))


TOTAL_REVENUE_SQL = sql.statement(
    sql.CLEAN_CTE, "SELECT sum(revenue)::DOUBLE AS total_revenue FROM clean"
)


def summarize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue with distinct customer, order and product counts."""
    return cast_decimals_to_double(
        revenue.revenue_summary(transactions(spark, data_dir))
    )


REVENUE_SUMMARY_SQL = sql.statement(
    sql.CLEAN_CTE,
    f"""SELECT count(DISTINCT customer_id) AS unique_customers,
               count(DISTINCT invoice_no) AS unique_orders,
               count(DISTINCT stock_code) AS unique_products,
               sum(revenue)::DOUBLE AS unrounded_revenue,
               {sql.rounded_ratio("sum(revenue)", "1", 2)} AS total_revenue,
               {sql.rounded_ratio("sum(revenue)", "count(*)", 2)} AS avg_line_revenue
        FROM clean""",
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main KPIs: revenue, average order value, and customer, order and country counts."""
    return cast_decimals_to_double(revenue.kpi_summary(transactions(spark, data_dir)))


KPI_SUMMARY_SQL = sql.statement(
    sql.CLEAN_CTE,
    """invoices AS (
        SELECT sum(revenue) AS amount FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no)""",
    """SELECT coalesce(sum(revenue), 0)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers,
              (SELECT count(*) FROM invoices) AS orders,
              (SELECT avg(amount)::DOUBLE FROM invoices) AS avg_order_value,
              count(DISTINCT country) AS countries
       FROM clean""",
)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and active customers by month."""
    return cast_decimals_to_double(
        revenue.monthly_revenue(transactions(spark, data_dir))
    )


MONTHLY_REVENUE_SQL = sql.statement(
    sql.CLEAN_CTE,
    """SELECT strftime(invoice_date, '%Y-%m') AS sales_month, sum(revenue)::DOUBLE AS revenue,
              count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS active_customers
       FROM clean GROUP BY sales_month""",
)


def approx_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order, customer and cumulative customer counts for a fast refresh."""
    return cast_decimals_to_double(
        sketches.approx_monthly_activity(transactions(spark, data_dir))
    )


def get_monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly revenue series, labelled by month end."""
    return cast_decimals_to_double(
        timeseries.monthly_revenue_series(transactions(spark, data_dir))
    )


MONTHLY_REVENUE_SERIES_SQL = sql.statement(
    sql.CLEAN_CTE,
    f"""SELECT last_day(sales_date) AS month_end, sum(revenue) AS revenue
        FROM ({sql.DAILY_SERIES}) GROUP BY month_end""",
)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of invoice counts and revenue with a seven-day moving average."""
    return cast_decimals_to_double(
        timeseries.daily_activity(transactions(spark, data_dir))
    )


DAILY_ACTIVITY_SQL = sql.statement(sql.CLEAN_CTE, sql.DAILY_SERIES)


def get_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and revenue by hour of day."""
    return cast_decimals_to_double(
        revenue.hourly_pattern(transactions(spark, data_dir))
    )


HOURLY_SALES_SQL = sql.statement(
    sql.CLEAN_CTE,
    """SELECT hour(invoice_date)::INT AS hour_of_day, count(*) AS transactions,
              round(sum(revenue), 2)::DOUBLE AS revenue
       FROM clean GROUP BY hour_of_day""",
)

_COUNTRIES_CTE = f"""{sql.CLEAN_CTE},
    countries AS (
        SELECT country, count(DISTINCT customer_id) AS customers,
               count(DISTINCT invoice_no) AS orders, sum(revenue) AS amount
        FROM clean GROUP BY country)"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders, revenue, revenue share and average order value by country."""
    return cast_decimals_to_double(
        revenue.country_revenue(transactions(spark, data_dir))
    )


COUNTRY_REVENUE_SQL = sql.statement(
    _COUNTRIES_CTE,
    f"""SELECT country, customers, orders, round(amount, 2)::DOUBLE AS revenue,
               {sql.rounded_ratio("amount", "customers", 2)} AS revenue_per_customer,
               {sql.rounded_ratio("amount", "orders", 2)} AS avg_order_value,
               {sql.rounded_ratio("100 * amount", "sum(amount) OVER ()", 1)} AS pct_revenue
        FROM countries""",
)


def get_top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue."""
    return cast_decimals_to_double(
        revenue.top_countries_by_revenue(transactions(spark, data_dir))
    )


TOP_COUNTRIES_BY_REVENUE_SQL = sql.statement(
    _COUNTRIES_CTE,
    """SELECT country, (row_number() OVER (ORDER BY amount DESC, country))::INT AS list_position,
              amount::DOUBLE AS revenue, customers
       FROM countries WHERE country IS NOT NULL QUALIFY list_position <= 10""",
)


def get_top_countries_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by customer count."""
    return revenue.top_countries_by_customers(transactions(spark, data_dir))


TOP_COUNTRIES_BY_CUSTOMERS_SQL = sql.statement(
    _COUNTRIES_CTE,
    """SELECT country, (row_number() OVER (ORDER BY customers DESC, country))::INT AS list_position,
              customers
       FROM countries WHERE country IS NOT NULL QUALIFY list_position <= 10""",
)
