"""Queries for customer acquisition cohorts and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import cohorts
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import get_output_tables
from tillmark.runtime import materialize

_ACTIVITY_CTE = f"""{sql.CLEAN_CTE},
    activity AS (
        SELECT DISTINCT customer_id, strftime(joined, '%Y-%m') AS cohort_month,
               date_diff('month', joined, invoice_date)::INT + 1 AS cohort_index
        FROM (SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS joined FROM clean)
        WHERE invoice_date IS NOT NULL)"""
_RETENTION_CTE = f"""{_ACTIVITY_CTE},
    cells AS (
        SELECT cohort_month, cohort_index, count(*) AS active_customers, base,
               count(*) / base AS retention
        FROM activity
        JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS base FROM activity GROUP BY ALL)
        USING (cohort_month) GROUP BY cohort_month, cohort_index, base)"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort and the cohort index of every month with a purchase."""
    return cohorts.cohort_activity(inputs.transactions(spark, data_dir))


COHORT_ACTIVITY_SQL = sql.statement(_ACTIVITY_CTE, "SELECT * FROM activity")


def cohort_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the monthly retention rates of each cohort."""
    retention_df = cohorts.cohort_retention(inputs.transactions(spark, data_dir))
    return get_output_tables(spark, output).write("cohort_retention", retention_df)


COHORT_RETENTION_SQL = sql.statement(_RETENTION_CTE, "SELECT * FROM cells")


def cohort_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the retention matrix pivoted by cohort index and return all its cells in long format."""
    retention_df = materialize(
        cohorts.cohort_retention(inputs.transactions(spark, data_dir))
    )
    get_output_tables(spark, output).write(
        "cohort_matrix", cohorts.wide_cohort_matrix(retention_df)
    )
    return cohorts.cohort_matrix(retention_df)


COHORT_MATRIX_SQL = sql.statement(
    _RETENTION_CTE,
    """SELECT cohort_month, cohort_index, retention
       FROM (SELECT DISTINCT cohort_month,
                    unnest((SELECT list(DISTINCT cohort_index) FROM cells)) AS cohort_index FROM cells)
       LEFT JOIN cells USING (cohort_month, cohort_index)""",
)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by months since first purchase, averaged across cohorts."""
    return cohorts.retention_curve(
        cohorts.cohort_retention(inputs.transactions(spark, data_dir))
    )


RETENTION_CURVE_SQL = sql.statement(
    _RETENTION_CTE,
    """SELECT cohort_index, count(*) AS cohorts, avg(retention) AS avg_retention
       FROM cells GROUP BY cohort_index""",
)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new customers acquired in each month."""
    return cohorts.cohort_sizes(inputs.transactions(spark, data_dir))


COHORT_SIZES_SQL = sql.statement(
    sql.CLEAN_CTE,
    """SELECT cohort_month, count(*) AS cohort_size
       FROM (SELECT min(strftime(invoice_date, '%Y-%m')) AS cohort_month
             FROM clean GROUP BY customer_id)
       GROUP BY cohort_month""",
)


def second_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day second-purchase conversion rate by month of first order."""
    return cohorts.second_purchase_conversion(inputs.orders(spark, data_dir))


SECOND_PURCHASE_CONVERSION_SQL = sql.statement(
    sql.ORDERS_CTE,
    """customers AS (
        SELECT min(order_date) AS joined, joined + INTERVAL 720 HOUR AS deadline,
               list(DISTINCT order_date ORDER BY order_date)[2] <= deadline AS came_back,
               deadline <= (SELECT max(order_date) FROM orders) AS observed
        FROM orders WHERE order_date IS NOT NULL GROUP BY customer_id)""",
    """SELECT strftime(joined, '%Y-%m') AS first_order_month, count(*) AS new_customers,
              count(*) FILTER (observed) AS observed_customers,
              count(*) FILTER (observed AND came_back) AS converted_customers,
              converted_customers / nullif(observed_customers, 0) AS conversion_rate
       FROM customers GROUP BY first_order_month""",
)
