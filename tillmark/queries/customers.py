"""Queries for customer rankings and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import customers
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import cast_decimals_to_double, transactions

_BUYERS_CTE = f"""{sql.CLEAN_CTE},
    buyers AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS orders, count(*) AS lines,
               sum(revenue) AS amount, round(amount, 2) AS spend,
               min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
               ((SELECT epoch_us(max(invoice_date)::DATE) FROM clean) - epoch_us(last_purchase))
                   / 86400e6 AS silence
        FROM clean GROUP BY customer_id),
    placed AS (
        SELECT *, rank() OVER (ORDER BY spend DESC) AS revenue_rank,
               sum(spend) OVER (ORDER BY spend DESC) AS spend_so_far, sum(spend) OVER () AS all_spend,
               (ntile(5) OVER (ORDER BY spend DESC, customer_id))::INT AS quintile,
               row_number() OVER (ORDER BY amount DESC, customer_id) AS customer_position,
               sum(amount) OVER (ORDER BY amount DESC, customer_id) AS amount_so_far,
               sum(amount) OVER () AS all_amount, count(*) OVER () AS everyone
        FROM buyers)"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend with their cumulative share of total revenue."""
    return cast_decimals_to_double(
        customers.top_customers(transactions(spark, data_dir))
    )


TOP_CUSTOMERS_SQL = sql.statement(
    _BUYERS_CTE,
    f"""SELECT customer_id, orders, spend::DOUBLE AS revenue, revenue_rank,
               {sql.rounded_ratio("100 * spend_so_far", "all_spend", 1)} AS cumulative_pct
        FROM placed WHERE revenue_rank <= 20""",
)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of one-time and repeat customers."""
    return cast_decimals_to_double(
        customers.repeat_customers(transactions(spark, data_dir))
    )


REPEAT_CUSTOMERS_SQL = sql.statement(
    _BUYERS_CTE,
    f"""SELECT if(orders = 1, 'One-Time', 'Repeat') AS customer_type, count(*) AS n_customers,
               {sql.rounded_ratio("100 * count(*)", "everyone", 1)} AS pct
        FROM placed GROUP BY customer_type, everyone""",
)


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 customers by spend with their rank, quintile and days since last purchase."""
    return cast_decimals_to_double(
        customers.customer_ranking(transactions(spark, data_dir))
    )


CUSTOMER_RANKING_SQL = sql.statement(
    _BUYERS_CTE,
    f"""SELECT customer_id, orders, spend::DOUBLE AS total_revenue,
               {sql.rounded_ratio("amount", "lines", 2)} AS avg_revenue, first_purchase, last_purchase,
               revenue_rank, quintile AS revenue_quintile, silence AS days_since_last_purchase
        FROM placed ORDER BY spend DESC, customer_id LIMIT 30""",
)


def revenue_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer spend quintile."""
    return cast_decimals_to_double(
        customers.revenue_quintiles(transactions(spark, data_dir))
    )


REVENUE_QUINTILES_SQL = sql.statement(
    _BUYERS_CTE,
    f"""SELECT quintile, count(*) AS customers, sum(spend)::DOUBLE AS total_revenue,
               {sql.rounded_ratio("100 * sum(spend)", "all_spend", 1)} AS pct_revenue
        FROM placed GROUP BY quintile, all_spend""",
)


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using fixed business rules on recency, order count and spend."""
    return cast_decimals_to_double(
        customers.rule_segments(transactions(spark, data_dir))
    )


_RULE_CASES_SQL = " ".join(
    f"""WHEN recency_days <= {rule.max_recency_days} AND orders >= {rule.min_orders}
             AND spend >= {rule.min_spend} THEN '{rule.segment}'"""
    for rule in customers.SEGMENT_RULES
)
RULE_SEGMENTS_SQL = sql.statement(
    _BUYERS_CTE,
    f"""SELECT customer_id, trunc(silence)::BIGINT AS recency_days, orders AS frequency,
               spend::DOUBLE AS monetary, CASE {_RULE_CASES_SQL} ELSE 'Lost' END AS segment
        FROM buyers""",
)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute cumulative revenue and customer shares."""
    return cast_decimals_to_double(
        customers.pareto_curve(transactions(spark, data_dir))
    )


PARETO_CURVE_SQL = sql.statement(
    _BUYERS_CTE,
    """SELECT customer_id, amount::DOUBLE AS revenue, customer_position,
              amount_so_far::DOUBLE / all_amount::DOUBLE AS cum_revenue_share,
              customer_position / everyone AS cum_customer_share
       FROM placed""",
)


def pareto_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest share of customers that accounts for 80% of revenue."""
    return customers.pareto_threshold(transactions(spark, data_dir))


PARETO_THRESHOLD_SQL = sql.statement(
    _BUYERS_CTE,
    """SELECT min(customer_position) AS customers_needed, everyone AS customers,
              100 * customers_needed / everyone AS pct_customers
       FROM placed WHERE 5 * amount_so_far >= 4 * all_amount GROUP BY everyone""",
)
