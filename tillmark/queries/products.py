"""Queries for top products, market basket analysis and product themes."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import baskets, features, products, recommendations, sketches
from tillmark.plans.themes import ThemeTables, write_gateways, write_themes
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import (
    get_output_tables,
    cast_decimals_to_double,
    transactions,
)

_PRODUCTS_CTE = f"""{sql.CLEAN_CTE},
    products AS (
        SELECT stock_code, max(description) AS description,
               count(DISTINCT customer_id) AS unique_buyers,
               count(DISTINCT invoice_no) AS order_appearances, sum(quantity)::BIGINT AS total_qty,
               round(sum(revenue), 2)::DOUBLE AS revenue
        FROM clean GROUP BY stock_code)"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue, with distinct buyer counts and units sold."""
    return cast_decimals_to_double(products.top_products(transactions(spark, data_dir)))


TOP_PRODUCTS_SQL = sql.statement(
    _PRODUCTS_CTE,
    """SELECT * EXCLUDE (order_appearances) FROM products
       ORDER BY revenue DESC, stock_code NULLS LAST LIMIT 20""",
)


def get_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 products by revenue among those on more than 100 invoices."""
    return cast_decimals_to_double(
        products.frequent_products(transactions(spark, data_dir))
    )


FREQUENT_PRODUCTS_SQL = sql.statement(
    _PRODUCTS_CTE,
    """SELECT * EXCLUDE (unique_buyers) FROM products WHERE order_appearances > 100
       ORDER BY revenue DESC, stock_code NULLS LAST LIMIT 30""",
)


def get_top_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product variants by revenue, grouped by stock code and exact description."""
    return cast_decimals_to_double(
        products.top_product_variants(transactions(spark, data_dir))
    )


TOP_PRODUCT_VARIANTS_SQL = sql.statement(
    sql.CLEAN_CTE,
    """SELECT stock_code, description, sum(revenue)::DOUBLE AS revenue,
              sum(quantity)::BIGINT AS total_qty
       FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
       GROUP BY ALL ORDER BY revenue DESC, stock_code, description LIMIT 20""",
)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and invoices per product to distinguish broad demand from bulk orders."""
    return cast_decimals_to_double(
        sketches.approx_product_reach(transactions(spark, data_dir))
    )


def mine_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules for cross-selling, with a minimum support of 0.5%."""
    return baskets.basket_rules(transactions(spark, data_dir))


ASSOCIATION_RULES_SQL = sql.statement(
    sql.CLEAN_CTE,
    """items AS (
        SELECT *, count(*) OVER (PARTITION BY stock_code) AS holding,
               count(DISTINCT (customer_id, invoice_no)) OVER () AS baskets
        FROM (SELECT DISTINCT customer_id, invoice_no, stock_code FROM clean)
        WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)""",
    """SELECT a.stock_code AS antecedent, c.stock_code AS consequent, count(*) AS pair_baskets,
              pair_baskets / baskets AS support, pair_baskets / a.holding AS confidence,
              confidence / (c.holding / baskets) AS lift
       FROM items a JOIN items c USING (customer_id, invoice_no, baskets)
       WHERE a.stock_code <> c.stock_code
       GROUP BY antecedent, consequent, baskets, a.holding, c.holding
       HAVING pair_baskets >= 2 AND pair_baskets * 200 >= baskets""",
)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 10 unpurchased products per customer, based on co-occurrence with their purchases."""
    return recommendations.product_recommendations(transactions(spark, data_dir))


PRODUCT_RECOMMENDATIONS_SQL = sql.statement(
    sql.CLEAN_CTE,
    """items AS (
        SELECT *, count(invoice_no) OVER (PARTITION BY stock_code) AS holding
        FROM (SELECT DISTINCT customer_id, invoice_no, stock_code FROM clean)
        WHERE stock_code NOT IN ('FREIGHT', 'freight'))""",
    """rules AS (
        SELECT a.stock_code AS because_of, c.stock_code, count(*) / a.holding AS score
        FROM items a JOIN items c USING (customer_id, invoice_no)
        WHERE a.stock_code <> c.stock_code GROUP BY a.stock_code, c.stock_code, a.holding HAVING count(*) >= 5)""",
    """candidates AS (
        SELECT customer_id, rules.*
        FROM (SELECT DISTINCT customer_id, stock_code AS because_of FROM items) JOIN rules USING (because_of)
        ANTI JOIN items USING (customer_id, stock_code)
        QUALIFY row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY score DESC, because_of) = 1)""",
    """SELECT customer_id,
              (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code))::INT AS list_position,
              stock_code, score, because_of
       FROM candidates QUALIFY list_position <= 10""",
)


def gateway_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return repeat-purchase metrics by product in customers' first orders; also save them by theme."""
    tables = get_output_tables(spark, output)
    return write_gateways(
        tables.write("clean_transactions", transactions(spark, data_dir)), tables
    )


GATEWAY_PRODUCTS_SQL = sql.statement(
    sql.ORDERS_CTE,
    """timed AS (
        SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date,
               first_date + INTERVAL 720 HOUR AS deadline, deadline <= max(order_date) OVER () AS observed
        FROM orders WHERE order_date IS NOT NULL)""",
    """outcomes AS (
        SELECT customer_id, observed, bool_or(order_date > first_date) AS repeated,
               sum(if(order_date > first_date, order_value, 0)) AS later,
               observed AND bool_or(order_date > first_date AND order_date <= deadline) AS converted
        FROM timed GROUP BY customer_id, observed)""",
    """SELECT stock_code, count(*) AS new_customers, count(*) FILTER (repeated) AS repeat_customers,
              repeat_customers / new_customers AS repeat_rate, sum(later)::DOUBLE / new_customers AS avg_later_revenue,
              count(*) FILTER (observed) AS observed_customers, count(*) FILTER (converted) AS converted_customers,
              converted_customers / nullif(observed_customers, 0) AS conversion_rate,
              converted_customers / nullif(observed_customers, 0)
                  / (SELECT nullif(avg(converted::INT), 0) FROM outcomes WHERE observed) AS conversion_lift
       FROM (SELECT DISTINCT customer_id, stock_code FROM clean JOIN timed USING (customer_id, invoice_no)
             WHERE order_date = first_date AND stock_code IS NOT NULL)
       JOIN outcomes USING (customer_id) GROUP BY stock_code""",
)


def _build_theme_tables(
    spark: SparkSession, data_dir: str, output: str | None
) -> ThemeTables:
    tables = get_output_tables(spark, output)
    transactions_df = tables.write("clean_transactions", transactions(spark, data_dir))
    return write_themes(
        transactions_df, features.customer_features(transactions_df), tables
    )


def product_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn product themes from descriptions and add theme preferences to the customer features.

    Save the resulting tables and return the theme assigned to each product.
    """
    return _build_theme_tables(spark, data_dir, output).products


def customer_theme_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the same job as ``product_themes`` and return the customer features with theme preferences."""
    return cast_decimals_to_double(
        _build_theme_tables(spark, data_dir, output).customers
    )
