"""Queries for order aggregates and customer features."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import features
from tillmark.plans.deliveries import HISTORY, CustomerFeatureStore
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import get_output_tables, cast_decimals_to_double


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into orders with their timestamp, value and units."""
    return cast_decimals_to_double(inputs.orders(spark, data_dir))


ORDER_ROLLUP_SQL = sql.statement(
    sql.ORDERS_CTE, "SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM orders"
)


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with the number of days since the customer's previous order."""
    return features.order_gaps(inputs.orders(spark, data_dir))


ORDER_GAPS_SQL = sql.statement(
    sql.ORDERS_CTE,
    f"""SELECT customer_id, invoice_no, order_date,
               lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, invoice_no)
                   AS previous_order_date,
               {sql.whole_days_between("previous_order_date", "order_date")} AS gap_days
        FROM orders WHERE order_date IS NOT NULL""",
)


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Build and save one row of recency, frequency, spend and order interval features per customer."""
    features_df = features.customer_features(
        inputs.transactions(spark, data_dir), snapshot
    )
    return cast_decimals_to_double(
        get_output_tables(spark, output).write("customer_features", features_df)
    )


CUSTOMER_FEATURES_SQL = sql.statement(
    sql.FEATURES_CTE, f"SELECT {sql.FEATURES_AS_DOUBLES} FROM features"
)


def customer_features_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the historical features, upsert the feed as one batch and return each row with its change type."""
    feature_store = CustomerFeatureStore(spark, get_output_tables(spark, output).root)
    feature_store.apply(HISTORY, inputs.load_raw_lines(spark, data_dir))
    return cast_decimals_to_double(
        feature_store.apply("feed", inputs.feed(spark, data_dir))
    )


CUSTOMER_FEATURES_UPSERT_SQL = sql.statement(
    f"earlier AS ({sql.statement(sql.FEATURES_CTE, 'SELECT customer_id, monetary AS spent FROM features')})",
    sql.clean(sql.LEDGER_AND_FEED),
    sql.features(),
    f"""SELECT features.{sql.FEATURES_AS_DOUBLES},
               CASE WHEN spent IS NULL THEN 'inserted' WHEN spent <> features.monetary THEN 'updated'
                    ELSE 'unchanged' END AS change_type
        FROM features LEFT JOIN earlier USING (customer_id)""",
)
