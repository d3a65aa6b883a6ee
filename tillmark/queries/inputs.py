"""Shared input loaders and output helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillmark.models.clustering import customer_clusters
from tillmark.operators.churn import churn_dataset
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.features import (
    preaggregate_lines,
    customer_features,
    order_rollup,
)
from tillmark.operators.rfm import rfm_segments
from tillmark.runtime import materialize, new_scratch_path
from tillmark.schemas import FEED_SCHEMA, INVOICE_LINES_SCHEMA
from tillmark.sources.tables import FileFormat, TableFolder, read_table


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines from the ledger."""
    return read_table(
        spark, table_path(data_dir, "invoice_lines"), INVOICE_LINES_SCHEMA
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed of lines received after the ledger closed, with arrival timestamps."""
    return read_table(spark, table_path(data_dir, "invoice_feed"), FEED_SCHEMA)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice lines."""
    return clean_transactions(load_raw_lines(spark, data_dir))


def load_preaggregated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate and materialize the cleaned lines for queries that read them more than once."""
    return materialize(preaggregate_lines(transactions(spark, data_dir)))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned invoice lines into orders."""
    return order_rollup(transactions(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the customer features."""
    return materialize(customer_features(transactions(spark, data_dir)))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer features with RFM scores and segments."""
    return rfm_segments(customers(spark, data_dir))


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the customer features with cluster assignments."""
    return materialize(customer_clusters(customers(spark, data_dir)))


def churn_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the churn training data."""
    return materialize(churn_dataset(transactions(spark, data_dir)))


def get_output_tables(
    spark: SparkSession, output: str | None, file_format: FileFormat = "parquet"
) -> TableFolder:
    """Return a table store rooted at ``output``, defaulting to a new directory in shared scratch storage."""
    return TableFolder(spark, output or new_scratch_path(spark, "output"), file_format)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last so floating-point error cannot affect query logic."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
