"""Queries for ingesting, cleaning, auditing and merging invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import quality
from tillmark.plans import ingest
from tillmark.plans.deliveries import HISTORY, Ledger
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import (
    get_output_tables,
    cast_decimals_to_double,
    table_path,
)
from tillmark.schemas import INVOICE_LINES_SCHEMA
from tillmark.sources.csv_exports import read_csv_exports
from tillmark.sources.workbooks import validate_workbooks, read_workbook_files


def workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the spreadsheet exports into one typed table of raw lines, listing rejected files."""
    source_path = table_path(data_dir, "invoice_workbooks")
    return cast_decimals_to_double(
        ingest.ingest_workbooks(
            spark, source_path, get_output_tables(spark, output).root
        )
    )


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each spreadsheet export can be loaded and report the reason for any failure."""
    return validate_workbooks(
        read_workbook_files(spark, table_path(data_dir, "invoice_workbooks"))
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into one typed table of raw lines, quarantining invalid records."""
    source_path = table_path(data_dir, "invoice_csv_files")
    return cast_decimals_to_double(
        ingest.ingest_csv(spark, source_path, get_output_tables(spark, output).root)
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV records with their file, position and reason, for correction upstream."""
    return read_csv_exports(spark, table_path(data_dir, "invoice_csv_files")).rejected


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the ledger, add line revenue and save the table that every analysis reads."""
    clean_df = inputs.transactions(spark, data_dir)
    return cast_decimals_to_double(
        get_output_tables(spark, output).write("clean_transactions", clean_df)
    )


CLEAN_TRANSACTIONS_SQL = sql.statement(
    sql.CLEAN_CTE, f"SELECT {sql.LINES_AS_DOUBLES} FROM clean"
)


def transactions_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned lines to CSV and read them back. The only change is that empty strings become null."""
    csv_tables = get_output_tables(spark, output, "csv")
    csv_tables.write("clean_transactions", inputs.transactions(spark, data_dir))
    return cast_decimals_to_double(csv_tables.read("clean_transactions"))


TRANSACTIONS_CSV_ROUND_TRIP_SQL = sql.statement(
    sql.CLEAN_CTE,
    f"""SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
                          nullif(description, '') AS description, nullif(country, '') AS country)
        FROM (SELECT {sql.LINES_AS_DOUBLES} FROM clean)""",
)


def transactions_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cleaned ledger, merge the feed in monthly batches and return each line with its load batch."""
    ledger = Ledger(spark, get_output_tables(spark, output).root)
    ledger.merge(HISTORY, inputs.load_raw_lines(spark, data_dir))
    ledger.merge_by_month(inputs.feed(spark, data_dir))
    return cast_decimals_to_double(ledger.read())


TRANSACTIONS_MERGE_SQL = f"""
    SELECT {sql.LINES_AS_DOUBLES} FROM (
        SELECT {sql.LINE_COLUMNS}, quantity * unit_price::DECIMAL(24, 4) AS revenue,
               if(count(received_at) < count(*), 'history', strftime(min(received_at), '%Y-%m'))
                   AS loaded_in
        FROM (FROM invoice_lines UNION ALL BY NAME FROM invoice_feed)
        WHERE {sql.IS_SALE} GROUP BY {sql.LINE_COLUMNS})"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each raw column."""
    return quality.column_profile(inputs.load_raw_lines(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_no,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS total_rows,
               count(*) - count({field.name}) AS null_rows, count({field.name}) AS non_null_rows
        FROM invoice_lines"""
    for position, field in enumerate(INVOICE_LINES_SCHEMA, start=1)
)

_VALIDATED_LINES_CTE = f"""judged AS (
    SELECT {sql.LINE_COLUMNS}, count(*) AS copies,
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN left(invoice_no, 1) IN ('C', 'c') THEN 'cancelled' END AS fault
    FROM invoice_lines GROUP BY {sql.LINE_COLUMNS})"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts by cleaning rule."""
    return cast_decimals_to_double(
        quality.cleaning_audit(inputs.load_raw_lines(spark, data_dir))
    )


CLEANING_AUDIT_SQL = sql.statement(
    sql.CLEAN_CTE,
    _VALIDATED_LINES_CTE,
    """SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
              coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
              count(*) FILTER (fault = 'no_customer') AS no_customer_rows,
              count(*) FILTER (fault = 'bad_price') AS bad_price_rows,
              count(*) FILTER (fault = 'bad_quantity') AS bad_quantity_rows,
              count(*) FILTER (fault = 'cancelled') AS cancelled_rows,
              (SELECT count(*) FROM clean) AS clean_rows,
              (SELECT count(DISTINCT customer_id) FROM clean) AS customers,
              (SELECT count(DISTINCT invoice_no) FROM clean) AS invoices,
              (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM clean) AS revenue
       FROM judged""",
)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every line dropped during cleaning with its rejection reason, for review and correction."""
    rejected_df = quality.rejected_lines(inputs.load_raw_lines(spark, data_dir))
    return cast_decimals_to_double(
        get_output_tables(spark, output).write("rejected_lines", rejected_df)
    )


REJECTED_LINES_SQL = sql.statement(
    _VALIDATED_LINES_CTE,
    f"""SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM (
            SELECT {sql.LINE_COLUMNS}, 'duplicate' AS reason, copies - 1 AS removed_rows
            FROM judged WHERE copies > 1
            UNION ALL SELECT {sql.LINE_COLUMNS}, fault, 1 FROM judged WHERE fault IS NOT NULL)""",
)


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's cancellations and returns, which cleaning drops, with their purchases."""
    return cast_decimals_to_double(
        quality.customer_returns(inputs.load_raw_lines(spark, data_dir))
    )


CUSTOMER_RETURNS_SQL = sql.statement(
    """valued AS (
        SELECT customer_id, abs(quantity * unit_price::DECIMAL(24, 4)) AS amount,
               CASE WHEN left(invoice_no, 1) IN ('C', 'c') THEN 'cancelled'
                    WHEN quantity < 0 THEN 'returned' ELSE 'sold' END AS kind
        FROM (SELECT DISTINCT * FROM invoice_lines)
        WHERE customer_id IS NOT NULL AND unit_price > 0 AND quantity <> 0)""",
    """SELECT customer_id, sum(if(kind = 'sold', amount, 0))::DOUBLE AS sold_value,
              sum(if(kind = 'cancelled', amount, 0))::DOUBLE AS cancelled_value,
              sum(if(kind = 'returned', amount, 0))::DOUBLE AS returned_value,
              (cancelled_value + returned_value) / nullif(sold_value, 0) AS reversal_rate
       FROM valued GROUP BY customer_id""",
)
