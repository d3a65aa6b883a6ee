"""Clean raw invoice lines into the transactions used by all downstream analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType

from tillmark.errors import require_columns
from tillmark.schemas import EXPORT_COLUMN_MAPPING, LINE_COLUMNS, INVOICE_LINES_SCHEMA
from tillmark.sources.partitioning import deduplicate_rows

CANCELLATION_PREFIX = "C"


def normalize_columns(raw_lines: DataFrame) -> DataFrame:
    """Rename and cast the eight line columns to the standard schema.

    Accepts export headers, padded column names, string timestamps and ids stored as floats. Values are
    never trimmed. A value that cannot be cast fails the job instead of becoming null.
    """
    renamed = raw_lines.toDF(
        *[
            EXPORT_COLUMN_MAPPING.get(name.strip(), name.strip())
            for name in raw_lines.columns
        ]
    )
    require_columns(renamed.columns, LINE_COLUMNS, "the invoice lines")
    schema = renamed.schema
    return renamed.select(
        [
            _cast_or_raise(field.name, schema[field.name].dataType, field.dataType)
            for field in INVOICE_LINES_SCHEMA
        ]
    )


def _cast_or_raise(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = col(name)
    if source_type == target_type:
        return value
    if isinstance(source_type, FloatType | DoubleType):
        value = when(~isnan(value), value)
    if isinstance(target_type, IntegralType):
        decimal_value = value.try_cast(DecimalType(38, 18))
        cast_value = when(decimal_value % 1 == 0, decimal_value.try_cast(target_type))
    else:
        cast_value = value.try_cast(target_type)
    error_message = concat(lit(f"Unfit value for {name}: "), value.cast("string"))
    return when(
        value.isNotNull(), coalesce(cast_value, raise_error(error_message))
    ).alias(name)


def has_customer() -> Column:
    """True if the line has a customer id, i.e. is not a guest purchase."""
    return col("customer_id").isNotNull()


def is_positive(name: str) -> Column:
    """True if the column is greater than 0. Null values evaluate to false rather than null."""
    return col(name).isNotNull() & (col(name) > 0)


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """True if the invoice number starts with upper- or lowercase ``prefix``; false if it is null."""
    invoice_no = col("invoice_no")
    return invoice_no.isNotNull() & (
        invoice_no.startswith(prefix.upper()) | invoice_no.startswith(prefix.lower())
    )


def keep_identified(lines: DataFrame) -> DataFrame:
    """Drop guest lines, which cannot be attributed to a customer."""
    return lines.filter(has_customer())


def keep_positive_price(lines: DataFrame) -> DataFrame:
    """Drop free items, adjustments and lines without a price."""
    return lines.filter(is_positive("unit_price"))


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop returns and lines without a quantity. Returns are not netted against sales."""
    return lines.filter(is_positive("quantity"))


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop cancellation invoices. The original sale is retained."""
    return lines.filter(~is_cancellation(prefix))


def keep_sales(lines: DataFrame) -> DataFrame:
    """Return the lines that pass all four cleaning rules, without deduplicating."""
    return (
        lines.transform(keep_identified)
        .transform(keep_positive_price)
        .transform(keep_positive_quantity)
        .transform(drop_cancellations)
    )


def purchase_key() -> Column:
    """Hash customer, invoice and timestamp into a partition key, adding stock code if the invoice number is null."""
    fallback_stock_code = when(col("invoice_no").isNull(), col("stock_code"))
    return F.hash("customer_id", "invoice_no", "invoice_date", fallback_stock_code)


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all eight columns, treating nulls as equal.

    Partitioning by purchase avoids skew from a dominant customer and co-locates each purchase's lines,
    so they compress well and can be partially aggregated into orders before the next shuffle.
    """
    return deduplicate_rows(lines.select(*LINE_COLUMNS), purchase_key())


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue``, the exact product of quantity and unit price."""
    return lines.withColumn("revenue", col("quantity") * col("unit_price"))


def clean_transactions(raw_lines: DataFrame) -> DataFrame:
    """Return deduplicated sales to known customers, with revenue. Outliers are retained."""
    return (
        normalize_columns(raw_lines)
        .transform(keep_sales)
        .transform(drop_duplicate_lines)
        .transform(with_revenue)
    )
