"""Data quality profiling of raw transaction lines and auditing of the rows removed by cleaning."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
)

from tillmark.functions.exact import ratio, revenue_sum
from tillmark.operators import cleaning
from tillmark.schemas import LINE_COLUMNS
from tillmark.sources.partitioning import count_row_occurrences

REJECTION_REASONS = ("no_customer", "bad_price", "bad_quantity", "cancelled")


class Cleaned(NamedTuple):
    """A cleaned ledger's input row count (``raw_rows``) and aggregated clean lines (``purchase_totals``)."""

    raw_rows: int
    purchase_totals: DataFrame


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null counts, computed in a single scan."""
    total_count = F.count("*")
    profiles = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        non_null_count = F.count(col("`" + name.replace("`", "``") + "`"))
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(data_type).alias("data_type"),
                total_count.alias("total_rows"),
                (total_count - non_null_count).alias("null_rows"),
                non_null_count.alias("non_null_rows"),
            )
        )
    return df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def _validate_distinct_lines(raw: DataFrame) -> DataFrame:
    """Return each distinct line with its occurrence count (``copies``) and the first rule it fails, if any."""
    rejection_reason = (
        when(~cleaning.has_customer(), "no_customer")
        .when(~cleaning.is_positive("unit_price"), "bad_price")
        .when(~cleaning.is_positive("quantity"), "bad_quantity")
        .when(cleaning.is_cancellation(), "cancelled")
    )
    lines = cleaning.normalize_columns(raw)
    return count_row_occurrences(lines, cleaning.purchase_key()).withColumn(
        "fault", rejection_reason
    )


def _sum_or_zero(count: Column | str) -> Column:
    return coalesce(F.sum(count), lit(0))


def cleaning_audit(raw: DataFrame, *, cleaned: Cleaned | None = None) -> DataFrame:
    """Return one row reconciling raw and clean counts, attributing each dropped row to one rule.

    If ``cleaned`` is provided, its totals are reused and only the invalid lines of ``raw`` are deduplicated.
    """
    is_valid = col("fault").isNull()
    validated = cleaning.with_revenue(_validate_distinct_lines(raw)).withColumn(
        "lines", lit(1)
    )
    raw_rows = _sum_or_zero("copies")
    if cleaned:
        validated = validated.filter(~is_valid).unionByName(
            cleaned.purchase_totals, allowMissingColumns=True
        )
        raw_rows = lit(cleaned.raw_rows).cast("long")
    return validated.agg(
        raw_rows.alias("raw_rows"),
        (raw_rows - _sum_or_zero("lines")).alias("duplicate_rows"),
        *[
            count_if(col("fault") == reason).alias(f"{reason}_rows")
            for reason in REJECTION_REASONS
        ],
        _sum_or_zero(when(is_valid, col("lines"))).alias("clean_rows"),
        count_distinct(when(is_valid, col("customer_id"))).alias("customers"),
        count_distinct(when(is_valid, col("invoice_no"))).alias("invoices"),
        coalesce(revenue_sum(when(is_valid, col("revenue"))), lit(0)).alias("revenue"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return every line removed by cleaning, with the rejection reason and the number of rows removed.

    A duplicated invalid line appears twice: once for its duplicates and once for its validation failure.
    """
    rejections = stack(
        lit(2),
        lit("duplicate"),
        col("copies") - 1,
        col("fault"),
        col("fault").isNotNull().cast("long"),
    )
    return (
        _validate_distinct_lines(raw)
        .select(*LINE_COLUMNS, rejections.alias("reason", "removed_rows"))
        .filter(col("removed_rows") > 0)
    )


def customer_returns(raw: DataFrame) -> DataFrame:
    """Compute sold, cancelled and returned value per customer, and the ratio of reversals to sales."""
    lines = (
        cleaning.normalize_columns(raw)
        .transform(cleaning.keep_identified)
        .transform(cleaning.keep_positive_price)
        .filter(col("quantity") != 0)
        .transform(cleaning.drop_duplicate_lines)
        .transform(cleaning.with_revenue)
    )
    is_cancelled = cleaning.is_cancellation()
    conditions = {
        "sold_value": ~is_cancelled & (col("quantity") > 0),
        "cancelled_value": is_cancelled,
        "returned_value": ~is_cancelled & (col("quantity") < 0),
    }
    customer_totals = lines.groupBy("customer_id").agg(
        *[
            F.sum(when(condition, F.abs("revenue")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    reversed_value = col("cancelled_value") + col("returned_value")
    return customer_totals.withColumn(
        "reversal_rate", ratio(reversed_value, "sold_value")
    )
