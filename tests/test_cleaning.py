"""Tests for the cleaning rules and for normalizing source column names and types."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tests.samples import (
    SMALL_SHOP,
    create_transactions_df,
    line,
    create_lines_df,
    generate_messy_lines,
)
from tillmark.errors import MissingColumnsError
from tillmark.operators import cleaning, quality
from tillmark.runtime import create_local_df

RAW_EXPORT_SCHEMA = (
    "` InvoiceNo` long, `StockCode ` string, Description string, Quantity double, InvoiceDate string,"
    " UnitPrice double, CustomerID double, Country string, Remark string"
)


def test_each_cleaning_rule_drops_expected_row_count(spark):
    lines_df = create_lines_df(spark, SMALL_SHOP)
    counts = []
    for rule in (
        cleaning.drop_duplicate_lines,
        cleaning.keep_identified,
        cleaning.keep_positive_price,
        cleaning.keep_positive_quantity,
        cleaning.drop_cancellations,
    ):
        lines_df = rule(lines_df)
        counts.append(lines_df.count())
    assert counts == [16, 15, 14, 12, 11]


def test_audit_reconciles_raw_and_clean_rows(spark):
    assert_rows_equal(
        quality.cleaning_audit(create_lines_df(spark, SMALL_SHOP)),
        [(17, 1, 1, 1, 2, 1, 11, 5, 10, 318.0)],
    )


def test_drop_cancellations_matches_only_invoice_prefix(spark):
    lines_df = create_lines_df(
        spark,
        [
            line(invoice_no, 1, None)
            for invoice_no in ("C1", "c1", " C1", "1C", "", None, "rx1")
        ],
    )
    assert_rows_equal(
        cleaning.drop_cancellations(lines_df).select("invoice_no"),
        zip([" C1", "1C", "", None, "rx1"]),
    )
    assert cleaning.drop_cancellations(lines_df, "RX").count() == 6


def test_cleaning_ignores_row_order_and_duplicates_and_is_idempotent(spark):
    lines = generate_messy_lines(4, 100)
    cleaned_df = create_transactions_df(spark, lines)
    assert_rows_equal(create_transactions_df(spark, lines[::-1] * 2), cleaned_df)
    assert_rows_equal(cleaning.clean_transactions(cleaned_df), cleaned_df)


def test_normalizes_exported_column_names_and_types(spark):
    nan = float("nan")
    rows = [
        (
            536365,
            "A",
            " Mug ",
            6.0,
            "2021-01-04 09:00:00",
            2.55,
            17850.0,
            "UK",
            "ignored",
        ),
        (536366, "A", None, nan, None, nan, nan, None, None),
    ]
    assert [
        tuple(row)
        for row in cleaning.normalize_columns(
            create_local_df(spark, rows, RAW_EXPORT_SCHEMA)
        ).collect()
    ] == [
        (
            "536365",
            "A",
            " Mug ",
            6,
            datetime(2021, 1, 4, 9),
            Decimal("2.55"),
            17850,
            "UK",
        ),
        ("536366", "A", None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("quantity", "time", "column"),
    [(1.0, "soon", "invoice_date"), (1.5, "2021-01-04", "quantity")],
)
def test_invalid_cast_raises_instead_of_silently_losing_data(
    spark, quantity, time, column
):
    raw_df = create_local_df(
        spark,
        [(1, "A", "Mug", quantity, time, 1.0, 1.0, "UK", None)],
        RAW_EXPORT_SCHEMA,
    )
    with pytest.raises(PySparkException, match=f"Unfit value for {column}"):
        cleaning.normalize_columns(raw_df).collect()


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumnsError, match="quantity, country"):
        cleaning.clean_transactions(
            create_lines_df(spark, SMALL_SHOP).drop("quantity", "country")
        )
