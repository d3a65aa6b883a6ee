"""Test exact rounding, date arithmetic and strict parsing."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from tillmark.functions import exact, parsing, times
from tillmark.runtime import create_local_df


def evaluate(spark, schema, rows, *columns):
    results = create_local_df(spark, rows, schema).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def test_rounded_ratio_rounds_the_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(5)
    pairs = [
        (Decimal("1.005"), 1),
        (Decimal("-1.005"), 1),
        (Decimal("4999.9999"), 1_000_000),
    ]
    pairs += [(Decimal(10**24) + Decimal("0.015"), 3)]
    pairs += [
        (Decimal(rng.randrange(-(10**6), 10**6)) / 200, rng.randrange(1, 9))
        for _ in range(500)
    ]

    def round_quotient(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(numerator)) * 100 / denominator + Fraction(1, 2)
        )
        return Fraction(hundredths if numerator > 0 else -hundredths, 100)

    actual = evaluate(
        spark, "a decimal(38,4), b long", pairs, exact.rounded_ratio("a", "b", 2)
    )
    assert [Fraction(value) for value in actual] == [
        round_quotient(*pair) for pair in pairs
    ]


def test_division_by_zero_returns_null(spark):
    columns = [
        exact.ratio("a", "b"),
        exact.decimal_mean("a", "b"),
        exact.percentage("a", "b"),
    ]
    assert evaluate(spark, "a long, b long", [(1, 0)], *columns) == [(None, None, None)]


def test_equal_decimal_means_produce_identical_doubles(spark):
    rows = [(Decimal("0.3"), 3), (Decimal("0.1"), 1), (Decimal("0.7"), 7)]
    assert (
        evaluate(spark, "a decimal(38,4), b long", rows, exact.decimal_mean("a", "b"))
        == [0.1] * 3
    )


def test_floored_truncated_and_fractional_day_differences(spark):
    start = datetime(2020, 1, 1, 23)
    end = datetime(2020, 1, 3, 5)
    diff_funcs = (
        times.whole_days_between,
        times.truncated_days_between,
        times.fractional_days_between,
    )
    rows = [(start, end), (end, start), (None, end)]
    actual = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        rows,
        *[func("a", "b") for func in diff_funcs],
    )
    assert actual == [(1, 1, 1.25), (-2, -1, -1.25), (None, None, None)]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            lambda text: parsing.parse_integer(text, IntegerType()),
            {
                "12": 12,
                "-3": -3,
                "+4.00": 4,
                "1.5": None,
                "2147483648": None,
                "1e2": None,
                "7\n": None,
            },
        ),
        (
            lambda text: parsing.parse_integer(text, LongType()),
            {
                "104233.0": 104233,
                "9007199254740993.0": 2**53 + 1,
                "guest": None,
                "9" * 40: None,
            },
        ),
        (
            parsing.parse_price,
            {
                "2.80499999999999971578": Decimal("2.805"),
                "1.00005": Decimal("1.0001"),
                ".5": Decimal("0.5"),
                "3,75": None,
                "NaN": None,
                "10000000000": None,
            },
        ),
        (
            parsing.parse_clock_time,
            {
                "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
                "2023-02-30 10:00:00": None,
                "2023-02-01 24:00:00": None,
                "2023-02-01 23:59:60": None,
                "0000-01-01 00:00:00": None,
                "2023-02-01": None,
            },
        ),
    ],
    ids=["int", "long", "price", "time"],
)
def test_parses_valid_strings_and_returns_null_otherwise(spark, parse, cases):
    actual = evaluate(
        spark, "text string", [(text,) for text in cases], parse(col("text"))
    )
    assert dict(zip(cases, actual)) == cases


def test_parses_excel_serial_dates_in_1900_and_1904_date_systems(spark):
    cases = {
        ("44944.5534143519", False): datetime(2023, 1, 18, 13, 16, 55),
        ("43482.5534143519", True): datetime(2023, 1, 18, 13, 16, 55),
        ("44944.999999", False): datetime(2023, 1, 19),
        ("0", True): datetime(1904, 1, 1),
        ("59", False): datetime(1900, 2, 28),
        ("60", False): None,
        ("61", False): datetime(1900, 3, 1),
        ("-1", False): None,
        ("2958466", False): None,
        ("9" * 30, False): None,
    }
    column = parsing.parse_excel_serial_date(col("text"), col("from_1904"))
    assert (
        dict(
            zip(cases, evaluate(spark, "text string, from_1904 boolean", cases, column))
        )
        == cases
    )
