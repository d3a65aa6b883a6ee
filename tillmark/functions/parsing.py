"""Strict parsers for exported text. Each returns null for malformed or out-of-range values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring_index, when
from pyspark.sql.types import DataType, DecimalType

from tillmark.schemas import PRICE_TYPE

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_INTEGER_PATTERN = r"\A([+-]?\d+)(\.0*)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_SECONDS_PER_DAY = 86_400
# Excel serial dates: the offset between the two date systems, the nonexistent 29 February 1900 that the
# 1900 system counts, and the day after 31 December 9999.
_DAYS_FROM_1900_TO_1904 = 1462
_EXCEL_1900_LEAP_DAY_SERIAL = 60
_EXCEL_SERIAL_LIMIT = 2_958_466


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer that fits ``data_type``. A zero fractional part is allowed, as in the ID ``104233.0``."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_price(text: Column) -> Column:
    """Parse a price with an optional decimal point, rounding half up to four decimal places."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE_TYPE))


def parse_clock_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_excel_serial_date(text: Column, uses_1904_system: Column) -> Column:
    """Parse an Excel serial date in the 1900 or 1904 date system, rounding to the nearest second."""
    serial = when(text.rlike(_DECIMAL_PATTERN), text.try_cast(DecimalType(27, 20)))
    elapsed_days = (
        when(serial < 0, None)
        .when(uses_1904_system, serial + _DAYS_FROM_1900_TO_1904)
        .when(serial < _EXCEL_1900_LEAP_DAY_SERIAL, serial + 1)
        .when(serial >= _EXCEL_1900_LEAP_DAY_SERIAL + 1, serial)
    )
    seconds = F.round(elapsed_days * _SECONDS_PER_DAY).cast("long")
    timestamp = expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + seconds * expr(
        "INTERVAL '1' SECOND"
    )
    return when(seconds < _EXCEL_SERIAL_LIMIT * _SECONDS_PER_DAY, timestamp)
