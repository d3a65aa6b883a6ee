"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    expr,
    lit,
    make_dt_interval,
    pmod,
    trunc,
)

from tillmark.functions.exact import as_column, integer_divide

MICROS_PER_DAY = 86_400_000_000

TimestampLike = Column | date | str


def as_timestamp_ntz(timestamp: TimestampLike) -> Column:
    """Cast a date, datetime, ISO string or a column of those to ``timestamp_ntz``."""
    value = timestamp if isinstance(timestamp, Column) else lit(str(timestamp))
    return value.cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return integer_divide(
        as_column(end) - as_column(start), expr("INTERVAL '0.000001' SECOND")
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count elapsed 24-hour periods, rounded down. Unlike ``datediff``, this ignores calendar day boundaries."""
    micros = _micros_between(start, end)
    return integer_divide(micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY)


def truncated_days_between(start: Column | str, end: Column | str) -> Column:
    """Count elapsed 24-hour periods, truncated toward zero."""
    return integer_divide(_micros_between(start, end), MICROS_PER_DAY)


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional days, negative if ``end`` is before ``start``."""
    return _micros_between(start, end) / MICROS_PER_DAY


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(truncate_to_day(timestamp), "month")


def next_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month following ``timestamp``."""
    return add_months(truncate_to_month(timestamp), 1)


def format_year_month(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM``."""
    return date_format(truncate_to_month(timestamp), "yyyy-MM")
