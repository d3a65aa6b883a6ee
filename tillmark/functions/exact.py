"""Exact arithmetic helpers that keep results independent of floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullif, try_divide
from pyspark.sql.types import DecimalType

# Stores counts and money exactly, and means to 12 decimal places, so that measures can share a column.
MEASURE_TYPE = DecimalType(36, 12)

# Much larger than the error of a mean truncated to 12 decimal places, and much smaller than any gap between
# amounts or their quantiles. Add it to one side of a comparison so a value like 1/3 on a boundary still matches.
MEASURE_TOLERANCE = Decimal("1E-8")

# Dividing these two types in Spark gives a result with scale 14.
_DIVIDEND = DecimalType(28, 4)
_DIVISOR = DecimalType(19, 0)

# Spark's result type for a sum of line revenues. Without a cast, summing subtotals would widen it again.
_REVENUE_SUM_TYPE = DecimalType(35, 4)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_decimal(number: float | Decimal) -> Decimal:
    """Convert a number to Decimal via its string form, so 0.8 is exact rather than a binary approximation."""
    return Decimal(str(number))


def revenue_sum(revenue: Column | str = "revenue") -> Column:
    """Sum ``revenue``, returning the same decimal type for both invoice lines and subtotals."""
    return F.sum(revenue).cast(_REVENUE_SUM_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def decimal_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` as a double, using decimal division so that equal means compare equal."""
    return try_divide(
        as_column(total).cast(_DIVIDEND), as_column(count).cast(_DIVISOR)
    ).cast("double")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide and round half up to ``digits`` decimal places (at most 5). Return null if ``denominator`` is 0.

    Decimal division already rounds once, which can turn 0.0049999 into 0.005. To avoid double rounding,
    the remainder is subtracted first, which truncates the quotient to ``digits + 1`` decimal places.
    """
    divisor = nullif(as_column(denominator), lit(0))
    scale_factor = lit(Decimal(10 ** (digits + 1)))
    scaled = as_column(numerator) * scale_factor
    return F.round((scaled - scaled % divisor) / divisor / scale_factor, digits)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up to one decimal place."""
    return rounded_ratio(as_column(numerator) * 100, denominator, 1)
