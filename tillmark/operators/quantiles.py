"""Exact interpolated quantiles by histogram-based selection, without sorting or collecting all values.

Spark's ``percentile`` holds all distinct values of a group in one task. Here, a first scan counts
values in narrow logarithmic buckets to locate the one or two buckets containing each quantile.
A second scan filters to those buckets and counts each distinct value. Both scans aggregate before
the shuffle, so heavily skewed values add no extra cost.

Intended for low-cardinality groups such as measures, clusters or months, because up to two buckets
per group and quantile are broadcast. Rows with a null value or a null group key are ignored.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from tillmark.functions.exact import MEASURE_TYPE, as_decimal

# Buckets are about 0.1% wide, so fewer than 120,000 cover the full range of the measure type.
_BANDS_PER_LOG_UNIT = 1024


def stack_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format (``by`` columns, ``measure`` and decimal ``value``), dropping null values."""
    decimal_df = df.select(*by, *[col(name).cast(MEASURE_TYPE) for name in measures])
    long_df = decimal_df.unpivot(list(by), list(measures), "measure", "value")
    return long_df.filter(col("value").isNotNull())


def quantile_neighbours(
    values: DataFrame, by: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Return the values on either side of zero-based sorted position q(n-1), per group and ``level`` q.

    ``lower`` and ``upper`` hold the two values, and ``weight`` is the interpolation fraction between them.
    """
    double_value = col("value").cast("double")
    bucket = floor(
        signum(double_value) * log1p(F.abs(double_value)) * _BANDS_PER_LOG_UNIT
    )
    bucketed = values.filter(col("value").isNotNull()).select(
        *by, "value", bucket.alias("band")
    )

    group_window = Window.partitionBy(*by)
    position = col("position")
    target_buckets = (
        bucketed.groupBy(*by, "band")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(group_window.orderBy("band")),
                "size": F.sum("count").over(group_window),
            }
        )
        .withColumn(
            "level", explode(lit(sorted({as_decimal(level) for level in levels})))
        )
        .withColumns(
            {
                "position": col("level") * (col("size") - 1),
                "before": col("through") - col("count"),
            }
        )
        .filter((col("through") > floor(position)) & (col("before") <= ceil(position)))
        .select(*by, "band", "level", "position", "before")
    )

    value_window = Window.partitionBy(*by, "level").orderBy("value")
    cumulative_count = F.min("before").over(value_window) + F.sum("count").over(
        value_window
    )
    return (
        bucketed.join(broadcast(target_buckets), [*by, "band"])
        .groupBy(*by, "level", "position", "before", "value")
        .count()
        .withColumn("through", cumulative_count)
        .groupBy(*by, "level", "position")
        .agg(
            F.min(when(col("through") > floor(position), col("value"))).alias("lower"),
            F.min(when(col("through") > ceil(position), col("value"))).alias("upper"),
        )
        .select(*by, "level", "lower", "upper", (position % 1).alias("weight"))
    )


def interpolate_quantile() -> Column:
    """Linearly interpolate the quantile from a row of :func:`quantile_neighbours`."""
    offset = ((col("upper") - col("lower")) * col("weight")).cast(MEASURE_TYPE)
    return (col("lower") + offset).cast(MEASURE_TYPE)


def pivot_quantiles(
    neighbours: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Pivot :func:`quantile_neighbours` output to one row per group and one named column per level."""
    return (
        neighbours.withColumn("quantile", interpolate_quantile())
        .groupBy(*by)
        .agg(
            *[
                F.max(when(col("level") == as_decimal(level), col("quantile"))).alias(
                    name
                )
                for name, level in levels.items()
            ]
        )
    )


def exact_quantiles(
    values: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named, linearly interpolated quantiles of ``value``."""
    return pivot_quantiles(quantile_neighbours(values, by, levels.values()), by, levels)
