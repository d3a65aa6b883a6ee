"""Histograms, box plot statistics, summary statistics and correlations.

Caps clip larger values without dropping rows. Bins are assigned using decimal arithmetic, so a value
that lies exactly on an edge always falls in the upper bin.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    covar_pop,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    signum,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

from tillmark.functions.exact import (
    MEASURE_TYPE,
    MEASURE_TOLERANCE,
    as_decimal,
    ratio,
    rounded_ratio,
    integer_divide,
)
from tillmark.operators.quantiles import (
    exact_quantiles,
    interpolate_quantile,
    pivot_quantiles,
    quantile_neighbours,
    stack_measures,
)
from tillmark.runtime import materialize, create_local_df
from tillmark.schemas import CUSTOMER_MEASURES, RFM_MEASURES

# Upper bound for each line measure; larger values are clipped into the last bin.
LINE_CAPS = {"revenue": 500, "quantity": 100, "unit_price": 50}

SUMMARY_QUANTILES = {
    "min_value": 0,
    "q1": 0.25,
    "median_value": 0.5,
    "q3": 0.75,
    "max_value": 1,
}


def _histogram(
    values: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    bins: int,
    count: Column,
) -> DataFrame:
    """Aggregate ``count`` per group into equal-width bins from ``low`` to ``high``, including empty bins.

    ``ranges`` has one row per value range, keyed by a subset of ``group_cols``; its other columns are passed through.
    """
    join_keys = [name for name in group_cols if name in ranges.columns]
    passthrough_cols = [
        name for name in ranges.columns if name not in (*join_keys, "low", "high")
    ]
    padding = when(F.col("low") == F.col("high"), Decimal("0.5")).otherwise(Decimal(0))
    padded_ranges = ranges.withColumns(
        {
            "origin": (F.col("low") - padding).cast(MEASURE_TYPE),
            "span": (F.col("high") - F.col("low") + 2 * padding).cast(MEASURE_TYPE),
        }
    )
    origin, span = F.col("origin"), F.col("span")
    bin_index = integer_divide(
        (least("value", "high") - origin) * bins + MEASURE_TOLERANCE, span
    )
    histogram_keys = [*group_cols, *passthrough_cols, "origin", "span"]
    bin_counts = (
        values.join(broadcast(padded_ranges), join_keys)
        .groupBy(
            *histogram_keys, least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")
        )
        .agg(count.alias("count"))
        .groupBy(*histogram_keys)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return ratio(
            origin * bins + span * edge_index.cast(DecimalType(len(str(bins)))),
            lit(bins),
        )

    return bin_counts.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        *group_cols,
        "bin_no",
        get_bin_edge(F.col("bin_no") - 1).alias("bin_start"),
        get_bin_edge(F.col("bin_no")).alias("bin_end"),
        coalesce(try_element_at("counts", "bin_no"), lit(0)).alias("count"),
        *passthrough_cols,
    )


def line_histograms(
    transactions: DataFrame, caps: Mapping[str, float] = LINE_CAPS, bins: int = 80
) -> DataFrame:
    """Compute histograms of line measures, each capped at a fixed value."""
    capped = transactions.select(
        [
            least(name, lit(as_decimal(cap))).cast(DecimalType(18, 4)).alias(name)
            for name, cap in caps.items()
        ]
    )
    # Line measures have low cardinality, so pre-aggregating by value leaves few rows to bin.
    value_counts = materialize(
        capped.unpivot([], list(caps), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranges = value_counts.groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    histograms = _histogram(value_counts, ranges, ["measure"], bins, F.sum("count"))
    return histograms.withColumnRenamed("count", "line_count")


def feature_quantiles(customers: DataFrame, cap: float = 0.95) -> DataFrame:
    """Compute the five-number summary of each customer measure, plus its ``cap`` quantile as ``high``.

    Materialize the result to reuse it as ``quantiles`` for both the summary and histograms with the same ``cap``.
    """
    return exact_quantiles(
        stack_measures(customers, CUSTOMER_MEASURES),
        ["measure"],
        SUMMARY_QUANTILES | {"high": cap},
    )


def feature_histograms(
    customers: DataFrame,
    cap: float = 0.95,
    bins: int = 50,
    *,
    quantiles: DataFrame | None = None,
) -> DataFrame:
    """Compute histograms of the six customer measures, capped at quantile ``cap``, with the uncapped median."""
    values = stack_measures(customers, CUSTOMER_MEASURES)
    if quantiles is None:
        quantiles = exact_quantiles(
            values, ["measure"], {"min_value": 0, "high": cap, "median_value": 0.5}
        )
    ranges = quantiles.select(
        "measure", F.col("min_value").alias("low"), "high", "median_value"
    )
    histograms = _histogram(values, ranges, ["measure"], bins, F.count("*"))
    return histograms.withColumnRenamed("count", "customers")


def grouped_histograms(
    customers: DataFrame,
    by: str,
    measures: Sequence[str] = CUSTOMER_MEASURES,
    cap: float = 0.95,
    bins: int = 40,
    shared_bins: bool = False,
) -> DataFrame:
    """Compute histograms per value of the column ``by``, such as cluster, capped at quantile ``cap``.

    Each group gets its own cap and bin edges; with ``shared_bins`` they are computed across all customers.
    """
    group_cols = [by, "measure"]
    values = stack_measures(customers, measures, [by])
    ranges = exact_quantiles(
        values, ["measure"] if shared_bins else group_cols, {"low": 0, "high": cap}
    )
    histograms = _histogram(values, ranges, group_cols, bins, F.count("*"))
    return histograms.withColumnRenamed("count", "customers")


def churn_histograms(
    dataset: DataFrame, cap: float = 0.95, bins: int = 40, shared_bins: bool = True
) -> DataFrame:
    """Compute recency, frequency and spend histograms for churned and active customers."""
    return grouped_histograms(dataset, "churn", RFM_MEASURES, cap, bins, shared_bins)


def cluster_box_stats(clusters: DataFrame, cap: float = 0.95) -> DataFrame:
    """Compute quartiles, min, max and 1.5-IQR whiskers per cluster and measure, capping each group separately."""
    group_cols = ["cluster", "measure"]
    values = stack_measures(clusters, CUSTOMER_MEASURES, ["cluster"])
    # Capping preserves sort order, so only the two values each quantile is interpolated from need capping.
    cap_value = F.max(when(F.col("level") == as_decimal(cap), interpolate_quantile()))
    neighbours = (
        quantile_neighbours(values, group_cols, [*SUMMARY_QUANTILES.values(), cap])
        .withColumn("ceiling", cap_value.over(Window.partitionBy(group_cols)))
        .withColumns({bound: least(bound, "ceiling") for bound in ("lower", "upper")})
    )
    fence_offset = (
        (F.col("q3") - F.col("q1")) * Decimal("1.5") + MEASURE_TOLERANCE
    ).cast(MEASURE_TYPE)
    box_stats = pivot_quantiles(neighbours, group_cols, SUMMARY_QUANTILES).withColumns(
        {
            "lower_fence": F.col("q1") - fence_offset,
            "upper_fence": F.col("q3") + fence_offset,
        }
    )
    capped = least("value", "max_value")
    return (
        values.join(broadcast(box_stats), group_cols)
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("customers"),
            *[F.max(name).alias(name) for name in SUMMARY_QUANTILES],
            F.min(when(capped >= F.col("lower_fence"), capped)).alias("lower_whisker"),
            F.max(when(capped <= F.col("upper_fence"), capped)).alias("upper_whisker"),
        )
    )


def feature_summary(
    customers: DataFrame, digits: int = 2, *, quantiles: DataFrame | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of the six measures."""
    values = stack_measures(customers, CUSTOMER_MEASURES)
    if quantiles is None:
        quantiles = exact_quantiles(values, ["measure"], SUMMARY_QUANTILES)
    stats = values.groupBy("measure").agg(
        F.count("*").alias("customers"),
        F.sum("value").alias("total"),
        stddev_samp("value").alias("std_value"),
    )
    measure_names = create_local_df(
        customers.sparkSession,
        [(name,) for name in CUSTOMER_MEASURES],
        "measure string",
    )
    return (
        measure_names.join(broadcast(stats), "measure", "left")
        .join(broadcast(quantiles), "measure", "left")
        .select(
            "measure",
            coalesce("customers", lit(0)).alias("customers"),
            rounded_ratio("total", "customers", digits).alias("mean_value"),
            *[
                F.round(name, digits).alias(name)
                for name in ("std_value", *SUMMARY_QUANTILES)
            ],
        )
    )


def feature_correlation(customers: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of the six measures; null if either is constant."""
    measures = customers.select(
        [F.col(name).cast("double") for name in CUSTOMER_MEASURES]
    )
    stats = measures.agg(
        *[
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in CUSTOMER_MEASURES
        ],
        *[
            covar_pop(a, b).alias(f"{a}_with_{b}")
            for a, b in combinations(CUSTOMER_MEASURES, 2)
        ],
    )
    correlations = {
        (name, name): when(F.col(name).isNotNull(), 1.0) for name in CUSTOMER_MEASURES
    }
    for a, b in combinations(CUSTOMER_MEASURES, 2):
        correlations[a, b] = correlations[b, a] = try_divide(
            f"{a}_with_{b}", F.col(a) * F.col(b)
        )
    pairs = list(product(CUSTOMER_MEASURES, repeat=2))
    stack_expr = stack(
        lit(len(pairs)),
        *[col for a, b in pairs for col in (lit(a), lit(b), correlations[a, b])],
    )
    unclipped = F.col("correlation")
    return stats.select(
        stack_expr.alias("measure_a", "measure_b", "correlation")
    ).withColumn(
        "correlation",
        when(F.abs(unclipped) > 1, signum(unclipped)).otherwise(unclipped),
    )
