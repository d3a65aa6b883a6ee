"""Recency, frequency and monetary (RFM) scoring, customer segmentation and segment summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tillmark.functions.exact import (
    MEASURE_TYPE,
    decimal_mean,
    percentage,
    ratio,
    rounded_ratio,
)
from tillmark.operators.quantiles import (
    interpolate_quantile,
    quantile_neighbours,
    stack_measures,
)
from tillmark.runtime import create_local_df
from tillmark.schemas import RFM_MEASURES

QUINTILE_LEVELS = (0.2, 0.4, 0.6, 0.8)

# Inclusive upper bound on the total score for each segment, from worst to best. The maximum score is
# 15, so the default bands leave Champion empty; the alternative bands assign it to a score of 15.
SEGMENT_BANDS = {
    "At Risk/Lost": 7,
    "Low Value": 10,
    "Potential Loyalist": 12,
    "Loyal Customer": 15,
    "Champion": 18,
}
BANDS_WITH_CHAMPIONS = {
    "At Risk/Lost": 6,
    "Low Value": 9,
    "Potential Loyalist": 12,
    "Loyal Customer": 14,
    "Champion": 15,
}
AT_RISK_SEGMENT = "At Risk/Lost"
NEW_SEGMENT = "New"

Bands = Mapping[str, int]


def rfm_thresholds(customers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact quintile thresholds for the three RFM measures (twelve rows per group)."""
    values = stack_measures(customers, RFM_MEASURES, group_cols)
    return quantile_neighbours(
        values, [*group_cols, "measure"], QUINTILE_LEVELS
    ).select(
        *group_cols,
        "measure",
        (col("level") * 100).cast("int").alias("quantile_pct"),
        interpolate_quantile().alias("threshold"),
    )


def approx_rfm_thresholds(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quintile thresholds in one scan, with a rank error of at most n / ``accuracy``."""
    quantiles = customers.agg(
        *[
            percentile_approx(name, QUINTILE_LEVELS, accuracy)
            .cast(f"array<{MEASURE_TYPE.simpleString()}>")
            .alias(name)
            for name in RFM_MEASURES
        ]
    )
    percentiles = lit([round(level * 100) for level in QUINTILE_LEVELS])
    return quantiles.unpivot([], list(RFM_MEASURES), "measure", "thresholds").select(
        "measure",
        explode(map_from_arrays(percentiles, "thresholds")).alias(
            "quantile_pct", "threshold"
        ),
    )


def rfm_scores(
    customers: DataFrame, boundaries: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add R, F and M scores from 1 to 5 and their sum, using each measure's ``boundaries``.

    A value's quintile is 1 plus the number of boundaries strictly below it, so ties always get
    the same score. Recency is inverted: the most recent buyers score 5.
    """

    def assign_quintile(measure: str) -> Column:
        value = col(measure).cast(MEASURE_TYPE)
        return sum(
            ((value > boundary).cast("int") for boundary in boundaries[measure]), lit(1)
        )

    scores = {
        "r_score": 6 - assign_quintile("recency"),
        "f_score": assign_quintile("frequency"),
        "m_score": assign_quintile("monetary"),
    }
    total_score = col("r_score") + col("f_score") + col("m_score")
    return customers.withColumns(scores).withColumn("rfm_score", total_score)


def with_segment(
    scored_customers: DataFrame, bands: Bands = SEGMENT_BANDS
) -> DataFrame:
    """Add ``segment``: the lowest band whose upper bound is at least the customer's ``rfm_score``."""
    sorted_segments = sorted(bands, key=bands.get)
    segment_cases = [
        when(col("rfm_score") <= bands[name], name) for name in sorted_segments
    ]
    return scored_customers.withColumn("segment", coalesce(*segment_cases))


def rfm_segments(
    customers: DataFrame, bands: Bands = SEGMENT_BANDS, exact: bool = True
) -> DataFrame:
    """Add RFM scores and a segment to the customer features.

    With ``exact=False`` the twelve boundaries come from a quantile sketch, which saves a scan.
    """
    thresholds = (
        rfm_thresholds(customers) if exact else approx_rfm_thresholds(customers)
    )
    boundaries = {measure: [] for measure in RFM_MEASURES}
    for row in thresholds.collect():
        boundaries[row.measure].append(lit(row.threshold))
    return with_segment(rfm_scores(customers, boundaries), bands)


def _aggregate_by_segment(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        count("*").alias("customers"),
        *[F.sum(name).alias(name) for name in RFM_MEASURES],
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count customers per segment, sorted by count in descending order."""
    counts = _aggregate_by_segment(segments).select("segment", "customers")
    return counts.orderBy(desc("customers"), "segment")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Return the customer count, mean and total revenue, and revenue share per non-empty segment."""
    overall_revenue = F.sum("monetary").over(Window.partitionBy())
    return _aggregate_by_segment(segments).select(
        "segment",
        "customers",
        decimal_mean("monetary", "customers").alias("avg_revenue"),
        col("monetary").alias("total_revenue"),
        percentage("monetary", overall_revenue).alias("pct_revenue"),
    )


def segment_profile(
    segments: DataFrame,
    digits: int = 2,
    include_empty: bool = True,
    bands: Bands = SEGMENT_BANDS,
) -> DataFrame:
    """Summarize each segment's size, RFM means and revenue. Revenue shares use the rounded totals."""
    totals = _aggregate_by_segment(segments)
    if include_empty:
        segment_names = create_local_df(
            segments.sparkSession, [(name,) for name in bands], "segment string"
        )
        totals = segment_names.join(totals, "segment", "full")
    profile = totals.select(
        "segment",
        coalesce("customers", lit(0)).alias("customers"),
        *[
            rounded_ratio(name, "customers", digits).alias(f"avg_{name}")
            for name in RFM_MEASURES
        ],
        F.round(coalesce("monetary", lit(0)), digits).alias("total_revenue"),
    )
    overall_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return profile.withColumn(
        "pct_revenue", percentage("total_revenue", overall_revenue)
    )


def segment_comparison(segments: DataFrame) -> DataFrame:
    """Min-max scale each RFM mean to [0, 1] across segments; null if all segments have the same mean."""
    global_window = Window.partitionBy()

    def min_max_scale(measure: str) -> Column:
        min_value = F.min(measure).over(global_window)
        max_value = F.max(measure).over(global_window)
        return ratio(col(measure) - min_value, max_value - min_value).alias(
            f"{measure}_scaled"
        )

    means = _aggregate_by_segment(segments).withColumns(
        {measure: decimal_mean(measure, "customers") for measure in RFM_MEASURES}
    )
    return means.select(
        "segment", *[min_max_scale(measure) for measure in RFM_MEASURES]
    )
