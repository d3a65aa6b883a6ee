"""A/B test analysis for retention campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillmark.errors import require_columns
from tillmark.functions.exact import ratio
from tillmark.schemas import TREATMENT_ASSIGNMENTS_SCHEMA

ALL_SEGMENTS = "All"
# Critical z-value for a two-sided 95% confidence interval.
CRITICAL_VALUE = 1.96


def assign_arms_by_parity(customers: DataFrame) -> DataFrame:
    """Mark customers with an odd id as ``treated``, as a placeholder assignment for dry runs."""
    return customers.select(
        "customer_id", (col("customer_id") % 2 != 0).alias("treated")
    )


def _build_arm_aggregates(in_arm: Column, size_col: str, mean_col: str) -> list[Column]:
    value = when(in_arm, col("value"))
    var_of_mean = try_divide(var_samp(value), count(value))
    return [
        count(value).alias(size_col),
        ratio(F.sum(value), count(value)).alias(mean_col),
        var_of_mean.alias(f"{size_col}_noise"),
    ]


def experiment_readout(
    arms: DataFrame,
    segments: DataFrame,
    outcome_lines: DataFrame,
    critical_value: float = CRITICAL_VALUE,
) -> DataFrame:
    """Estimate the treatment effect on ``revenue`` and ``retained``, per segment and overall (``All``).

    ``arms`` has ``customer_id`` and the boolean ``treated``; customers assigned to both arms or neither are
    excluded. ``outcome_lines`` holds the cleaned post-treatment lines; customers without any count as 0.
    Customers without a segment count only towards ``All``. The standard error allows unequal variances, and
    is null if an arm has fewer than two customers.
    """
    require_columns(arms.columns, TREATMENT_ASSIGNMENTS_SCHEMA.names, "the arms")
    assignments = (
        arms.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            when(F.min("treated") == F.max("treated"), F.min("treated")).alias(
                "in_treatment"
            )
        )
    )
    spending = outcome_lines.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), lit(1).alias("retained")
    )
    outcomes = (
        assignments.dropna()
        .join(segments.select("customer_id", "segment"), "customer_id", "left")
        .join(spending, "customer_id", "left")
        .withColumn(
            "segment", explode(array_compact(array("segment", lit(ALL_SEGMENTS))))
        )
        .unpivot(
            ["segment", "in_treatment"], ["revenue", "retained"], "metric", "value"
        )
        .withColumn("value", coalesce("value", lit(0)))
    )
    is_treated = col("in_treatment")
    effect = col("treated_mean") - col("control_mean")
    std_error = sqrt(col("treated_noise") + col("controls_noise"))
    margin = critical_value * std_error
    estimate_cols = {
        "effect": effect,
        "std_error": std_error,
        "ci_low": effect - margin,
        "ci_high": effect + margin,
    }
    return (
        outcomes.groupBy("segment", "metric")
        .agg(
            *_build_arm_aggregates(is_treated, "treated", "treated_mean"),
            *_build_arm_aggregates(~is_treated, "controls", "control_mean"),
        )
        .withColumns(estimate_cols)
        .select(
            "segment",
            "metric",
            "treated",
            "controls",
            "treated_mean",
            "control_mean",
            *estimate_cols,
        )
    )
