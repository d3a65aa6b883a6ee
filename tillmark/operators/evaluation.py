"""Exact metrics for evaluating scores and predictions against the observed ``churn`` label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count_if, lit, stack, try_divide
from pyspark.sql.types import DecimalType

from tillmark.functions.exact import ratio
from tillmark.operators.ordering import rank_rows
from tillmark.operators.quantiles import stack_measures
from tillmark.runtime import create_local_df
from tillmark.schemas import CHURN_FEATURE_COLUMNS


def roc_auc(
    scored: DataFrame, score_col: str = "churn_probability", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group: the share of (churned, active) pairs where the churned customer scores higher.

    Ties count as half, and the AUC is null if either class is absent. To avoid a cross join, each
    distinct score uses the running count of active customers with a lower score.
    """
    score_counts = (
        scored.filter(F.col(score_col).isNotNull())
        .groupBy(*by, score_col)
        .agg(
            count_if(F.col("churn") == 1).alias("churned"),
            count_if(F.col("churn") == 0).alias("active"),
        )
    )
    # The running count does not reset between groups, so subtract each group's starting offset.
    active_below = F.col("running_active") - F.col("active")
    churned = F.col("churned").cast(DecimalType(18))
    twice_u_statistic = F.sum(
        churned * (2 * active_below + F.col("active"))
    ) - 2 * F.min(active_below) * F.sum(churned)
    return (
        rank_rows(score_counts, [*by, score_col], running="active")
        .rows.groupBy(*by)
        .agg(
            F.sum("churned").alias("churned"),
            F.sum("active").alias("active"),
            ratio(twice_u_statistic, 2 * F.sum(churned) * F.sum("active")).alias(
                "roc_auc"
            ),
        )
    )


def churn_feature_auc(dataset: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each feature as a baseline for the model."""
    aucs = roc_auc(
        stack_measures(dataset, CHURN_FEATURE_COLUMNS, ["churn"]), "value", ["measure"]
    )
    features = create_local_df(
        dataset.sparkSession,
        [(name,) for name in CHURN_FEATURE_COLUMNS],
        "measure string",
    )
    return (
        features.join(broadcast(aucs), "measure", "left")
        .fillna(0, ["churned", "active"])
        .withColumnRenamed("measure", "feature")
    )


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix of ``churn`` and ``predicted_churn``, with churn as the positive class."""
    actual = F.col("churn") == 1
    predicted = F.col("predicted_churn") == 1
    return scored.groupBy(*by).agg(
        count_if(actual & predicted).alias("true_positives"),
        count_if(~actual & predicted).alias("false_positives"),
        count_if(actual & ~predicted).alias("false_negatives"),
        count_if(~actual & ~predicted).alias("true_negatives"),
    )


def report_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each row of :func:`confusion_counts` into the four rows of :func:`classification_report`."""

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def compute_class_metrics(
        class_tp: Column, class_fp: Column, class_fn: Column
    ) -> list[Column]:
        return [
            divide_or_zero(class_tp, class_tp + class_fp),
            divide_or_zero(class_tp, class_tp + class_fn),
            divide_or_zero(2 * class_tp, 2 * class_tp + class_fp + class_fn),
        ]

    tp = F.col("true_positives")
    fp = F.col("false_positives")
    tn = F.col("true_negatives")
    fn = F.col("false_negatives")
    active, churned = tn + fp, tp + fn
    total = active + churned
    active_metrics = compute_class_metrics(tn, fn, fp)
    churned_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(active_metrics, churned_metrics))
    rows = {
        "0": [*active_metrics, active],
        "1": [*churned_metrics, churned],
        "macro avg": [*[(a + c) / 2 for a, c in metric_pairs], total],
        "weighted avg": [
            *[divide_or_zero(a * active + c * churned, total) for a, c in metric_pairs],
            total,
        ],
    }
    stack_expr = stack(
        lit(len(rows)), *[col for label in rows for col in (lit(label), *rows[label])]
    )
    return counts.select(
        *by,
        stack_expr.alias(
            "label", "precision_score", "recall_score", "f1_score", "support"
        ),
        divide_or_zero(tp + tn, total).alias("accuracy"),
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their averages, and accuracy; 0/0 gives 0."""
    return report_from_counts(confusion_counts(scored, by), by)


def recency_baseline_report(
    customers: DataFrame, max_recency_days: int = 90
) -> DataFrame:
    """Return the classification report for predicting churn whenever recency exceeds ``max_recency_days``."""
    predicted = (F.col("recency") > max_recency_days).cast("int")
    return classification_report(customers.withColumn("predicted_churn", predicted))
