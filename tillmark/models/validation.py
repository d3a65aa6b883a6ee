"""Churn model validation: monthly backtests, and a comparison with returns as additional features."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from tillmark.functions.exact import ratio
from tillmark.functions.times import days, truncate_to_month, as_timestamp_ntz
from tillmark.models.churn import fit_logistic
from tillmark.models.inputs import compute_input_statistics
from tillmark.operators import churn, cleaning, features
from tillmark.operators.evaluation import roc_auc
from tillmark.operators.outreach import HIGH_RISK
from tillmark.operators.quality import customer_returns
from tillmark.runtime import materialize, run_concurrently, create_local_df
from tillmark.schemas import CHURN_FEATURE_COLUMNS

_BACKTEST_SCHEMA = """as_of date, train_customers long, scored_customers long, churned_customers long, roc_auc double,
    mean_probability double, flagged_customers long, flagged_churners long"""
_REVERSAL_SHARES = {"cancel_share": "cancelled_value", "return_share": "returned_value"}


def _get_backtest_dates(lines: DataFrame, margin_days: int) -> list[date]:
    """Return the month start dates with at least ``margin_days`` of data both before and after them."""
    months = sequence(
        truncate_to_month("first"), truncate_to_month("last"), expr("INTERVAL 1 MONTH")
    )
    in_range = as_timestamp_ntz(col("as_of")).between(
        col("first") + days(margin_days), col("last") - days(margin_days)
    )
    bounds = lines.agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    return [
        row.as_of
        for row in bounds.withColumn("as_of", explode(months))
        .filter(in_range)
        .select("as_of")
        .collect()
    ]


def _run_backtest_at(
    lines: DataFrame, as_of: date, horizon_days: int, high_risk: float
) -> tuple:
    """Compute the :func:`churn_backtest` row for a single ``as_of`` date."""
    invoice_date = col("invoice_date")
    cutoff = as_timestamp_ntz(as_of)
    train = materialize(churn.churn_dataset(lines.filter(invoice_date < cutoff)))
    future_lines = lines.filter(
        (invoice_date >= cutoff)
        & (invoice_date < cutoff + days(horizon_days))
        & col("invoice_no").isNotNull()
    )
    retained = future_lines.select("customer_id", lit(0).alias("churn")).distinct()
    customers = (
        churn.observation_features(lines, cutoff)
        .join(retained, "customer_id", "left")
        .fillna({"churn": 1})
    )
    counts = (count("*"), count_if(col("churn") == 1))
    statistics = compute_input_statistics(train)
    if not (statistics.active and statistics.churned):
        return (
            as_of,
            statistics.rows,
            *customers.agg(*counts).first(),
            None,
            None,
            None,
            None,
        )
    scored = materialize(
        fit_logistic(train, statistics)
        .score(customers)
        .select("churn", "churn_probability")
    )
    is_flagged = col("churn_probability") > high_risk
    auc = roc_auc(scored).select("roc_auc").scalar()
    metrics = (
        auc,
        avg("churn_probability"),
        count_if(is_flagged),
        count_if(is_flagged & (col("churn") == 1)),
    )
    return as_of, statistics.rows, *scored.agg(*counts, *metrics).first()


def churn_backtest(
    transactions: DataFrame, horizon_days: int = 90, high_risk: float = HIGH_RISK
) -> DataFrame:
    """Train and score the logistic model at each past month start, using only earlier invoice lines.

    Customers with no order in the next ``horizon_days`` count as churned. Each month start needs that much data
    before and after it. Score metrics are null when the training data contains only one class.
    """
    spark = transactions.sparkSession
    lines = materialize(
        features.preaggregate_lines(transactions.dropna(subset="invoice_date"))
    )
    backtest_jobs = {
        str(as_of): partial(_run_backtest_at, lines, as_of, horizon_days, high_risk)
        for as_of in _get_backtest_dates(lines, horizon_days)
    }
    return create_local_df(
        spark, run_concurrently(spark, backtest_jobs).values(), _BACKTEST_SCHEMA
    )


def with_reversal_shares(dataset: DataFrame, raw: DataFrame) -> DataFrame:
    """Add each customer's cancelled and returned shares of pre-cutoff transaction value to stored churn data."""
    cutoff = dataset.agg(F.max("cutoff")).scalar()
    returns = customer_returns(
        cleaning.normalize_columns(raw).filter(col("invoice_date") < cutoff)
    )
    total_value = col("sold_value") + col("cancelled_value") + col("returned_value")
    shares = [
        ratio(value_col, total_value).alias(name)
        for name, value_col in _REVERSAL_SHARES.items()
    ]
    return dataset.join(returns.select("customer_id", *shares), "customer_id")


def churn_return_signal(dataset: DataFrame, raw: DataFrame) -> DataFrame:
    """Predict each customer's churn probability with and without the :func:`with_reversal_shares` features.

    Both models are fitted on the training split only. Their test ROC AUCs, repeated on every
    row, show whether cancellations and returns improve the model.
    """
    split = churn.holdout_split(with_reversal_shares(dataset, raw))
    train = split.filter(churn.in_split(churn.TRAIN))

    def fit_and_score(
        input_cols: tuple[str, ...], probability_col: str, auc_col: str
    ) -> DataFrame:
        scored = fit_logistic(train, compute_input_statistics(train, input_cols)).score(
            split
        )
        test_auc = (
            roc_auc(scored.filter(churn.in_split(churn.TEST)))
            .select("roc_auc")
            .scalar()
        )
        return scored.select(
            "customer_id",
            col("churn_probability").alias(probability_col),
            test_auc.alias(auc_col),
        )

    fit_jobs = {
        "wider": partial(
            fit_and_score,
            (*CHURN_FEATURE_COLUMNS, *_REVERSAL_SHARES),
            "churn_probability",
            "roc_auc",
        ),
        "base": partial(
            fit_and_score, CHURN_FEATURE_COLUMNS, "base_probability", "base_roc_auc"
        ),
    }
    extended_scores, base_scores = run_concurrently(
        dataset.sparkSession, fit_jobs
    ).values()
    result_cols = ["churn_probability", "base_probability", "roc_auc", "base_roc_auc"]
    joined = split.join(extended_scores, "customer_id").join(base_scores, "customer_id")
    return joined.select(
        "customer_id", "split_name", "churn", *_REVERSAL_SHARES, *result_cols
    )
