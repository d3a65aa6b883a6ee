"""Expected future revenue per customer.

Revenue after the cutoff is zero for most customers and very large for a few, so a single regression
fits it poorly. A two-part model (Duan, 1983) multiplies the purchase probability by the expected
spend given a purchase, and fits both on a log scale.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillmark.errors import require_columns
from tillmark.models.inputs import build_impute_sql, compute_input_medians
from tillmark.operators.churn import TRAIN, holdout_split, in_split
from tillmark.runtime import materialize
from tillmark.schemas import CHURN_FEATURE_COLUMNS


@dataclass(frozen=True)
class LinearScore:
    """A linear predictor with an intercept and one weight per input. It is constant if there are no weights."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def of(cls, model) -> "LinearScore":
        """Create a score from a fitted ``pyspark.ml`` linear model."""
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def on(self, inputs: list[Column]) -> Column:
        """Return the score as an expression over the input columns."""
        return sum(
            (column * weight for column, weight in zip(inputs, self.weights)),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class ValueModel:
    """A two-part model of purchase log odds and buyer log spend, with log spend capped at the training maximum."""

    medians: dict[str, float]
    log_odds: LinearScore
    log_spend: LinearScore
    max_log_spend: float
    smearing: float

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``predicted_revenue`` over the same horizon the model was trained on."""
        require_columns(
            customers.columns, CHURN_FEATURE_COLUMNS, "the customers to value"
        )
        log_inputs = _log_transform_inputs(self.medians)
        inputs = [col(name) for name in log_inputs]
        probability = 1 / (1 + exp(-self.log_odds.on(inputs)))
        spend = (
            exp(least(self.log_spend.on(inputs), lit(self.max_log_spend)))
            * self.smearing
        )
        return (
            customers.withColumns(log_inputs)
            .withColumn("predicted_revenue", probability * spend)
            .drop(*log_inputs)
        )


def _log_transform_inputs(medians: dict[str, float]) -> dict[str, Column]:
    return {
        f"log_{name}": log1p(greatest(expr(build_impute_sql(name, medians)), lit(0.0)))
        for name in CHURN_FEATURE_COLUMNS
    }


def fit_value_model(train: DataFrame) -> ValueModel:
    """Fit a model of ``future_revenue`` on the seven churn inputs. It predicts 0 if ``train`` has no buyers."""
    medians = compute_input_medians(train)
    log_inputs = _log_transform_inputs(medians)
    is_buyer = col("future_revenue") > 0
    prepared = materialize(
        train.withColumns(log_inputs).select(
            *log_inputs,
            array_to_vector(array(*log_inputs)).alias("features"),
            is_buyer.cast("int").alias("bought"),
            when(is_buyer, log("future_revenue")).alias("log_spend"),
        )
    )
    buyers = prepared.filter(col("bought") == 1)
    num_rows, num_buyers, min_log_spend, max_log_spend = prepared.agg(
        count("*"), count("log_spend"), F.min("log_spend"), F.max("log_spend")
    ).first()
    if not num_buyers:
        return ValueModel(
            medians, LinearScore(float("-inf")), LinearScore(0.0), 0.0, 1.0
        )

    log_odds = LinearScore(float("inf"))
    log_spend = LinearScore(max_log_spend)
    if num_buyers < num_rows:
        log_odds = LinearScore.of(
            LogisticRegression(labelCol="bought", regParam=1 / num_rows).fit(prepared)
        )
    if min_log_spend < max_log_spend:
        log_spend = LinearScore.of(
            LinearRegression(labelCol="log_spend", regParam=1 / num_buyers).fit(buyers)
        )
    # Exponentiating a mean log underestimates the mean. Duan's smearing factor, mean(exp(residual)), corrects this.
    residual = col("log_spend") - log_spend.on([col(name) for name in log_inputs])
    return ValueModel(
        medians,
        log_odds,
        log_spend,
        max_log_spend,
        buyers.agg(avg(exp(residual))).first()[0],
    )


def predict_customer_value(
    outcomes: DataFrame, train_fraction: float = 0.8
) -> DataFrame:
    """Fit on the training split and return actual and predicted future revenue for all customers."""
    split = holdout_split(outcomes, train_fraction)
    predictions = fit_value_model(split.filter(in_split(TRAIN))).predict(split)
    return predictions.select(
        "customer_id", "split_name", "future_revenue", "predicted_revenue"
    )
