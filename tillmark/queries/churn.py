"""Queries for churn datasets, churn models and customer value prediction."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import inputs as model_inputs
from tillmark.models import validation
from tillmark.models.churn import (
    ChurnModel,
    fit_logistic,
    fit_random_forest,
    held_out,
    train_churn,
)
from tillmark.models.value import predict_customer_value
from tillmark.operators import churn, evaluation
from tillmark.operators.churn import TEST, TRAIN, holdout_split, in_split
from tillmark.plans.analysis import MODEL_FOLDER, train_and_save_model
from tillmark.queries import inputs
from tillmark.queries import plain_sql as sql
from tillmark.queries.inputs import get_output_tables, cast_decimals_to_double
from tillmark.runtime import ensure_parallelism
from tillmark.schemas import CHURN_FEATURE_COLUMNS, RFM_MEASURES


def churn_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midnight cutoff between the churn feature window and the label window."""
    return churn.churn_cutoff(inputs.transactions(spark, data_dir))


CHURN_CUTOFF_SQL = sql.statement(sql.CUTOFF_CTE, "SELECT * FROM cutoff")


def churn_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save churn training data: features from before a cutoff, labels from after it."""
    dataset = churn.churn_dataset(inputs.transactions(spark, data_dir))
    return cast_decimals_to_double(
        get_output_tables(spark, output).write("churn_dataset", dataset)
    )


CHURN_DATASET_SQL = sql.statement(
    sql.CHURN_CTE, f"SELECT {sql.FEATURES_AS_DOUBLES} FROM churn_data"
)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed churn rate and the counts of active and inactive customers."""
    return churn.churn_summary(
        churn.churn_dataset(inputs.transactions(spark, data_dir))
    )


CHURN_SUMMARY_SQL = sql.statement(
    sql.CHURN_CTE,
    """SELECT churn, ['Active', 'Inactive'][churn + 1] AS status, count(*) AS customers,
              (SELECT sum(churn)::BIGINT FROM churn_data) AS churned_customers,
              (SELECT avg(churn) FROM churn_data) AS churn_rate
       FROM churn_data GROUP BY churn""",
)


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pre-cutoff feature averages of churned and active customers."""
    return churn.churn_profile(
        churn.churn_dataset(inputs.transactions(spark, data_dir))
    )


CHURN_PROFILE_SQL = sql.statement(
    sql.CHURN_CTE,
    """SELECT churn, ['Active', 'Inactive'][churn + 1] AS status, count(*) AS customers,
              avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
              avg(monetary)::DOUBLE AS avg_monetary, avg(customer_lifetime_days) AS avg_lifetime_days
       FROM churn_data GROUP BY churn""",
)


def churn_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the churn data, then impute, scale and add class weights using training statistics only."""
    return model_inputs.churn_model_inputs(inputs.churn_data(spark, data_dir))


_IMPUTED_COLUMNS_SQL = ", ".join(
    f"""coalesce({name}::DOUBLE, median({name}::DOUBLE) FILTER (split_name = 'train') OVER (), 0)
        AS {name}"""
    for name in CHURN_FEATURE_COLUMNS
)
_SCALED_COLUMNS_SQL = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train) AS z_{name}"""
    for name in CHURN_FEATURE_COLUMNS
)
CHURN_MODEL_INPUTS_SQL = sql.statement(
    sql.SPLIT_CTE,
    f"filled AS (SELECT customer_id, split_name, churn, {_IMPUTED_COLUMNS_SQL} FROM split)",
    "train AS (FROM filled WHERE split_name = 'train')",
    f"""SELECT customer_id, split_name, churn,
               if(split_name = 'train', count(*) OVER (PARTITION BY split_name)
                  / (2 * count(*) OVER (PARTITION BY split_name, churn)), NULL) AS class_weight,
               {_SCALED_COLUMNS_SQL}
        FROM filled WHERE EXISTS (FROM train)""",
)


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each individual churn feature as a model baseline."""
    return evaluation.churn_feature_auc(
        churn.churn_dataset(inputs.transactions(spark, data_dir))
    )


CHURN_FEATURE_AUC_SQL = sql.statement(
    sql.CHURN_CTE,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) FILTER (churn = 1) AS churned,
                   count(*) FILTER (churn = 0) AS active,
                   (sum(midrank * churn) - churned * (churned + 1) / 2) / nullif(churned * active, 0)
                       AS roc_auc
            FROM (SELECT churn, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
                  FROM churn_data WHERE {name} IS NOT NULL
                  WINDOW rising AS (ORDER BY round({name}, 9)))"""
        for name in CHURN_FEATURE_COLUMNS
    ),
)


def churn_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout classification report for a baseline that predicts churn if recency exceeds 90 days."""
    split_df = holdout_split(inputs.churn_data(spark, data_dir))
    return evaluation.recency_baseline_report(split_df.filter(in_split(TEST)))


CHURN_BASELINE_REPORT_SQL = sql.statement(
    sql.SPLIT_CTE,
    "guesses AS (SELECT churn, (recency > 90)::INT AS guess FROM split WHERE split_name = 'test')",
    """classes AS (
        SELECT class, coalesce(hits / nullif(guessed, 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support,
               coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
        FROM (SELECT class, (SELECT count(*) FROM guesses WHERE churn = class) AS support,
                     (SELECT count(*) FROM guesses WHERE guess = class) AS guessed,
                     (SELECT count(*) FROM guesses WHERE guess = class AND churn = class) AS hits
              FROM (VALUES (0), (1)) AS labels(class)))""",
    """SELECT *, (SELECT coalesce(avg((guess = churn)::INT), 0) FROM guesses) AS accuracy FROM (
           SELECT class::VARCHAR AS label, p AS precision_score, r AS recall_score, f AS f1_score,
                  support FROM classes
           UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
           UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight),
                            sum(support)::BIGINT FROM classes)""",
)


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training set and return the odds ratio of each feature."""
    split_df = holdout_split(inputs.churn_data(spark, data_dir))
    return fit_logistic(split_df.filter(in_split(TRAIN))).odds_ratios(spark)


def churn_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score the holdout set."""
    split_df = holdout_split(inputs.churn_data(spark, data_dir))
    scored_df = fit_random_forest(split_df.filter(in_split(TRAIN))).score(
        held_out(split_df)
    )
    return scored_df.select(
        "customer_id", "churn", "churn_probability", "predicted_churn"
    )


def churn_model_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare both models on the holdout set, refit the better one on the full dataset and save it."""
    tables = get_output_tables(spark, output)
    churn_dataset(spark, data_dir, tables.root)
    return train_and_save_model(tables)


def feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the features of the best churn model by importance and save the table."""
    model, _ = train_churn(inputs.churn_data(spark, data_dir))
    return get_output_tables(spark, output).write(
        "feature_importance", model.feature_importance(spark)
    )


def churn_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every current customer with the model saved in ``output``, training one if none exists."""
    tables = get_output_tables(spark, output)
    if not ChurnModel.is_saved(spark, tables.path(MODEL_FOLDER)):
        churn_model_training(spark, data_dir, tables.root)
    model = ChurnModel.load(spark, tables.path(MODEL_FOLDER))
    scored_df = model.score(ensure_parallelism(inputs.customers(spark, data_dir)))
    columns = [
        "customer_id",
        *RFM_MEASURES,
        "model",
        "churn_probability",
        "predicted_churn",
    ]
    return cast_decimals_to_double(scored_df.select(columns))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest training and scoring at the start of each past month against observed churn."""
    return validation.churn_backtest(inputs.transactions(spark, data_dir))


def churn_return_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on the holdout set whether prior cancellations and returns improve churn prediction."""
    return validation.churn_return_signal(
        inputs.churn_data(spark, data_dir), inputs.load_raw_lines(spark, data_dir)
    )


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual post-cutoff revenue and its prediction from pre-cutoff features."""
    return cast_decimals_to_double(
        predict_customer_value(
            churn.customer_outcomes(inputs.transactions(spark, data_dir))
        )
    )
