"""Tests for the churn classifiers: agreement with an exact reference solution, holdout metrics and persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.comparing import assert_rows_equal
from tillmark.errors import (
    MissingColumnsError,
    MissingInputError,
    OutputExistsError,
    InsufficientTrainingDataError,
)
from tillmark.models import churn as models
from tillmark.models.inputs import compute_input_statistics
from tillmark.operators import outreach
from tillmark.operators.churn import TEST, TRAIN, holdout_split, in_split
from tillmark.runtime import create_local_df
from tillmark.schemas import CHURN_FEATURE_COLUMNS

SMALL_FOREST_SETTINGS = models.ForestSettings(trees=10)


@pytest.fixture(scope="module")
def split(churn_data):
    return holdout_split(churn_data)


@pytest.fixture(scope="module")
def train(split):
    return split.where(in_split(TRAIN))


@pytest.fixture(scope="module")
def holdout(split):
    return split.where(in_split(TEST))


@pytest.fixture(scope="module")
def optimum(train):
    return brute_force.ReferenceLogisticModel(train.toPandas())


@pytest.fixture(scope="module")
def logistic(train):
    return models.fit_logistic(train)


@pytest.fixture(scope="module")
def forest(train):
    return models.fit_random_forest(train)


def test_logistic_coefficients_match_reference_model(spark, logistic, optimum):
    terms_pdf = logistic.odds_ratios(spark).toPandas()
    assert list(terms_pdf.term) == ["intercept", *CHURN_FEATURE_COLUMNS]
    assert terms_pdf.coefficient.to_numpy() == pytest.approx(optimum.terms, abs=1e-3)
    assert terms_pdf.odds_ratio.to_numpy() == pytest.approx(
        np.exp(optimum.terms), rel=1e-3
    )


def test_forest_holdout_auc_is_comparable_to_logistic_baseline(
    forest, holdout, optimum
):
    scored_pdf = forest.score(holdout).toPandas()
    baseline_auc = brute_force.roc_auc(
        optimum.probabilities(scored_pdf), scored_pdf.churn
    )
    assert brute_force.roc_auc(scored_pdf.churn_probability, scored_pdf.churn) > max(
        0.7, baseline_auc - 0.05
    )
    assert scored_pdf.churn_probability.between(0, 1).all()
    assert (scored_pdf.predicted_churn == (scored_pdf.churn_probability > 0.5)).all()


def test_feature_importance_values_and_ranks(spark, logistic, forest, optimum):
    logistic_pdf, forest_pdf = (
        model.feature_importance(spark).toPandas() for model in (logistic, forest)
    )
    importance_by_feature = logistic_pdf.set_index("feature").importance[
        list(CHURN_FEATURE_COLUMNS)
    ]
    assert importance_by_feature.to_numpy() == pytest.approx(
        abs(optimum.terms[1:]), abs=1e-3
    )
    assert forest_pdf.importance.sum() == pytest.approx(1)
    for ranked_pdf in (logistic_pdf, forest_pdf):
        assert list(ranked_pdf.importance_rank) == list(range(1, 8))
        assert ranked_pdf.importance.is_monotonic_decreasing


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_loaded_model_reproduces_scores_on_customer_subset(
    request, spark, customers, tmp_path, kind
):
    model = request.getfixturevalue(kind)
    model.save(spark, str(tmp_path / "model"))
    loaded = models.ChurnModel.load(spark, str(tmp_path / "model"))
    assert (loaded.name, loaded.input_names) == (
        model.name,
        list(CHURN_FEATURE_COLUMNS),
    )
    assert_rows_equal(
        loaded.score(customers.where("frequency = 1")),
        model.score(customers).where("frequency = 1"),
    )


def test_seeded_forest_is_independent_of_partitioning(train, holdout):
    model, repartitioned_model = (
        models.fit_random_forest(df, forest=SMALL_FOREST_SETTINGS)
        for df in (train, train.repartition(3))
    )
    assert_rows_equal(model.score(holdout), repartitioned_model.score(holdout))


def test_train_churn_reports_holdout_metrics_and_refits_best_model_on_all_data(
    spark, churn_data, train, holdout, logistic
):
    stump_settings = models.ForestSettings(trees=1, max_depth=1)
    model, comparison = models.train_churn(churn_data, stump_settings)
    scored_pdf = logistic.score(holdout).toPandas()
    predicted_positives = scored_pdf.predicted_churn.sum()
    actual_positives = scored_pdf.churn.sum()
    true_positives = (scored_pdf.churn & scored_pdf.predicted_churn).sum()

    assert comparison.metrics.where("selected").first().asDict() == pytest.approx(
        {
            "model": "logistic",
            "train_rows": train.count(),
            "test_rows": len(scored_pdf),
            "test_churners": actual_positives,
            "roc_auc": brute_force.roc_auc(
                scored_pdf.churn_probability, scored_pdf.churn
            ),
            "true_positives": true_positives,
            "false_positives": predicted_positives - true_positives,
            "churn_precision": true_positives / predicted_positives,
            "churn_recall": true_positives / actual_positives,
            "churn_f1": 2 * true_positives / (predicted_positives + actual_positives),
            "accuracy": (scored_pdf.churn == scored_pdf.predicted_churn).mean(),
            "selected": True,
        }
    )
    assert_rows_equal(
        comparison.metrics.select("model", "selected"),
        [("logistic", True), ("random_forest", False)],
    )
    assert comparison.reports.count() == 8
    refit_coefficients = model.odds_ratios(spark).toPandas().coefficient.to_numpy()
    assert refit_coefficients == pytest.approx(
        brute_force.ReferenceLogisticModel(churn_data.toPandas()).terms, abs=1e-3
    )


def test_selects_forest_when_churn_is_nonlinear(split):
    nonlinear_df = split.withColumn(
        "churn", col("recency").between(40, 160).cast("int")
    )
    assert (
        models.compare_models(nonlinear_df, SMALL_FOREST_SETTINGS).winner
        == "random_forest"
    )


def test_selects_logistic_model_when_holdout_has_single_class(split):
    single_class_holdout_df = split.withColumn(
        "churn", when(in_split(TEST), 1).otherwise(col("churn"))
    )
    metrics_df = models.compare_models(
        single_class_holdout_df, SMALL_FOREST_SETTINGS
    ).metrics.select("model", "roc_auc", "selected")
    assert_rows_equal(
        metrics_df, [("logistic", None, True), ("random_forest", None, False)]
    )


def test_input_statistics_impute_null_and_non_finite_values(spark):
    order_intervals = [1.0, 2.0, 3.0, 10.0, None, float("inf"), float("nan")]
    features_df = create_local_df(
        spark,
        enumerate(order_intervals),
        "customer_id long, avg_days_between_orders double",
    ).withColumns(
        {name: lit(0.1) for name in CHURN_FEATURE_COLUMNS[1:-1]}
        | {
            "frequency": lit(None).cast("long"),
            "churn": (col("customer_id") < 2).cast("int"),
        }
    )
    stats = compute_input_statistics(features_df)
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5, 2.5])
    stats_by_feature = {
        name: (stats.medians[name], stats.means[name], stats.deviations[name])
        for name in CHURN_FEATURE_COLUMNS
    }
    assert stats_by_feature["avg_days_between_orders"] == pytest.approx(
        (2.5, imputed.mean(), imputed.std())
    )
    assert (stats_by_feature["frequency"], stats_by_feature["monetary"]) == (
        (0, 0, 1),
        (0.1, 0.1, 1),
    )
    assert (stats.active, stats.churned) == (5, 2)


def test_routes_outreach_by_churn_risk_and_customer_value(logistic, customers, optimum):
    routed_pdf = (
        outreach.route_outreach(logistic.score(customers))
        .toPandas()
        .set_index("customer_id")
    )
    ranked_pdf = customers.toPandas().sort_values(
        ["monetary", "customer_id"], ascending=[False, True]
    )
    routed_pdf = routed_pdf.loc[ranked_pdf.customer_id]
    is_high_value = np.arange(len(ranked_pdf)) < len(ranked_pdf) // 5
    is_high_risk = routed_pdf.churn_probability > 0.7
    assert routed_pdf.churn_probability.to_numpy() == pytest.approx(
        optimum.probabilities(ranked_pdf), abs=1e-3
    )
    assert list(routed_pdf.high_value) == list(is_high_value)
    assert list(routed_pdf.route) == list(
        np.where(is_high_risk, np.where(is_high_value, "agent", "automated"), "none")
    )


def test_invalid_inputs_and_paths_raise_descriptive_errors(
    spark, train, logistic, tmp_path
):
    with pytest.raises(InsufficientTrainingDataError, match="both classes"):
        models.fit_logistic(train.where("churn = 1"))
    with pytest.raises(MissingColumnsError, match="total_items"):
        logistic.score(train.drop("total_items"))
    with pytest.raises(MissingInputError, match="churn model"):
        models.ChurnModel.load(spark, str(tmp_path))
    (tmp_path / "notes.txt").touch()
    with pytest.raises(OutputExistsError):
        logistic.save(spark, str(tmp_path))
