"""Tests for the customer value, revenue forecast and product theme models on held-out or synthetic data."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring_index, when

from tests.comparing import assert_rows_equal
from tests.samples import create_transactions_df, line
from tillmark.models import forecast, themes, value
from tillmark.operators.churn import customer_outcomes
from tillmark.operators.features import customer_features
from tillmark.runtime import materialize, create_local_df

MONDAY = date(2023, 1, 2)
WEEKDAY_FACTORS = [1.0, 1.2, 1.1, 1.5, 0.9, 0.0, 0.4]
CATEGORIES = {
    "kitchen": (["copper", "enamel", "steel"], ["whisk", "ladle", "salt mill", "pan"]),
    "garden": (["willow", "clay", "zinc"], ["planter", "trowel", "seed box", "hose"]),
    "toys": (["plush", "tin", "balsa"], ["otter", "kite", "spinning top", "boat"]),
}


@pytest.fixture(scope="module")
def outcomes(transactions):
    return materialize(customer_outcomes(transactions))


@pytest.fixture(scope="module")
def values(outcomes):
    return value.predict_customer_value(outcomes).toPandas()


def test_value_model_beats_mean_baseline_and_identifies_top_customers(values):
    train, test = (values[values.split_name == name] for name in ("train", "test"))
    actual = test.future_revenue.astype(float)
    top_quintile = test.predicted_revenue.nlargest(len(test) // 5).index
    assert (
        np.isfinite(values.predicted_revenue).all()
        and (values.predicted_revenue >= 0).all()
    )
    assert (
        abs(actual - test.predicted_revenue).mean()
        < abs(actual - float(train.future_revenue.mean())).mean()
    )
    assert actual[top_quintile].sum() > 0.6 * actual.sum()


def test_predicted_top_quintile_is_comparable_to_past_spend_baseline(outcomes, values):
    test = values[values.split_name == "test"].merge(
        outcomes.select("customer_id", "monetary").toPandas()
    )
    model_revenue, baseline_revenue = (
        float(
            test.future_revenue[
                test[column].astype(float).nlargest(len(test) // 5).index
            ].sum()
        )
        for column in ("predicted_revenue", "monetary")
    )
    assert len(test) >= 200 and model_revenue >= 0.8 * baseline_revenue


def test_held_out_revenue_does_not_leak_into_predictions(outcomes, values):
    is_held_out = col("customer_id") >= int(
        values[values.split_name == "test"].customer_id.min()
    )
    perturbed = outcomes.withColumn(
        "future_revenue", when(is_held_out, 10**6).otherwise(col("future_revenue"))
    )
    predictions = value.predict_customer_value(perturbed).select(
        "customer_id", "predicted_revenue"
    )
    assert_rows_equal(predictions, zip(values.customer_id, values.predicted_revenue))


@pytest.mark.parametrize("spend", [0.0, 25.0])
def test_value_model_predicts_constant_target(outcomes, spend):
    constant_df = outcomes.withColumn("future_revenue", lit(spend))
    assert_rows_equal(
        value.fit_value_model(constant_df)
        .predict(constant_df)
        .select("predicted_revenue")
        .distinct(),
        [(spend,)],
    )


def history(spark, revenue_by_segment):
    rows = [
        (segment, MONDAY + timedelta(day), float(revenue))
        for segment, revenues in revenue_by_segment.items()
        for day, revenue in enumerate(revenues)
        if revenue
    ]
    return create_local_df(
        spark, rows, "segment string, sales_date date, revenue double"
    )


def test_forecast_tracks_weekly_seasonality_and_level_shifts_on_held_out_days(spark):
    days, horizon = 308, 28
    seasonality = np.resize(WEEKDAY_FACTORS, days)
    noise = np.random.default_rng(0).normal(1, 0.15, (2, days))
    revenues = {
        "steady": 100 * seasonality * noise[0],
        "growing": np.geomspace(20, 300, days) * seasonality * noise[1],
    }
    train_df = history(
        spark, {segment: series[:-horizon] for segment, series in revenues.items()}
    )
    forecasts = dict(
        list(
            forecast.forecast_revenue(train_df)
            .toPandas()
            .sort_values("days_ahead")
            .groupby("segment")
        )
    )

    for segment, rows in forecasts.items():
        actual = revenues[segment][-horizon:]
        assert list(rows.forecast_date) == [
            MONDAY + timedelta(day) for day in range(days - horizon, days)
        ]
        assert abs(rows.forecast_revenue - actual).sum() < 0.25 * actual.sum()
        assert (rows.upper_revenue[actual == 0] == 0).all()
    steady = forecasts["steady"]
    actual = revenues["steady"][-horizon:]
    seasonal_naive = np.resize(revenues["steady"][-horizon - 7 : -horizon], horizon)
    assert (
        abs(steady.forecast_revenue - actual).mean()
        < abs(seasonal_naive - actual).mean()
    )
    assert (steady.backtest_mae < steady.naive_mae).all()
    assert (
        (steady.lower_revenue <= actual) & (actual <= steady.upper_revenue)
    ).mean() >= 0.7
    assert forecasts["growing"].half_life_days.max() < steady.half_life_days.min()


def test_revenue_is_attributed_to_segment_as_of_month_start(spark):
    lines = [
        *[line(str(day), 1, f"2023-01-{day}", "50") for day in (20, 25, 30)],
        line("1", 2, "2023-01-20", "1"),
        *[line("2", customer, "2023-03-09", "7") for customer in (1, 2, 3)],
        line(None, 4, "2023-03-09", "2"),
    ]
    march_revenue = forecast.segment_daily_revenue(
        create_transactions_df(spark, lines)
    ).where("month(sales_date) = 3")
    assert_rows_equal(
        march_revenue.drop("sales_date"),
        [("Loyal Customer", 7), ("At Risk/Lost", 7), ("New", 9)],
    )


def test_forecast_beats_seasonal_naive_baseline_on_generated_ledger(transactions):
    daily_revenue = materialize(forecast.segment_daily_revenue(transactions))
    revenues = {
        (row.segment, row.sales_date): float(row.revenue)
        for row in daily_revenue.collect()
    }
    errors, naive_errors = [], []
    for row in forecast.forecast_revenue(
        daily_revenue.where("sales_date < '2024-02-01'")
    ).collect():
        actual = revenues.get((row.segment, row.forecast_date), 0)
        same_weekday = row.forecast_date - timedelta(weeks=(row.days_ahead + 6) // 7)
        errors.append(abs(row.forecast_revenue - actual))
        naive_errors.append(abs(revenues.get((row.segment, same_weekday), 0) - actual))
    assert len(errors) == 5 * 28
    assert sum(errors) < sum(naive_errors)


def test_short_history_forecast_has_no_prediction_interval(spark):
    forecast_df = forecast.forecast_revenue(history(spark, {"new": [40]}), horizon=2)
    assert_rows_equal(
        forecast_df.select(
            "days_ahead", "forecast_revenue", "lower_revenue", "backtest_mae"
        ),
        [(1, 40.0, None, None), (2, 40.0, None, None)],
    )
    assert forecast.forecast_revenue(history(spark, {})).isEmpty()


@pytest.fixture(scope="module")
def shop(spark):
    """Return transactions for three categories that share colour words, each sold to one customer.

    Descriptions include noise such as free-text notes, nulls and unusual product names.
    """
    rng, lines = random.Random(4), []
    for customer, (category, (materials, product_types)) in enumerate(
        CATEGORIES.items()
    ):
        for index, words in enumerate(
            itertools.product(materials, product_types, ["red", "teal", "sand", "plum"])
        ):
            name = " ".join(words)
            for variant, text in enumerate(
                [name.upper(), name.title() + ",", rng.choice([None, "call me " * 900])]
            ):
                lines.append(
                    line(
                        str(variant),
                        customer,
                        "2023-01-02",
                        code=f"{category} {index}",
                        description=text,
                    )
                )
    lines += [line("9", 0, "2023-01-02", "6", code="odd 1", description=None)]
    lines += [
        line("9", 0, "2023-01-02", "10", code="odd 2", description="unheard-of 42")
    ]
    lines += [
        line("9", customer, "2023-01-02", "432", code="odd 1", description=None)
        for customer in (1, 8)
    ]
    lines += [line("9", 9, "2023-01-02", code=None)]
    return materialize(create_transactions_df(spark, lines))


@pytest.fixture(scope="module")
def catalogue(shop):
    return materialize(themes.product_themes(shop, themes=3))


def test_themes_recover_and_label_known_categories(catalogue):
    theme_counts = catalogue.groupBy(
        substring_index("stock_code", " ", 1), "theme", "theme_label"
    ).count()
    assert_rows_equal(
        theme_counts,
        [
            ("toys", 0, "balsa, plush, tin", 48),
            ("garden", 1, "clay, willow, zinc", 48),
            ("kitchen", 2, "copper, enamel, steel", 48),
            ("odd", -1, "uncategorised", 2),
        ],
    )


def test_theme_preferences_are_added_to_customer_features(shop, catalogue):
    enriched = themes.with_theme_preferences(
        customer_features(shop), themes.theme_preferences(shop, catalogue)
    )
    assert_rows_equal(
        enriched.select(
            "customer_id", "favourite_theme", "favourite_theme_share", "themes_bought"
        ),
        [
            (0, 2, 0.9, 1),
            (1, 1, 0.25, 1),
            (2, 0, 1.0, 1),
            (8, None, None, 0),
            (9, None, None, 0),
        ],
    )


def test_every_product_is_categorised_with_a_large_vocabulary(spark):
    names = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqr", repeat=3)
    ]
    materials = ["copper", "willow", "velvet", "marble", "bamboo", "canvas"]
    lines = [
        line(
            "1",
            1,
            None,
            code=f"{index % 6} {index} {variant}",
            description=f"{name} {materials[index % 6] * variant}",
        )
        for index, name in enumerate(names)
        for variant in (0, 1)
    ]
    assert len(names) > 5000
    themes_df = themes.product_themes(create_transactions_df(spark, lines), themes=6)
    theme_counts = themes_df.groupBy(
        substring_index("stock_code", " ", 1), "theme"
    ).count()
    assert_rows_equal(
        theme_counts.select("theme", "count"),
        [(theme, len(lines) // 6) for theme in range(6)],
    )


def test_catalogue_without_shared_words_has_no_themes(small_shop):
    assert_rows_equal(
        themes.product_themes(small_shop),
        [(code, -1, "uncategorised") for code in "ABC"],
    )
