"""Tests for recommendations, gateway products, model validation, campaigns and experiments on synthetic data."""

import csv
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests import brute_force, samples
from tests.comparing import assert_rows_equal, arrow_to_rows, run_sql
from tests.restated import REFERENCE_QUERIES
from tests.samples import create_transactions_df, line, create_lines_df
from tillmark.models import validation
from tillmark.operators import gateways
from tillmark.operators.churn import churn_dataset
from tillmark.operators.customers import rule_segments
from tillmark.operators.experiments import experiment_readout
from tillmark.operators.recommendations import product_recommendations
from tillmark.plans import campaigns
from tillmark.runtime import materialize, create_local_df
from tillmark.schemas import TREATMENT_ASSIGNMENTS_SCHEMA, CHURN_FEATURE_COLUMNS

START = datetime(2023, 1, 1)


def run_reference_query(name, data_dir):
    return run_sql(REFERENCE_QUERIES[name].statement, data_dir)


def test_rule_segments_at_threshold_boundaries(spark):
    cases = {
        (0, 1, "1"): "Potential Loyalist",
        (30, 10, "1000"): "Champion",
        (30, 10, "999.995"): "Champion",
        (30, 10, "999.9949"): "Loyal",
        (30, 9, "1000"): "Loyal",
        (31, 10, "1000"): "Loyal",
        (60, 5, "9"): "Loyal",
        (60, 4, "9"): "Potential Loyalist",
        (61, 5, "9"): "Potential Loyalist",
        (90, 1, "9"): "Potential Loyalist",
        (91, 10, "1000"): "At Risk",
        (180, 1, "9"): "At Risk",
        (181, 10, "1000"): "Lost",
    }
    lines = [
        line(
            str(order),
            customer,
            START - timedelta(recency),
            "1" if order else f"{float(spend) - orders + 1:.4f}",
        )
        for customer, (recency, orders, spend) in enumerate(cases)
        for order in range(orders)
    ]
    assert_rows_equal(
        rule_segments(create_transactions_df(spark, lines)).select(
            "customer_id", "segment"
        ),
        enumerate(cases.values()),
    )


def test_recommendations_skip_all_purchased_products(spark):
    codes = [f"P{i:02d}" for i in range(40)]
    baskets = [["TEA", "FREIGHT", *codes[:size]] for size in range(1, 41)]
    lines = [
        line(str(i), 1, None, code=code)
        for i, basket in enumerate(baskets)
        for code in basket
    ]
    lines += [line(None, 2, None, code="TEA"), line(None, 4, None, code="FREIGHT")]
    lines += [line(None, 3, None, code=code) for code in ["TEA", *codes[:35]]]
    assert_rows_equal(
        product_recommendations(create_transactions_df(spark, lines), length=2),
        [
            (2, 1, "P00", 1.0, "TEA"),
            (2, 2, "P01", 39 / 40, "TEA"),
            (3, 1, "P35", 5 / 6, "P34"),
        ],
    )


def test_gateway_metrics_by_product_and_theme(spark):
    lines = [
        line("1", customer, START, code=code)
        for customer in (1, 2)
        for code in ("KIT", "REFILL")
    ]
    lines += [
        line("1", 3, START, code="VASE"),
        line("2", 3, START, code="VASE"),
        line("1", 4, START, code=None),
    ]
    lines += [
        line("3", 1, START + timedelta(30), "10", code="VASE"),
        line("3", 2, START + timedelta(31), "20"),
    ]
    lines += [line("4", 5, START + timedelta(2), code="KIT")]
    purchases_df = gateways.first_purchases(create_transactions_df(spark, lines))
    kit = (3, 2, 2 / 3, 10.0, 2, 1, 0.5, 2.0)
    vase = (1, 0, 0.0, 0.0, 1, 0, 0.0, 0.0)
    refill = (2, 2, 1.0, 15.0, *kit[4:])
    assert_rows_equal(
        gateways.gateway_products(purchases_df),
        [("KIT", *kit), ("REFILL", *refill), ("VASE", *vase)],
    )
    themes = [("KIT", 0, "craft"), ("REFILL", 0, "craft"), ("VASE", 1, "glass")]
    themes_df = create_local_df(
        spark, themes, "stock_code string, theme int, theme_label string"
    )
    assert_rows_equal(
        gateways.gateway_themes(purchases_df, themes_df),
        [(0, "craft", *kit), (1, "glass", *vase)],
    )


def test_pre_cutoff_return_features_improve_churn_prediction(spark):
    rng, lines = random.Random(0), []
    for customer in range(300):
        churned = rng.random() < 0.5
        lines.append(line("1", customer, START + timedelta(customer % 90), "30"))
        if rng.random() < (0.9 if churned else 0.1):
            lines += [line(rng.choice(["C2", "2"]), customer, START, "10", -1)] * 2
        lines.append(
            line(
                "C3" if churned else "3",
                customer,
                START + timedelta(200 + customer % 30),
                "99",
            )
        )
        lines.append(line("C4", customer, None, "99", -1))
    churn_df = materialize(churn_dataset(create_transactions_df(spark, lines)))
    actual = (
        validation.churn_return_signal(churn_df, create_lines_df(spark, lines))
        .toPandas()
        .merge(churn_df.toPandas())
    )
    train, test = (actual[actual.split_name == name] for name in ("train", "test"))

    assert len(actual) == 300 and set(
        zip(actual.cancel_share, actual.return_share)
    ) == {(0, 0), (0.25, 0), (0, 0.25)}
    models = {
        ("churn_probability", "roc_auc"): ("cancel_share", "return_share"),
        ("base_probability", "base_roc_auc"): (),
    }
    for (probability_col, auc_col), extra_features in models.items():
        reference_model = brute_force.ReferenceLogisticModel(
            train, (*CHURN_FEATURE_COLUMNS, *extra_features)
        )
        assert actual[probability_col].to_numpy() == pytest.approx(
            reference_model.probabilities(actual), abs=1e-3
        )
        assert actual[auc_col].to_numpy() == pytest.approx(
            brute_force.roc_auc(test[probability_col], test.churn)
        )
    assert actual.roc_auc[0] > 0.8 > 0.7 > actual.base_roc_auc[0]


def test_backtest_matches_point_in_time_reference(spark, tmp_path):
    ledger = [row for row in samples.messy_ledger_and_feed()[0] if row.invoice_date]
    clean_df = create_transactions_df(spark, ledger)
    backtests = validation.churn_backtest(clean_df).collect()
    sales = clean_df.dropna(subset="invoice_no").collect()
    assert len(backtests) >= 4
    for backtest in backtests:
        cutoff = datetime.fromisoformat(str(backtest.as_of))
        history = [row for row in ledger if row.invoice_date < cutoff]
        data_dir = samples.write_data_dir(tmp_path / str(backtest.as_of), history)
        train, customers = (
            run_reference_query(name, data_dir).to_pandas()
            for name in ("churn_dataset", "customer_features")
        )
        scores = brute_force.ReferenceLogisticModel(train).probabilities(
            customers.assign(recency=(cutoff - customers.last_purchase).dt.days)
        )
        retained_ids = [
            sale.customer_id
            for sale in sales
            if cutoff <= sale.invoice_date < cutoff + timedelta(90)
        ]
        churned = ~customers.customer_id.isin(retained_ids)
        flagged = scores > 0.7
        metrics = (
            brute_force.roc_auc(scores, churned.astype(int)),
            scores.mean(),
            sum(flagged),
            sum(churned[flagged]),
        )
        assert backtest[1:] == pytest.approx(
            (len(train), len(customers), churned.sum(), *metrics), abs=1e-3
        )


def test_backtest_reports_customer_counts_when_model_cannot_be_trained(spark):
    lines = [line(str(day), 1, START + timedelta(day)) for day in range(0, 181, 5)] + [
        line("1", 2, "2023-03-30")
    ]
    assert_rows_equal(
        validation.churn_backtest(create_transactions_df(spark, lines)),
        [(date(2023, 4, 1), 1, 2, 1, *[None] * 4)],
    )
    assert validation.churn_backtest(create_transactions_df(spark, [])).isEmpty()


def test_campaign_matches_reference_queries_and_overwrites_audiences(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    actions_df = campaigns.run_campaign(
        spark, str(data_dir / "invoice_lines.parquet"), str(tmp_path)
    )
    win_back_ids, inactive_vip_ids = (
        set(run_reference_query(name, data_dir)[0].to_pylist())
        for name in ("win_back_list", "vip_silence_alerts")
    )
    frequency_drop_ids = {
        row[0]
        for row in arrow_to_rows(run_reference_query("frequency_drop_alerts", data_dir))
        if row[-1]
    }
    top_recommendations = {
        row[0]: row[2]
        for row in arrow_to_rows(
            run_reference_query("product_recommendations", data_dir)
        )
        if row[1] == 1
    }
    snapshot = max(
        filter(
            None,
            run_reference_query("clean_transactions", data_dir)[
                "invoice_date"
            ].to_pylist(),
        )
    ) + timedelta(1)
    expected = []
    segments, features = (
        run_reference_query(name, data_dir).to_pandas()
        for name in ("rfm_segments", "customer_features")
    )
    for customer in segments.merge(features).itertuples():
        customer_id, tenure = customer.customer_id, snapshot - customer.first_purchase
        campaign = {
            "Loyal Customer": "vip",
            "Potential Loyalist": "upsell",
            "Low Value": "re_engage",
        }.get(customer.segment, "win_back" if customer_id in win_back_ids else "sunset")
        flags = (
            tenure < timedelta(14),
            tenure < timedelta(30) and customer.frequency == 1,
            customer_id in inactive_vip_ids,
            customer_id in frequency_drop_ids,
        )
        expected.append(
            (
                customer_id,
                customer.segment,
                campaign,
                *flags,
                top_recommendations.get(customer_id),
            )
        )
    assert_rows_equal(actions_df.drop("churn_probability", "route"), expected)

    def assert_exported(actions):
        assert len(list(tmp_path.glob("audiences/[a-z]*"))) == 11
        for name in campaigns.AUDIENCES:
            paths = tmp_path.glob(f"audiences/{name}/*.csv")
            files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
            members = [
                row
                for row in actions
                if name in (row.campaign, row.route) or row.asDict().get(name)
            ]
            assert {tuple(rows[0]) for rows in files} == {
                ("customer_id", "churn_probability", "recommended_code")
            }
            assert_rows_equal(
                [
                    (int(customer_id), float(probability), code or None)
                    for rows in files
                    for customer_id, probability, code in rows[1:]
                ],
                [
                    (row.customer_id, row.churn_probability, row.recommended_code)
                    for row in members
                ],
            )

    assert_exported(actions_df.collect())
    vip_df = actions_df.where(col("campaign") == "vip")
    campaigns.export_audiences(vip_df, str(tmp_path / "audiences"))
    assert_exported(vip_df.collect())


def test_experiment_readout_compares_treatment_and_control(spark):
    assignments = [
        (1, True),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (5, True),
        (6, True),
        (6, False),
        (7, None),
    ]
    segments_df = create_local_df(
        spark,
        [(n, "Loyal") for n in (1, 2, 3, 4, 6, 7, 8)],
        "customer_id long, segment string",
    )
    post_period_df = create_transactions_df(
        spark,
        [
            line("1", n, None, price)
            for n, price in [(1, "10"), (2, "16"), (3, "8"), (8, "99")]
        ],
    )
    readout_df = experiment_readout(
        create_local_df(spark, assignments, TREATMENT_ASSIGNMENTS_SCHEMA),
        segments_df,
        post_period_df,
    )
    assert_rows_equal(
        readout_df.where("segment = 'Loyal'").drop("segment"),
        [
            ("revenue", 2, 2, 13.0, 4.0, 9.0, 5.0, -0.8, 18.8),
            ("retained", 2, 2, 1.0, 0.5, 0.5, 0.5, -0.48, 1.48),
        ],
    )
    assert_rows_equal(
        readout_df.where("segment = 'All'").select("treated", "controls"), [(3, 2)] * 2
    )
