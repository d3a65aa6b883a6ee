"""Contract tests (columns, unique key and an invariant) for built-in analyses that plain SQL cannot express."""

import importlib
import inspect
import pkgutil
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

import tillmark.queries
from tests import brute_force
from tests.comparing import run_sql
from tests.restated import REFERENCE_QUERIES

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        tillmark.queries.__path__, "tillmark.queries."
    )
    if not module_info.name.endswith((".inputs", ".plain_sql"))
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and name not in REFERENCE_QUERIES
}
INVOICE_LINE_COLUMNS = "invoice_no stock_code description quantity invoice_date unit_price customer_id country"
ROUTES = ["none", "agent", "automated"]
MEASURES = ["recency", "frequency", "monetary"]
FEATURES = """last_purchase first_purchase frequency monetary total_items avg_order_value recency customer_lifetime_days
    avg_days_between_orders"""


class QueryContract(NamedTuple):
    """Expected columns and invariant for a query result.

    ``columns`` lists the column names, with key columns suffixed by ``*``. ``law`` checks the
    invariant, given the result and a function that looks up other query results by name.
    """

    columns: str
    law: Callable[[pd.DataFrame, Callable[[str], pd.DataFrame]], bool]


def matches_within_tolerance(rows, reference, key, columns, tolerance=1e-9):
    """Return whether both tables have the same keys and their ``columns`` match within the relative ``tolerance``."""
    actual, expected = (
        table.sort_values(key, ignore_index=True) for table in (rows, reference)
    )
    same_keys = actual[key].equals(expected[key])
    return same_keys and np.allclose(
        actual[columns], expected[columns], tolerance, equal_nan=True
    )


def fit_reference_model(of, split_names="train test"):
    """Fit the reference logistic regression on the customers in the space-separated ``split_names``."""
    customers = of("churn_dataset").merge(of("churn_model_inputs"))
    return brute_force.ReferenceLogisticModel(
        customers[customers.split_name.isin(split_names.split())]
    )


def scores_match_model(rows, model, customers):
    """Return whether ``rows`` contain the churn probabilities that ``model`` predicts for all ``customers``."""
    expected = customers.assign(churn_probability=model.probabilities(customers))
    return matches_within_tolerance(
        rows, expected, "customer_id", "churn_probability", 1e-3
    )


def lists_sizes(rows, of, count):
    """Return whether ``rows`` list ``count`` tables, with row counts matching the reference SQL where it exists."""
    row_counts = dict(zip(rows.iloc[:, 0], rows.iloc[:, 2]))
    return len(row_counts) == count and all(
        n == len(of(name))
        for name, n in row_counts.items()
        if name in REFERENCE_QUERIES
    )


def sales(lines):
    """Filter raw ``lines`` to valid sales and deduplicate them."""
    is_cancelled = lines.invoice_no.fillna("").str.startswith(("C", "c"))
    is_sale = (
        lines.customer_id.notna()
        & (lines.quantity > 0)
        & (lines.unit_price > 0)
        & ~is_cancelled
    )
    return lines.loc[is_sale, INVOICE_LINE_COLUMNS.split()].drop_duplicates()


def winner(of):
    return of("churn_model_training").query("selected").model.item()


QUERY_CONTRACTS = {
    "workbook_ingest": QueryContract(
        f"file_name* sheet_row* {INVOICE_LINE_COLUMNS}",
        lambda rows, of: len(rows)
        == of("workbook_validation").query("status == 'ok'").data_rows.sum(),
    ),
    "workbook_validation": QueryContract(
        "file_name* status data_rows first_bad_row",
        lambda rows, of: rows.first_bad_row.notna().equals(rows.status == "bad_value"),
    ),
    "csv_ingest": QueryContract(
        f"file_name {INVOICE_LINE_COLUMNS}",
        lambda rows, of: not rows.isin(["", "InvoiceNo"]).any(axis=None),
    ),
    "csv_rejected_records": QueryContract(
        "file_name* record_no* reason record",
        lambda rows, of: rows.reason.str.fullmatch("wrong_field_count|bad_.+").all(),
    ),
    "approx_rfm_segments": QueryContract(
        "customer_id* recency frequency monetary r_score f_score m_score rfm_score segment",
        lambda rows, of: len(rows.merge(of("rfm_segments")))
        >= 0.9 * len(of("rfm_segments")),
    ),
    "approx_monthly_activity": QueryContract(
        "sales_month* revenue approx_orders approx_customers approx_customers_to_date",
        lambda rows, of: np.isclose(
            rows.approx_customers_to_date.max(),
            of("cohort_sizes").cohort_size.sum(),
            0.05,
        ),
    ),
    "approx_product_reach": QueryContract(
        "stock_code* revenue total_qty approx_buyers approx_invoices",
        lambda rows, of: matches_within_tolerance(
            rows,
            of("clean_transactions")
            .groupby("stock_code")
            .customer_id.nunique()
            .reset_index(name="approx_buyers"),
            "stock_code",
            "approx_buyers",
            0.05,
        ),
    ),
    "segment_revenue_forecast": QueryContract(
        """segment* forecast_date* days_ahead forecast_revenue lower_revenue upper_revenue half_life_days backtest_mae
        naive_mae""",
        lambda rows, of: rows.eval(
            "0 <= lower_revenue <= forecast_revenue <= upper_revenue"
        ).all(),
    ),
    "product_themes": QueryContract(
        "stock_code* theme theme_label",
        lambda rows, of: set(rows.stock_code)
        == set(of("clean_transactions").stock_code.dropna()),
    ),
    "customer_theme_features": QueryContract(
        f"customer_id* {FEATURES} favourite_theme favourite_theme_label favourite_theme_share themes_bought",
        lambda rows, of: rows.themes_bought.sum()
        == len(
            of("clean_transactions")
            .merge(of("product_themes").query("theme >= 0"))
            .merge(rows.customer_id)
            .drop_duplicates(["customer_id", "theme"])
        ),
    ),
    "kmeans_fit": QueryContract(
        "customer_id* cluster squared_distance",
        lambda rows, of: np.isclose(
            rows.squared_distance.sum(),
            of("cluster_sweep").query("k == 4").inertia.item(),
        ),
    ),
    "cluster_sweep": QueryContract(
        "k* customers inertia silhouette",
        lambda rows, of: list(rows.sort_values("inertia").k) == [7, 6, 5, 4, 3, 2],
    ),
    "customer_clusters": QueryContract(
        "customer_id* segment cluster k silhouette",
        lambda rows, of: np.allclose(
            rows.silhouette, of("cluster_sweep").query("k < 7").silhouette.max()
        ),
    ),
    "segment_silhouette": QueryContract(
        "segment* customers mean_silhouette",
        lambda rows, of: rows.customers.sum() == 2 * len(of("rfm_segments"))
        and all(rows.mean_silhouette.abs() <= 1),
    ),
    "cluster_profile": QueryContract(
        """cluster* customers avg_recency avg_frequency avg_monetary avg_order_value total_revenue pct_customers
        pct_revenue""",
        lambda rows, of: dict(zip(rows.cluster, rows.customers))
        == Counter(of("customer_clusters").cluster),
    ),
    "cluster_histograms": QueryContract(
        "cluster* measure* bin_no* bin_start bin_end customers",
        lambda rows, of: list(rows.groupby("measure").customers.sum())
        == [len(of("customer_features"))] * 6,
    ),
    "cluster_box_stats": QueryContract(
        "cluster* measure* customers min_value q1 median_value q3 max_value lower_whisker upper_whisker",
        lambda rows, of: rows.eval(
            "min_value <= q1 <= median_value <= q3 <= max_value"
        ).all(),
    ),
    "segment_cluster_overlap": QueryContract(
        "segment* cluster* customers segment_customers cluster_customers share_of_segment share_of_cluster",
        lambda rows, of: np.allclose(rows.groupby("segment").share_of_segment.sum(), 1),
    ),
    "churn_logistic_fit": QueryContract(
        "term* coefficient odds_ratio",
        lambda rows, of: np.allclose(
            rows.coefficient, fit_reference_model(of, "train").terms, atol=1e-3
        ),
    ),
    "churn_forest_fit": QueryContract(
        "customer_id* churn churn_probability predicted_churn",
        lambda rows, of: matches_within_tolerance(
            rows,
            of("churn_model_inputs").query("split_name == 'test'"),
            "customer_id",
            "churn",
        )
        and rows.eval("predicted_churn == (churn_probability > 0.5)").all(),
    ),
    "churn_model_training": QueryContract(
        """model* train_rows test_rows test_churners roc_auc true_positives false_positives churn_precision churn_recall
        churn_f1 accuracy selected""",
        lambda rows, of: rows.query("selected").roc_auc.item() == rows.roc_auc.max(),
    ),
    "feature_importance": QueryContract(
        "feature* model importance importance_rank",
        lambda rows, of: list(rows.model) == [winner(of)] * 7,
    ),
    "churn_scoring": QueryContract(
        "customer_id* recency frequency monetary model churn_probability predicted_churn",
        lambda rows, of: set(rows.model) == {winner(of)}
        and matches_within_tolerance(
            rows, of("customer_features"), "customer_id", MEASURES
        ),
    ),
    "churn_backtest": QueryContract(
        """as_of* train_customers scored_customers churned_customers roc_auc mean_probability flagged_customers
        flagged_churners""",
        lambda rows, of: all(
            rows.eval(
                "flagged_churners <= churned_customers <= scored_customers >= train_customers"
            )
        ),
    ),
    "churn_return_signal": QueryContract(
        """customer_id* split_name churn cancel_share return_share churn_probability base_probability roc_auc
        base_roc_auc""",
        lambda rows, of: scores_match_model(
            rows.assign(churn_probability=rows.base_probability),
            fit_reference_model(of, "train"),
            of("churn_dataset"),
        ),
    ),
    "customer_value_model": QueryContract(
        "customer_id* split_name future_revenue predicted_revenue",
        lambda rows, of: all(rows.predicted_revenue >= 0)
        and len(rows.merge(of("churn_model_inputs"))) == len(of("churn_dataset")),
    ),
    "churn_outreach_routing": QueryContract(
        "customer_id* monetary high_value churn_probability route",
        lambda rows, of: scores_match_model(
            rows, fit_reference_model(of), of("customer_features")
        )
        and rows.high_value.sum() == len(rows) // 5
        and all(
            rows.route
            == np.select(
                [rows.churn_probability <= 0.7, rows.high_value], ROUTES[:2], ROUTES[2]
            )
        ),
    ),
    "retention_campaign_run": QueryContract(
        """customer_id* segment campaign churn_probability route welcome second_purchase_offer vip_alert drop_alert
        recommended_code""",
        lambda rows, of: len(
            rows.merge(of("churn_outreach_routing"), "outer", ["customer_id", "route"])
        )
        == len(rows),
    ),
    "customer_analytics_run": QueryContract(
        "clean_lines revenue customers cohort_rows churn_rows churned_customers best_k silhouette best_model roc_auc",
        lambda rows, of: rows.clean_lines.item() == len(sales(of("workbook_ingest"))),
    ),
    "customer_analytics_resume": QueryContract(
        "table_name* stage_no saved_rows attempt",
        lambda rows, of: lists_sizes(rows, of, 7)
        and list(rows.attempt) == [1, 1, 1, 2, 2, 2, 2],
    ),
    "sql_analysis_suite": QueryContract(
        "analysis* analysis_no result_rows control_total",
        partial(lists_sizes, count=12),
    ),
    "dashboard_refresh": QueryContract(
        "panel* tab result_rows", partial(lists_sizes, count=15)
    ),
    "exploratory_report": QueryContract(
        "report* section result_rows control_total", partial(lists_sizes, count=13)
    ),
    "stream_workbook_ingest": QueryContract(
        f"{INVOICE_LINE_COLUMNS} revenue",
        lambda rows, of: len(rows)
        == len(rows.merge(sales(of("workbook_ingest")), how="outer")),
    ),
    "stream_churn_scoring": QueryContract(
        "customer_id* recency frequency monetary churn_probability flagged",
        lambda rows, of: scores_match_model(
            rows, fit_reference_model(of), of("customer_features_upsert")
        ),
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, data_root):
    """Yield a function that returns the result of an analysis by name.

    Results come from the reference SQL where it exists; the other analyses run in a thread pool.
    """
    folder = str(data_root / "sf0.001")
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, folder).toPandas(), QUERIES[name]
            )
            for name in QUERIES
        }

        @cache
        def get_result(name):
            return (
                futures[name].result()
                if name in futures
                else run_sql(REFERENCE_QUERIES[name].statement, folder).to_pandas()
            )

        yield get_result
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_analysis_satisfies_contract(result_of, name):
    rows, (columns, invariant) = result_of(name), QUERY_CONTRACTS[name]
    key_columns = [
        column.removesuffix("*") for column in columns.split() if column.endswith("*")
    ]
    assert list(rows.columns) == columns.replace("*", "").split()
    assert len(rows) and not (key_columns and rows.duplicated(key_columns).any())
    assert invariant(rows, result_of)
