"""Tests for the physical plan properties that keep the analyses fast on a large ledger."""

import re
from types import SimpleNamespace

import pytest

from tillmark.queries import (
    churn,
    cohorts,
    customers,
    distributions,
    ledger,
    outreach,
    products,
    revenue,
)
from tillmark.runtime import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(analysis) -> str:
        analysis(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis",
    [
        ledger.cleaning_audit,
        revenue.country_revenue,
        revenue.daily_activity,
        customers.rule_segments,
        products.top_products,
        cohorts.second_purchase_conversion,
        distributions.line_histograms,
        churn.churn_profile,
        outreach.frequency_drop_alerts,
    ],
)
def test_line_level_plans_have_no_cross_joins_or_python_udfs(plan_of, analysis):
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan_of(analysis))


def test_cleaning_and_cutoff_filters_are_pushed_down(plan_of):
    pushed_filters = re.findall("PushedFilters: (.*)", plan_of(churn.churn_profile))
    assert all(
        "GreaterThan(quantity,0)" in filters and "IsNotNull(customer_id)" in filters
        for filters in pushed_filters
    )
    assert any("LessThan(invoice_date" in filters for filters in pushed_filters)
    assert any(
        "GreaterThanOrEqual(invoice_date" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "analysis",
    [
        cohorts.retention_curve,
        customers.repeat_customers,
        outreach.frequency_drop_alerts,
    ],
)
def test_duplicate_insensitive_analyses_skip_deduplication_and_prune_wide_columns(
    plan_of, analysis
):
    schemas = re.findall("ReadSchema: (.*)", plan_of(analysis))
    assert schemas and not any("description" in schema for schema in schemas)


@pytest.mark.parametrize("analysis", [revenue.kpi_summary, revenue.monthly_revenue])
def test_lines_are_aggregated_to_orders_before_distinct_count_expand(plan_of, analysis):
    operators = re.findall(
        r"^\(\d+\) (Expand)|(partial_sum)", plan_of(analysis), re.MULTILINE
    )
    assert operators.index(("", "partial_sum")) < operators.index(("Expand", ""))


def test_global_customer_ranking_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of(customers.pareto_curve)


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dir = conf.get(CHECKPOINT_DIR_KEY)
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        ),
    )


def test_cluster_scratch_storage_uses_checkpoint_dir_or_raises():
    configured_session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(configured_session, "output").startswith(
        "hdfs:///shared/output-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session({}))
