"""Tests that report jobs reuse intermediate results and match standalone operator output. All data is synthetic."""

import re

import pytest

from tests import samples
from tests.comparing import assert_matches_sql
from tests.executed import executed_plans, extract_final_plan
from tests.restated import REFERENCE_QUERIES
from tests.samples import line
from tillmark.operators import customers, features, quality, revenue, timeseries
from tillmark.plans import reports
from tillmark.queries import inputs, jobs
from tillmark.runtime import materialize

# An invoice number shared by two countries and two customers, and a purchase total that overflows the line amount type.
SPLIT_INVOICE = [
    line("Z", customer_id, "2023-07-01", country=country)
    for customer_id in (7, 807)
    for country in ("UK", "FR", None)
]
HUGE_PURCHASE = [
    line("H", 1, "2023-03-01", "9999999999.9999", 2**31 - 1, code=str(code))
    for code in range(60)
]

LEDGERS = {
    "odd": samples.messy_ledger_and_feed()[0]
    + SPLIT_INVOICE
    + [samples.Line(*[None] * 8)] * 2,
    "extreme": samples.extreme_value_lines() + HUGE_PURCHASE,
    "empty": [],
}


@pytest.fixture(params=LEDGERS)
def folder(request, tmp_path):
    return samples.write_data_dir(tmp_path / "data", LEDGERS[request.param])


def count_line_scans(plans: list[str]) -> int:
    """Count the Parquet scans in plans that read raw or cleaned invoice lines."""
    final_plans = [
        extract_final_plan(plan)
        for plan in plans
        if re.search("Location: .*(lines|clean_transactions)[^/]*]", plan)
    ]
    return sum(plan.count("Scan parquet") for plan in final_plans)


@pytest.fixture(autouse=True)
def whole_paths_in_plans(spark):
    config_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(config_key, "2000")
    yield
    spark.conf.unset(config_key)


def assert_saved_tables_match_sql(spark, output_dir, data_dir, count):
    assert len(tables := list(output_dir.iterdir())) == count
    for table in tables:
        assert_matches_sql(
            inputs.cast_decimals_to_double(spark.read.parquet(str(table))),
            REFERENCE_QUERIES[table.name].statement,
            data_dir,
        )


def assert_saved_dtypes_match(lines_df, output_dir, *operators):
    for operator in operators:
        assert (
            lines_df.sparkSession.read.parquet(
                str(output_dir / operator.__name__)
            ).dtypes
            == operator(lines_df).dtypes
        )


def test_exploratory_report_writes_thirteen_tables_in_at_most_six_scans(
    spark, folder, tmp_path, small_shop
):
    output_dir = tmp_path / "profile"
    with executed_plans(spark) as plans:
        jobs.exploratory_report(spark, folder, str(output_dir))
    assert_saved_tables_match_sql(spark, output_dir, folder, 13)
    assert_saved_dtypes_match(
        inputs.load_raw_lines(spark, folder), output_dir, quality.cleaning_audit
    )
    assert_saved_dtypes_match(
        small_shop,
        output_dir,
        timeseries.monthly_revenue_series,
        timeseries.daily_activity,
    )
    assert_saved_dtypes_match(
        small_shop, output_dir, revenue.top_countries_by_revenue, customers.pareto_curve
    )
    assert 0 < count_line_scans(plans) <= 6


def test_sql_analysis_suite_writes_twelve_tables_in_at_most_five_scans(
    spark, folder, tmp_path, small_shop
):
    with executed_plans(spark) as plans:
        jobs.sql_analysis_suite(spark, folder, str(tmp_path))
    assert_saved_tables_match_sql(spark, tmp_path / "analyses", folder, 12)
    assert_saved_dtypes_match(
        small_shop, tmp_path / "analyses", *reports.STANDARD_ANALYSES
    )
    assert count_line_scans(plans) <= 5
    # Spark drops the scans of an empty table from its final plans.
    assert count_line_scans(plans) > 0 or inputs.load_raw_lines(spark, folder).isEmpty()


def test_audit_of_cleaned_ledger_shuffles_only_invalid_lines(
    spark, tmp_path, small_shop, capsys
):
    raw_df = inputs.load_raw_lines(
        spark, samples.write_data_dir(tmp_path, samples.SMALL_SHOP * 2)
    )
    cleaned = quality.Cleaned(
        raw_df.count(), materialize(features.purchase_totals(small_shop))
    )
    audit_df = quality.cleaning_audit(raw_df, cleaned=cleaned)
    audit_df.explain()
    assert (
        "Filter "
        in capsys.readouterr().out.partition("Exchange hashpartitioning(_key")[2]
    )
    assert audit_df.collect() == quality.cleaning_audit(raw_df).collect()
