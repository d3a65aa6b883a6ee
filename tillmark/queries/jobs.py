"""End-to-end jobs, each returning a summary of its output tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import reports
from tillmark.plans.analysis import analysis_summary, run_analysis, stage_report
from tillmark.queries import inputs
from tillmark.queries.inputs import (
    get_output_tables,
    cast_decimals_to_double,
    table_path,
)
from tillmark.sources.tables import TableFolder


def customer_analytics_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the spreadsheet exports, producing seven tables and a churn model."""
    tables = get_output_tables(spark, output)
    run_analysis(
        spark, table_path(data_dir, "invoice_workbooks"), tables.root, "workbooks"
    )
    return cast_decimals_to_double(analysis_summary(tables))


def customer_analytics_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline through RFM segmentation, then resume in a second run that reuses completed stages."""
    tables = get_output_tables(spark, output)
    source_path = table_path(data_dir, "invoice_lines")
    run_analysis(spark, source_path, tables.root, "lines", until="rfm_segments")
    return stage_report(
        tables, run_analysis(spark, source_path, tables.root, "lines", resume=True)
    )


def sql_analysis_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cleaned lines, register them as a SQL view and run the twelve standard analyses."""
    tables = get_output_tables(spark, output)
    tables.write("clean_transactions", inputs.transactions(spark, data_dir))
    return cast_decimals_to_double(
        reports.run_standard_analyses(
            tables, TableFolder(spark, tables.path("analyses"))
        )
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every dashboard panel from the analysis in ``output``, running any incomplete stages first."""
    tables = get_output_tables(spark, output)
    run_analysis(
        spark, table_path(data_dir, "invoice_lines"), tables.root, "lines", resume=True
    )
    return reports.refresh_dashboard(
        tables, TableFolder(spark, tables.path("dashboard"))
    )


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw ledger: data quality, distributions, trends, revenue concentration and customers."""
    source_path = table_path(data_dir, "invoice_lines")
    return cast_decimals_to_double(
        reports.profile_ledger(
            spark, source_path, get_output_tables(spark, output).root
        )
    )
