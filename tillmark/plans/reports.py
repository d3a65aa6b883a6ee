"""Reporting jobs that write the standard analyses, dashboard tables and data profile."""

from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillmark.errors import MissingInputError
from tillmark.operators import (
    churn,
    cleaning,
    clusters,
    cohorts,
    customers,
    distributions,
    features,
    products,
    quality,
    revenue,
    rfm,
    timeseries,
)
from tillmark.plans.progress import require_consistent_run
from tillmark.runtime import materialize, run_concurrently, create_local_df
from tillmark.schemas import EXPORT_COLUMN_MAPPING, INVOICE_LINES_SCHEMA
from tillmark.sources.storage import scratch_table
from tillmark.sources.tables import TableFolder, read_table

TRANSACTIONS_VIEW = "transactions"

STANDARD_ANALYSES = (
    revenue.revenue_summary,
    revenue.monthly_revenue,
    revenue.country_revenue,
    customers.top_customers,
    customers.repeat_customers,
    products.top_products,
    products.frequent_products,
    customers.customer_ranking,
    revenue.hourly_pattern,
    cohorts.cohort_sizes,
    customers.revenue_quintiles,
    customers.rule_segments,
)

TableBuilders = dict[str, Callable[[], DataFrame]]


def _make_table_builders(
    df: DataFrame, *operators: Callable[..., DataFrame], **shared_kwargs: object
) -> TableBuilders:
    """Map each operator's name to a builder that calls it with ``df`` and ``shared_kwargs``."""
    return {
        operator.__name__: partial(operator, df, **shared_kwargs)
        for operator in operators
    }


def _write_tables(
    output_store: TableFolder, builders: TableBuilders, totalled: tuple[str, ...] = ()
) -> dict[str, tuple[int, Decimal | None]]:
    """Write the tables concurrently; return each one's row count and the sum of its first ``totalled`` column."""

    def write_table(name: str) -> tuple[int, Decimal | None]:
        saved_table = output_store.write(name, builders[name]())
        control_total = next(
            (F.sum(column) for column in totalled if column in saved_table.columns),
            lit(None),
        )
        return tuple(saved_table.agg(count("*"), control_total).first())

    return run_concurrently(
        output_store.spark, {name: partial(write_table, name) for name in builders}
    )


def _merge_builders(groups: Mapping[str, TableBuilders]) -> TableBuilders:
    return {
        name: builder for group in groups.values() for name, builder in group.items()
    }


def register_transactions(
    transactions: DataFrame, use_export_headers: bool = False
) -> DataFrame:
    """Register clean transactions as the ``transactions`` temp view for ad hoc SQL and return the view.

    With ``use_export_headers``, columns are renamed to match the export headers, such as ``InvoiceNo``.
    """
    if use_export_headers:
        column_mapping = {
            column: header for header, column in EXPORT_COLUMN_MAPPING.items()
        }
        transactions = transactions.withColumnsRenamed(column_mapping)
    transactions.createOrReplaceTempView(TRANSACTIONS_VIEW)
    return transactions.sparkSession.table(TRANSACTIONS_VIEW)


def run_standard_analyses(
    analysis_store: TableFolder, output_store: TableFolder
) -> DataFrame:
    """Register the saved clean transactions as a temp view and write the twelve standard analyses from it.

    The view's files are listed once, so all results reflect the same version of the table. Returns
    one row per analysis with its row count and revenue control total.
    """
    view = register_transactions(analysis_store.read("clean_transactions"))
    purchases = materialize(features.purchase_totals(view))
    customer_totals = materialize(customers.customer_totals(purchases))
    product_totals = materialize(products.product_sales(view))
    builders = {
        **_make_table_builders(
            view,
            products.top_products,
            products.frequent_products,
            totals=product_totals,
        ),
        **_make_table_builders(
            purchases, revenue.revenue_summary, products=product_totals
        ),
        **_make_table_builders(
            purchases,
            revenue.monthly_revenue,
            revenue.country_revenue,
            revenue.hourly_pattern,
        ),
        **_make_table_builders(
            purchases,
            customers.top_customers,
            customers.repeat_customers,
            customers.customer_ranking,
            cohorts.cohort_sizes,
            customers.revenue_quintiles,
            customers.rule_segments,
            totals=customer_totals,
        ),
    }
    ordered_builders = {
        operator.__name__: builders[operator.__name__] for operator in STANDARD_ANALYSES
    }
    table_stats = _write_tables(
        output_store,
        ordered_builders,
        totalled=("revenue", "total_revenue", "monetary"),
    )
    rows = [
        (name, analysis_no, *stats)
        for analysis_no, (name, stats) in enumerate(table_stats.items(), 1)
    ]
    schema = "analysis string, analysis_no int, result_rows long, control_total decimal(38,4)"
    return create_local_df(output_store.spark, rows, schema)


def refresh_dashboard(
    analysis_store: TableFolder, output_store: TableFolder
) -> DataFrame:
    """Write a table for each dashboard panel from the saved analysis, without refitting any models.

    The churn tab is skipped if there is no churn dataset. Returns one row per panel with its tab and
    row count (per cluster on the clusters tab). The cohort matrix is also written in wide format.
    """
    if not analysis_store.has("clean_transactions"):
        raise MissingInputError(
            f"No clean transactions in {analysis_store.root}; run the analysis first"
        )
    cluster_assignments = require_consistent_run(analysis_store).read(
        "customer_clusters"
    )
    tabs = {
        "overview": _make_table_builders(
            analysis_store.read("clean_transactions"),
            revenue.kpi_summary,
            revenue.monthly_revenue,
            revenue.top_countries_by_revenue,
            timeseries.daily_activity,
            products.top_product_variants,
        ),
        "segments": _make_table_builders(
            analysis_store.read("rfm_segments"),
            rfm.segment_revenue,
            rfm.segment_profile,
            rfm.segment_comparison,
        ),
        "clusters": _make_table_builders(
            cluster_assignments,
            clusters.cluster_profile,
            distributions.cluster_box_stats,
        ),
        "retention": _make_table_builders(
            analysis_store.read("cohort_retention"),
            cohorts.cohort_matrix,
            cohorts.retention_curve,
        ),
    }
    if analysis_store.has("churn_dataset"):
        churn_dataset = analysis_store.read("churn_dataset")
        tabs["churn"] = {
            "churn_summary": partial(churn.churn_summary, churn_dataset),
            "churn_histograms_shared_bins": partial(
                distributions.churn_histograms, churn_dataset
            ),
        }
        if analysis_store.has("feature_importance"):
            tabs["churn"]["feature_importance"] = partial(
                analysis_store.read, "feature_importance"
            )

    heatmap_builders = _make_table_builders(
        analysis_store.read("cohort_retention"), cohorts.wide_cohort_matrix
    )
    table_stats = _write_tables(output_store, _merge_builders(tabs) | heatmap_builders)
    cluster_count = max(table_stats["cluster_profile"][0], 1)
    rows = [
        (
            panel,
            tab,
            table_stats[panel][0] // (cluster_count if tab == "clusters" else 1),
        )
        for tab, panels in tabs.items()
        for panel in panels
    ]
    return create_local_df(
        output_store.spark, rows, "panel string, tab string, result_rows long"
    )


def profile_ledger(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile raw invoice lines: data quality, distributions, trends and customer statistics.

    Returns one row per output table with its section, row count and revenue control total.
    """
    raw_lines = read_table(spark, source, INVOICE_LINES_SCHEMA)
    with scratch_table(cleaning.clean_transactions(raw_lines), "lines") as transactions:
        profile = materialize(quality.column_profile(raw_lines))
        purchases = materialize(features.purchase_totals(transactions))
        cleaned_ledger = quality.Cleaned(profile.first().total_rows, purchases)
        ranking = customers.rank_customers_by_revenue(purchases)
        customer_features = materialize(features.customer_features(purchases))
        quantiles = materialize(distributions.feature_quantiles(customer_features))
        sections = {
            "quality": {
                "column_profile": lambda: profile,
                **_make_table_builders(
                    raw_lines, quality.cleaning_audit, cleaned=cleaned_ledger
                ),
            },
            "revenue": {
                **_make_table_builders(transactions, distributions.line_histograms),
                **_make_table_builders(purchases, timeseries.monthly_revenue_series),
                **_make_table_builders(
                    purchases,
                    revenue.top_countries_by_revenue,
                    revenue.top_countries_by_customers,
                ),
                **_make_table_builders(
                    purchases,
                    customers.pareto_curve,
                    customers.pareto_threshold,
                    ranking=ranking,
                ),
                **_make_table_builders(transactions, products.top_product_variants),
                **_make_table_builders(purchases, timeseries.daily_activity),
            },
            "customers": {
                **_make_table_builders(
                    customer_features,
                    distributions.feature_histograms,
                    quantiles=quantiles,
                ),
                **_make_table_builders(
                    customer_features,
                    distributions.feature_summary,
                    quantiles=quantiles,
                ),
                **_make_table_builders(
                    customer_features, distributions.feature_correlation
                ),
            },
        }
        table_stats = _write_tables(
            TableFolder(spark, output), _merge_builders(sections), totalled=("revenue",)
        )
    rows = [
        (name, section, *table_stats[name])
        for section, names in sections.items()
        for name in names
    ]
    schema = (
        "report string, section string, result_rows long, control_total decimal(38,4)"
    )
    return create_local_df(spark, rows, schema)
