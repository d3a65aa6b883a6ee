"""Tests for the end-to-end analysis pipeline, resume behaviour, report jobs and CLI."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests import samples
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.restated import REFERENCE_QUERIES
from tests.stopping import Stopped, fail_before_marker_write
from tests.workbook_builder import HEADER, workbook
from tillmark import cli
from tillmark.errors import MissingInputError, MixedRunsError
from tillmark.models.churn import ChurnModel, ForestSettings
from tillmark.plans import reports
from tillmark.plans.analysis import (
    MODEL_FOLDER,
    AnalysisSettings,
    analysis_summary,
    run_analysis,
    stage_report,
)
from tillmark.queries import streams
from tillmark.queries.inputs import cast_decimals_to_double
from tillmark.schemas import (
    ANALYSIS_TABLE_SCHEMAS,
    TREATMENT_ASSIGNMENTS_SCHEMA,
    INVOICE_LINES_SCHEMA,
)
from tillmark.sources.tables import TableFolder

SETTINGS = AnalysisSettings(forest=ForestSettings(trees=5))
FIRST_TWO_TABLES = list(ANALYSIS_TABLE_SCHEMAS)[:2]


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def expected_control_totals(
    name: str, data: Path, total_columns: tuple[str, ...]
) -> tuple:
    """Return the row count and control total of an analysis, computed from its reference SQL."""
    table = run_sql(REFERENCE_QUERIES[name].statement, data)
    column_values = [
        table[column].to_pylist()
        for column in total_columns
        if column in table.column_names
    ]
    return table.num_rows, (
        sum(column_values[0]) if column_values and table.num_rows else None
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> Path:
    """Write the same ledger as a table and as overlapping workbooks, plus one corrupt workbook."""
    folder = tmp_path_factory.mktemp("data")
    lines = [samples.as_exported(row) for row in samples.messy_ledger_and_feed()[0]]
    samples.write_data_dir(
        folder,
        lines,
        samples.make_feed_rows(samples.generate_messy_lines(2, 60, "2024-01-01", 90)),
    )
    samples.write_parquet_rows(
        folder / "arms.parquet",
        [(customer, customer < 50) for customer in range(100)],
        TREATMENT_ASSIGNMENTS_SCHEMA,
    )
    (folder / "exports").mkdir()
    (folder / "exports" / "spring.xlsx").write_bytes(workbook([HEADER, *lines[:900]]))
    (folder / "exports" / "autumn.xlsx").write_bytes(workbook([HEADER, *lines[700:]]))
    (folder / "exports" / "broken.xlsx").write_bytes(b"not a workbook")
    return folder


@pytest.fixture(scope="module")
def saved(spark, data) -> TableFolder:
    """Return the output of a run that failed while writing ``customer_clusters`` and was then resumed."""
    source = str(data / "exports")
    output = str(data / "analysis")
    with fail_before_marker_write("customer_clusters"), pytest.raises(Stopped):
        run_analysis(spark, source, output, settings=SETTINGS)
    run_analysis(spark, source, output, settings=SETTINGS, resume=True)
    return TableFolder(spark, output)


@pytest.mark.parametrize(
    "name",
    ["clean_transactions", "customer_features", "cohort_retention", "churn_dataset"],
)
def test_saved_tables_match_reference_sql(saved, data, name):
    assert_matches_sql(
        cast_decimals_to_double(saved.read(name)),
        REFERENCE_QUERIES[name].statement,
        data,
    )


def test_resume_skips_completed_tables_and_is_idempotent(spark, saved, data):
    mtimes_before = get_file_mtimes(saved.root)
    attempts = run_analysis(
        spark, str(data / "exports"), saved.root, settings=SETTINGS, resume=True
    )
    assert get_file_mtimes(saved.root) == mtimes_before
    assert_rows_equal(
        stage_report(saved, attempts),
        [
            (name, n, saved.read(name).count(), 1 if n <= 3 else 2)
            for n, name in enumerate(ANALYSIS_TABLE_SCHEMAS, 1)
        ],
    )


def test_summary_matches_saved_outputs(spark, saved, data):
    summary = analysis_summary(saved).first()
    churn_labels = run_sql(REFERENCE_QUERIES["churn_dataset"].statement, data)[
        "churn"
    ].to_pylist()
    row_counts = [
        expected_control_totals(name, data, ())[0]
        for name in ("customer_features", "cohort_retention")
    ]
    line_totals = expected_control_totals("clean_transactions", data, ("revenue",))
    assert_rows_equal(
        [summary[:6]],
        [(*line_totals, *row_counts, len(churn_labels), sum(churn_labels))],
    )
    assert (
        summary.best_k
        == saved.read("customer_clusters").select("cluster").distinct().count()
    )
    assert summary.best_model == ChurnModel.load(spark, saved.path(MODEL_FOLDER)).name
    assert_rows_equal(
        saved.read("customer_clusters").drop("cluster", "k", "silhouette"),
        saved.read("rfm_segments"),
    )
    assert (
        spark.read.parquet(saved.path("rejected_files")).first().file_name
        == "broken.xlsx"
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_tables_are_reused_only_for_the_same_input_and_settings(
    spark, tmp_path, file_format
):
    source = samples.write_parquet_rows(
        tmp_path / "lines.parquet", samples.SMALL_SHOP, INVOICE_LINES_SCHEMA
    )
    store = TableFolder(spark, str(tmp_path / "out"), file_format)

    def run_rewrites_table(resume=True, **overrides) -> bool:
        settings = replace(SETTINGS, file_format=file_format, **overrides)
        mtimes_before = get_file_mtimes(store.path("customer_features"))
        run_analysis(
            spark,
            source,
            store.root,
            "lines",
            settings,
            resume,
            until="customer_features",
        )
        return get_file_mtimes(store.path("customer_features")) != mtimes_before

    assert [
        run_rewrites_table(),
        run_rewrites_table(),
        run_rewrites_table(resume=False),
    ] == [True, False, True]
    assert [store.read(name).count() for name in FIRST_TWO_TABLES] == [11, 5]
    samples.write_parquet_rows(
        tmp_path / "lines.parquet", samples.SMALL_SHOP[:5], INVOICE_LINES_SCHEMA
    )
    assert [run_rewrites_table(), run_rewrites_table(snapshot="2022-01-01")] == [
        True,
        True,
    ]
    assert [store.read(name).count() for name in FIRST_TWO_TABLES] == [4, 2]


def test_standard_analyses_are_written_with_control_totals(
    spark, saved, data, tmp_path
):
    summary = reports.run_standard_analyses(saved, TableFolder(spark, str(tmp_path)))
    names = [analysis.__name__ for analysis in reports.STANDARD_ANALYSES]
    total_columns = ("revenue", "total_revenue", "monetary")
    assert_rows_equal(
        summary,
        [
            (name, n, *expected_control_totals(name, data, total_columns))
            for n, name in enumerate(names, 1)
        ],
    )
    for name in names:
        assert_matches_sql(
            cast_decimals_to_double(spark.read.parquet(str(tmp_path / name))),
            REFERENCE_QUERIES[name].statement,
            data,
        )
    assert (
        spark.sql("SELECT * FROM transactions").count()
        == saved.read("clean_transactions").count()
    )


def test_profile_ledger_writes_thirteen_tables(spark, data, tmp_path):
    summary = reports.profile_ledger(
        spark, str(data / "invoice_lines.parquet"), str(tmp_path)
    )
    names = [path.name for path in tmp_path.iterdir()]
    assert_rows_equal(
        summary.drop("section"),
        [(name, *expected_control_totals(name, data, ("revenue",))) for name in names],
    )
    assert_rows_equal(
        summary.groupBy("section").count(),
        [("quality", 2), ("revenue", 8), ("customers", 3)],
    )


def test_dashboard_writes_fifteen_panels_without_modifying_inputs(
    spark, saved, data, tmp_path
):
    mtimes_before = get_file_mtimes(saved.root)
    summary = reports.refresh_dashboard(saved, TableFolder(spark, str(tmp_path)))
    row_counts = {
        path.name: expected_control_totals(path.name, data, ())[0]
        for path in tmp_path.iterdir()
        if path.name in REFERENCE_QUERIES
    }
    row_counts |= {
        "cluster_profile": 1,
        "cluster_box_stats": 6,
        "feature_importance": 7,
    }
    assert len(row_counts) == 15
    assert_rows_equal(summary.drop("tab"), row_counts.items())
    wide_matrix = spark.read.parquet(str(tmp_path / "wide_cohort_matrix"))
    assert (
        wide_matrix.count() * (len(wide_matrix.columns) - 1)
        == row_counts["cohort_matrix"]
    )
    assert get_file_mtimes(saved.root) == mtimes_before


def test_dashboard_requires_clean_transactions_but_not_churn_outputs(
    spark, saved, tmp_path
):
    partial_store, panel_store = (
        TableFolder(spark, str(tmp_path / name)) for name in ("analysis", "panels")
    )
    with pytest.raises(MissingInputError, match="run the analysis first"):
        reports.refresh_dashboard(partial_store, panel_store)
    shutil.copytree(
        saved.root, partial_store.root, ignore=shutil.ignore_patterns("churn_*")
    )
    tabs = (
        reports.refresh_dashboard(partial_store, panel_store).select("tab").distinct()
    )
    assert_rows_equal(tabs, zip(["overview", "segments", "clusters", "retention"]))


def test_tables_from_different_runs_are_rejected(spark, saved, tmp_path, capsys):
    mixed_store = TableFolder(
        spark, shutil.copytree(saved.root, str(tmp_path / "analysis"))
    )
    source = samples.write_parquet_rows(
        tmp_path / "other.parquet", samples.SMALL_SHOP, INVOICE_LINES_SCHEMA
    )
    run_analysis(
        spark, source, mixed_store.root, "lines", SETTINGS, until="customer_features"
    )
    with pytest.raises(MixedRunsError):
        reports.refresh_dashboard(
            mixed_store, TableFolder(spark, str(tmp_path / "panels"))
        )
    assert cli.main(["score", mixed_store.root, str(tmp_path / "scores")]) == 1
    assert "different runs" in capsys.readouterr().err


def test_cli_streaming_scores_match_builtin_job(spark, saved, data, tmp_path):
    feed = str(data / "invoice_feed.parquet")
    cli_output = tmp_path / "command"
    job_output = tmp_path / "job"
    assert (
        cli.main(
            ["stream", "churn-scores", feed, str(cli_output), "--analysis", saved.root]
        )
        == 0
    )
    shutil.copytree(saved.path(MODEL_FOLDER), job_output / MODEL_FOLDER)
    scores = spark.read.parquet(str(max(cli_output.glob("churn_scores/batch-*"))))
    assert scores.count() >= saved.read("customer_features").count()
    assert_rows_equal(
        scores, streams.stream_churn_scoring(spark, str(data), str(job_output))
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            ["run", "{data}/exports", "{saved}", "--trees", "5", "--resume"],
            "best_model",
        ),
        (["validate", "{data}/exports"], "broken.xlsx"),
        (["ingest", "{data}/exports", "{out}"], "sheet_row"),
        (["sql", "{saved}", "SELECT max(customer_id) FROM transactions"], str(2**40)),
        (
            [
                "sql",
                "{saved}",
                "SELECT max(CustomerID), sum(Revenue) FROM transactions",
                "--headings",
            ],
            str(2**40),
        ),
        (["themes", "{saved}", "{out}", "--themes", "2"], "theme_label"),
        (["score", "{saved}", "{out}"], "route"),
        (
            [
                "experiment",
                "{saved}",
                "{data}/arms.parquet",
                "{data}/invoice_feed.parquet",
            ],
            "ci_high",
        ),
        (["backtest", "{saved}", "--days", "150"], "flagged_churners"),
        (["merge", "{data}/invoice_feed.parquet", "{out}", "first"], "inserted"),
        (
            [
                "stream",
                "vip-silences",
                "{data}/invoice_feed.parquet",
                "{out}",
                "--analysis",
                "{saved}",
            ],
            "alert_at",
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_cli_command_succeeds_and_prints_expected_output(
    saved, data, tmp_path, capsys, command, printed
):
    assert (
        cli.main(
            [arg.format(data=data, saved=saved.root, out=tmp_path) for arg in command]
        )
        == 0
    )
    assert printed in capsys.readouterr().out


def test_cli_exits_with_error_on_missing_input(spark, tmp_path, capsys):
    assert cli.main(["run", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "Cannot find the input" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
