"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import JobError, MissingInputError
from tillmark.models import validation
from tillmark.models.churn import ChurnModel, ForestSettings
from tillmark.operators import cleaning, experiments, outreach, rfm
from tillmark.plans import analysis, campaigns, ingest, reports, themes
from tillmark.plans.deliveries import CustomerFeatureStore
from tillmark.plans.progress import fingerprint, require_consistent_run
from tillmark.runtime import build_session
from tillmark.schemas import TREATMENT_ASSIGNMENTS_SCHEMA, INVOICE_LINES_SCHEMA
from tillmark.sources.tables import TableFolder, read_table
from tillmark.sources.workbooks import OK, validate_workbooks, read_workbook_files
from tillmark.streaming.customers import LiveChurnScores, LiveCustomerFeatures
from tillmark.streaming.job import StreamingJob
from tillmark.streaming.silences import LiveVipSilences
from tillmark.streaming.sources import feed_stream, workbook_stream
from tillmark.streaming.totals import LiveDailyActivity, LiveSegmentRevenue
from tillmark.streaming.transactions import LiveTransactions, LiveWorkbooks

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_STANDALONE_STREAMS = {
    "workbooks": LiveWorkbooks,
    "transactions": LiveTransactions,
    "daily-activity": LiveDailyActivity,
    "customer-features": LiveCustomerFeatures,
}
# Streams that start from a saved analysis, each with the parts of it that it takes.
_SEEDED_STREAMS = {
    "segment-revenue": (LiveSegmentRevenue, lambda saved: [saved.read("rfm_segments")]),
    "vip-silences": (LiveVipSilences, lambda saved: [saved.read("customer_features")]),
    "churn-scores": (
        LiveChurnScores,
        lambda saved: [
            saved.path(analysis.MODEL_FOLDER),
            saved.read("clean_transactions"),
        ],
    ),
}


def _open_saved_analysis(
    spark: SparkSession, options: argparse.Namespace
) -> TableFolder:
    return require_consistent_run(TableFolder(spark, options.analysis, options.format))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the whole analysis: seven tables and a churn model."""
    settings = analysis.AnalysisSettings(
        snapshot=options.snapshot,
        segment_bands=(
            rfm.BANDS_WITH_CHAMPIONS if options.champions else rfm.SEGMENT_BANDS
        ),
        split_by=options.split_by,
        forest=ForestSettings(trees=options.trees),
        file_format=options.format,
    )
    analysis.run_analysis(
        spark, options.source, options.output, options.kind, settings, options.resume
    )
    return analysis.analysis_summary(TableFolder(spark, options.output, options.format))


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the workbooks that cannot be loaded, and why."""
    verdicts = validate_workbooks(read_workbook_files(spark, options.source))
    return verdicts.filter(verdicts.status != OK)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load exports into a typed table of raw lines."""
    load = ingest.ingest_workbooks if options.kind == "workbooks" else ingest.ingest_csv
    return load(spark, options.source, options.output)


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a table of raw lines."""
    return reports.profile_ledger(spark, options.source, options.output)


def _analyses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the twelve standard analyses from a saved analysis."""
    return reports.run_standard_analyses(
        _open_saved_analysis(spark, options), TableFolder(spark, options.output)
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the dashboard panels from a saved analysis."""
    return reports.refresh_dashboard(
        _open_saved_analysis(spark, options), TableFolder(spark, options.output)
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the saved clean lines, named transactions."""
    reports.register_transactions(
        _open_saved_analysis(spark, options).read("clean_transactions"),
        options.headings,
    )
    return spark.sql(options.statement)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the saved customers with the saved churn model and route those at high risk."""
    saved = _open_saved_analysis(spark, options)
    model = ChurnModel.load(spark, saved.path(analysis.MODEL_FOLDER))
    routed = outreach.route_outreach(model.score(saved.read("customer_features")))
    return TableFolder(spark, options.output).write("churn_outreach", routed)


def _themes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Learn product themes from a saved analysis and add preferences to its customer features."""
    saved = _open_saved_analysis(spark, options)
    output = TableFolder(spark, options.output)
    lines = saved.read("clean_transactions")
    customers = saved.read("customer_features")
    written = themes.write_themes(lines, customers, output, options.themes)
    return written.products.groupBy("theme", "theme_label").count()


def _gateways(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the products and themes in first purchases that are followed by repeat buying."""
    lines = _open_saved_analysis(spark, options).read("clean_transactions")
    return themes.write_gateways(
        lines, TableFolder(spark, options.output), options.themes
    )


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replay churn training and scoring at each past month start of a saved analysis."""
    return validation.churn_backtest(
        _open_saved_analysis(spark, options).read("clean_transactions"), options.days
    )


def _campaign(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn a table of raw lines into retention actions, and export the audiences as CSV."""
    return campaigns.run_campaign(spark, options.source, options.output)


def _experiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read out an A/B test by the saved segments, from tables of its arms and of the raw lines since."""
    later = cleaning.clean_transactions(
        read_table(spark, options.lines, INVOICE_LINES_SCHEMA)
    )
    segments = _open_saved_analysis(spark, options).read("rfm_segments")
    return experiments.experiment_readout(
        read_table(spark, options.arms, TREATMENT_ASSIGNMENTS_SCHEMA), segments, later
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a table of raw lines, as the named batch, into saved transactions and features."""
    lines = read_table(spark, options.source, INVOICE_LINES_SCHEMA)
    revision = f"{options.batch}.{fingerprint(spark, options.source)}"
    return (
        CustomerFeatureStore(spark, options.output)
        .apply(revision, lines)
        .groupBy("change_type")
        .count()
    )


def _build_streaming_job(
    spark: SparkSession, options: argparse.Namespace
) -> StreamingJob:
    if options.job in _STANDALONE_STREAMS:
        return _STANDALONE_STREAMS[options.job](spark, options.output)
    if not options.analysis:
        raise MissingInputError(f"The {options.job} stream needs --analysis")
    job, parts = _SEEDED_STREAMS[options.job]
    return job(spark, options.output, *parts(_open_saved_analysis(spark, options)))


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table current from arriving feed files or workbooks."""
    job = _build_streaming_job(spark, options)
    source = workbook_stream if options.job == "workbooks" else feed_stream
    job.start(
        source(spark, options.source, options.files_per_batch), options.every
    ).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Customer analytics over invoice lines."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            choices = (
                [*_STANDALONE_STREAMS, *_SEEDED_STREAMS] if argument == "job" else None
            )
            options.add_argument(argument, choices=choices)
        options.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        options.set_defaults(command=command)
        return options

    def with_format(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the analysis tables",
        )
        return options

    run = with_format(add(_run, "source", "output"))
    run.add_argument(
        "--kind", choices=["workbooks", "csv", "lines"], default="workbooks"
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep tables that an earlier attempt finished",
    )
    run.add_argument("--snapshot", help="the time up to which recency is measured")
    run.add_argument(
        "--champions",
        action="store_true",
        help="use bands in which a full score is Champion",
    )
    run.add_argument(
        "--split-by", choices=["customer_id", "first_purchase"], default="customer_id"
    )
    run.add_argument("--trees", type=int, default=ForestSettings.trees)

    add(_validate, "source")
    add(_ingest, "source", "output").add_argument(
        "--kind", choices=["workbooks", "csv"], default="workbooks"
    )
    add(_explore, "source", "output")
    with_format(add(_analyses, "analysis", "output"))
    with_format(add(_dashboard, "analysis", "output"))
    sql = with_format(add(_sql, "analysis", "statement"))
    sql.add_argument(
        "--headings", action="store_true", help="name the columns as the exports do"
    )
    with_format(add(_score, "analysis", "output"))
    with_format(add(_themes, "analysis", "output")).add_argument(
        "--themes", type=int, default=8
    )
    with_format(add(_gateways, "analysis", "output")).add_argument(
        "--themes", type=int, default=8
    )
    backtest = with_format(add(_backtest, "analysis"))
    backtest.add_argument(
        "--days", type=int, default=90, help="without an order that count as churn"
    )
    add(_campaign, "source", "output")
    with_format(add(_experiment, "analysis", "arms", "lines"))
    add(_merge, "source", "output", "batch")

    stream = with_format(add(_stream, "job", "source", "output"))
    stream.add_argument(
        "--analysis",
        help="the saved analysis that supplies segments, VIPs or the model",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print the head of its result. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.command(spark, options).show(options.show, truncate=60)
    except JobError as error:
        print(f"tillmark: {error}", file=sys.stderr)
        return 1
    return 0
