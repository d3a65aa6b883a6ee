"""End-to-end analysis pipeline that builds seven tables and a churn model from raw invoice lines."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Event
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillmark.models import clustering
from tillmark.models.churn import ChurnModel, ForestSettings, train_churn
from tillmark.operators import churn, cleaning, cohorts, features, rfm
from tillmark.plans.progress import ProgressTracker, fingerprint
from tillmark.runtime import run_concurrently, create_local_df
from tillmark.schemas import (
    ANALYSIS_TABLE_SCHEMAS,
    INVOICE_LINES_SCHEMA,
    MODEL_COMPARISON_SCHEMA,
    build_schema,
)
from tillmark.sources import storage
from tillmark.sources.csv_exports import read_csv_exports
from tillmark.sources.tables import FileFormat, TableFolder, read_table
from tillmark.sources.workbooks import read_workbooks

SourceKind = Literal["workbooks", "csv", "lines"]

MODEL_FOLDER = "churn_model"

_UPSTREAM_TABLES = {
    "customer_features": "clean_transactions",
    "rfm_segments": "customer_features",
    "customer_clusters": "rfm_segments",
    "cohort_retention": "clean_transactions",
    "churn_dataset": "clean_transactions",
    "feature_importance": "churn_dataset",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisSettings:
    """Configuration that, together with the input data, fully determines the output tables."""

    snapshot: str | None = None
    segment_bands: rfm.Bands = field(default_factory=rfm.SEGMENT_BANDS.copy)
    cluster_counts: tuple[int, ...] = clustering.CLUSTER_COUNTS
    cluster_starts: int = 10
    cluster_seed: int = 42
    cutoff_fraction: float = 0.75
    train_fraction: float = 0.8
    split_by: str = "customer_id"
    forest: ForestSettings = ForestSettings()
    file_format: FileFormat = "parquet"


def train_and_save_model(
    store: TableFolder, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Train on the saved churn dataset and save the model, feature importances and holdout reports.

    Returns the saved comparison of the two candidate models.
    """
    model, comparison = train_churn(
        store.read("churn_dataset"),
        settings.forest,
        settings.train_fraction,
        settings.split_by,
    )
    model.save(store.spark, store.path(MODEL_FOLDER))
    saved_tables = store.write_all(
        {
            "churn_model_comparison": lambda: comparison.metrics,
            "churn_model_reports": lambda: comparison.reports,
            "feature_importance": lambda: model.feature_importance(store.spark),
        }
    )
    return saved_tables["churn_model_comparison"]


def _load_raw_lines(
    source: str, source_kind: SourceKind, store: TableFolder
) -> DataFrame:
    if source_kind == "lines":
        return read_table(store.spark, source, INVOICE_LINES_SCHEMA)
    reader, reject_table = {
        "workbooks": (read_workbooks, "rejected_files"),
        "csv": (read_csv_exports, "rejected_records"),
    }[source_kind]
    parsed = reader(store.spark, source)
    if rejected_count := store.write(reject_table, parsed.rejected).count():
        logger.warning(
            "%d %s, listed in %s",
            rejected_count,
            reject_table.replace("_", " "),
            store.path(reject_table),
        )
    return parsed.lines


def _write_stage(
    name: str,
    source: str,
    source_kind: SourceKind,
    store: TableFolder,
    settings: AnalysisSettings,
) -> None:
    """Write one stage's output. Downstream stages read only saved tables to avoid recomputation and caching."""
    match name:
        case "clean_transactions":
            store.write(
                name,
                cleaning.clean_transactions(
                    _load_raw_lines(source, source_kind, store)
                ),
            )
        case "customer_features":
            store.write(
                name,
                features.customer_features(
                    store.read("clean_transactions"), settings.snapshot
                ),
            )
        case "rfm_segments":
            store.write(
                name,
                rfm.rfm_segments(
                    store.read("customer_features"), settings.segment_bands
                ),
            )
        case "customer_clusters":
            search_params = (
                settings.cluster_counts,
                settings.cluster_starts,
                settings.cluster_seed,
            )
            store.write(
                name,
                clustering.customer_clusters(
                    store.read("rfm_segments"), *search_params
                ),
            )
        case "cohort_retention":
            store.write(
                name, cohorts.cohort_retention(store.read("clean_transactions"))
            )
        case "churn_dataset":
            store.write(
                name,
                churn.churn_dataset(
                    store.read("clean_transactions"), settings.cutoff_fraction
                ),
            )
        case "feature_importance":
            train_and_save_model(store, settings)


def run_analysis(
    spark: SparkSession,
    source: str,
    output: str,
    source_kind: SourceKind = "workbooks",
    settings: AnalysisSettings = AnalysisSettings(),
    resume: bool = False,
    until: str = "feature_importance",
) -> dict[str, int]:
    """Write the analysis tables up to and including ``until``, and mark them complete in order.

    Each stage starts once its upstream table is saved, so clustering and churn training run concurrently.
    By default, earlier outputs are overwritten. With ``resume``, tables that an earlier attempt completed
    with the same input and settings are skipped. Returns a mapping of table name to the attempt that wrote it.
    """
    storage.require_path_exists(spark, source, "the input")
    table_names = list(ANALYSIS_TABLE_SCHEMAS)
    if until not in table_names:
        raise ValueError(f"until must be one of {', '.join(table_names)}")
    store = TableFolder(spark, output, settings.file_format)
    progress = ProgressTracker(
        store, fingerprint(spark, source, (source_kind, settings))
    )
    completed_attempts = {
        name: n for name in table_names if resume and (n := progress.completed_in(name))
    }
    if not ChurnModel.is_saved(spark, store.path(MODEL_FOLDER)):
        completed_attempts.pop("feature_importance", None)
    attempt = max(completed_attempts.values(), default=0) + 1

    stop_event = Event()

    def run_stage(name: str, upstream_future: Future | None) -> None:
        if upstream_future:
            upstream_future.result()
        if stop_event.is_set():
            return
        logger.info("Writing %s", name)
        if name == "feature_importance":
            progress.withdraw(name)
        _write_stage(name, source, source_kind, store, settings)

    target_tables = table_names[: table_names.index(until) + 1]
    futures = {}
    with ThreadPoolExecutor(len(target_tables)) as pool:
        try:
            for name in target_tables:
                if name in completed_attempts:
                    logger.info(
                        "Keeping %s from attempt %d", name, completed_attempts[name]
                    )
                    continue
                upstream_future = futures.get(_UPSTREAM_TABLES.get(name))
                futures[name] = pool.submit(
                    inheritable_thread_target(spark)(run_stage), name, upstream_future
                )
            for name, future in futures.items():
                future.result()
                progress.finish(name, attempt)
        finally:
            stop_event.set()
    return {name: completed_attempts.get(name, attempt) for name in target_tables}


def analysis_summary(store: TableFolder) -> DataFrame:
    """Return a single-row summary of the outputs of a completed analysis."""
    metric_exprs = {
        "clean_transactions": ["count(*) AS clean_lines", "sum(revenue) AS revenue"],
        "customer_features": ["count(*) AS customers"],
        "cohort_retention": ["count(*) AS cohort_rows"],
        "churn_dataset": [
            "count(*) AS churn_rows",
            "count_if(churn = 1) AS churned_customers",
        ],
        "customer_clusters": ["max(k) AS best_k", "max(silhouette) AS silhouette"],
    }
    metric_dfs = {
        name: store.read(name).selectExpr(*exprs)
        for name, exprs in metric_exprs.items()
    }
    comparison = store.read("churn_model_comparison", MODEL_COMPARISON_SCHEMA)
    metric_dfs["model"] = comparison.filter("selected").selectExpr(
        "model AS best_model", "roc_auc"
    )

    metric_rows = run_concurrently(
        store.spark, {name: df.first for name, df in metric_dfs.items()}
    )
    summary = [value for row in metric_rows.values() for value in row]
    return create_local_df(
        store.spark, [summary], build_schema(*[df.schema for df in metric_dfs.values()])
    )


def stage_report(store: TableFolder, attempts: dict[str, int]) -> DataFrame:
    """Return one row per :func:`run_analysis` table, with its row count and the attempt that wrote it."""
    counts = run_concurrently(
        store.spark, {name: store.read(name).count for name in attempts}
    )
    rows = [
        (name, stage_no, counts[name], attempts[name])
        for stage_no, name in enumerate(attempts, 1)
    ]
    return create_local_df(
        store.spark,
        rows,
        "table_name string, stage_no int, saved_rows long, attempt int",
    )
