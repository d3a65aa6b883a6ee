"""Tests that streaming jobs match batch results across out-of-order micro-batches and failure recovery."""

import os
import random
import shutil
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, samples
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.samples import SMALL_SHOP, create_transactions_df, line
from tests.stopping import fail_before_marker_write
from tests.workbook_builder import HEADER, workbook
from tillmark.errors import MissingColumnsError
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.features import customer_features
from tillmark.queries import churn, features, streams
from tillmark.runtime import create_local_df
from tillmark.schemas import FEED_SCHEMA, INVOICE_LINES_SCHEMA
from tillmark.sources.workbooks import read_workbooks
from tillmark.streaming.silences import LiveVipSilences
from tillmark.streaming.sources import feed_stream, workbook_stream
from tillmark.streaming.transactions import LiveTransactions, LiveWorkbooks


def run_with_injected_failure(spark, analysis, data_dir, crash_at):
    """Process the feed in three batches, failing the second run just before it commits the ``crash_at`` table."""
    ledger, feed = samples.messy_ledger_and_feed()
    random.Random(1).shuffle(feed)
    samples.write_parquet_rows(
        data_dir / "invoice_lines.parquet", ledger, INVOICE_LINES_SCHEMA
    )

    def write_and_process_batch(batch_id):
        samples.write_parquet_rows(
            data_dir / "invoice_feed.parquet" / f"{batch_id}.parquet",
            feed[batch_id::3],
            FEED_SCHEMA,
        )
        return analysis(spark, str(data_dir), str(data_dir / "out"))

    write_and_process_batch(0)
    with fail_before_marker_write(f"/out/{crash_at}/"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        write_and_process_batch(1)
    return write_and_process_batch(2)


@pytest.mark.parametrize(
    ("analysis", "statement", "crash_at"),
    [
        (
            streams.stream_clean_transactions,
            streams.STREAM_CLEAN_TRANSACTIONS_SQL,
            "clean_transactions",
        ),
        (
            streams.stream_daily_activity,
            streams.STREAM_DAILY_ACTIVITY_SQL,
            "daily_activity",
        ),
        (
            streams.stream_customer_features,
            streams.STREAM_CUSTOMER_FEATURES_SQL,
            "condensed_lines",
        ),
        (
            streams.stream_segment_revenue,
            streams.STREAM_SEGMENT_REVENUE_SQL,
            "customer_months",
        ),
        (
            streams.stream_vip_silences,
            streams.STREAM_VIP_INACTIVITY_ALERTS_SQL,
            "vip_alerts",
        ),
    ],
    ids=["transactions", "daily", "features", "segments", "silences"],
)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, analysis, statement, crash_at
):
    assert_matches_sql(
        run_with_injected_failure(spark, analysis, tmp_path, crash_at),
        statement,
        tmp_path,
    )


def test_streaming_scores_apply_ledger_trained_model_to_updated_features(
    spark, tmp_path
):
    result_df = run_with_injected_failure(
        spark, streams.stream_churn_scoring, tmp_path, "churn_scores"
    )
    scores = result_df.toPandas().sort_values("customer_id")
    expected = (
        run_sql(features.CUSTOMER_FEATURES_UPSERT_SQL, tmp_path)
        .to_pandas()
        .sort_values("customer_id")
    )
    reference_model = brute_force.ReferenceLogisticModel(
        run_sql(churn.CHURN_DATASET_SQL, tmp_path).to_pandas()
    )

    columns = ["customer_id", "recency", "frequency", "monetary"]
    assert_rows_equal(
        scores[columns].itertuples(index=False),
        expected[columns].itertuples(index=False),
    )
    assert scores.churn_probability.to_numpy() == pytest.approx(
        reference_model.probabilities(expected), abs=1e-3
    )
    assert (scores.flagged == (scores.churn_probability > 0.7)).all()


def test_stream_resumes_from_tables_restored_without_checkpoint(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    rows = samples.make_feed_rows(SMALL_SHOP)
    samples.write_parquet_rows(feed_dir / "first.parquet", rows[:6], FEED_SCHEMA)
    LiveTransactions(spark, str(tmp_path / "lost")).catch_up(
        feed_stream(spark, str(feed_dir))
    )
    shutil.copytree(
        tmp_path / "lost",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )

    samples.write_parquet_rows(feed_dir / "second.parquet", rows[6:], FEED_SCHEMA)
    restored_job = LiveTransactions(spark, str(tmp_path / "restored"))
    assert_rows_equal(
        restored_job.catch_up(feed_stream(spark, str(feed_dir))),
        create_transactions_df(spark, SMALL_SHOP),
    )


def test_feed_stream_raises_on_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="feed_id, received_at"):
        feed_stream(
            spark,
            samples.write_parquet_rows(
                tmp_path / "lines.parquet", SMALL_SHOP, INVOICE_LINES_SCHEMA
            ),
        )


def test_inactivity_alert_is_raised_closed_and_retracted(spark, small_shop, tmp_path):
    job = LiveVipSilences(spark, str(tmp_path), customer_features(small_shop))
    alert = (1, datetime(2021, 4, 30, 16), datetime(2021, 5, 30, 16))
    guest_line = line("9", None, "2021-05-01")
    steps = [
        ("2021-05-30 15:59", guest_line, []),
        ("2021-05-30 16:00", guest_line, [(*alert, None)]),
        ("2021-05-02 08:00", line("C9", 1, "2021-05-02"), [(*alert, None)]),
        (
            "2021-06-10 12:00",
            line("10", 1, "2021-06-10"),
            [(*alert, datetime(2021, 6, 10))],
        ),
        ("2021-06-11 12:00", line("11", 1, "2021-05-20"), []),
    ]
    for batch_id, (received_at, row, expected_alerts) in enumerate(steps):
        job.apply(
            str(batch_id),
            create_local_df(
                spark,
                [(batch_id, datetime.fromisoformat(received_at), *row)],
                FEED_SCHEMA,
            ),
        )
        assert_rows_equal(job.read(), expected_alerts)


def test_new_workbooks_are_ingested_regardless_of_modification_time(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    job = LiveWorkbooks(spark, str(tmp_path / "out"))
    (export_dir / "first.xlsx").write_bytes(workbook([HEADER, *SMALL_SHOP[:7]]))
    # Simulate a corrupt export.
    (export_dir / "broken.xlsx").write_bytes(b"not a workbook")
    assert (
        job.catch_up(workbook_stream(spark, str(export_dir), files_per_batch=1)).count()
        == 6
    )

    (export_dir / "overlapping.xlsx").write_bytes(workbook([HEADER, *SMALL_SHOP[3:]]))
    os.utime(export_dir / "overlapping.xlsx", (10**9, 10**9))
    assert_rows_equal(
        job.catch_up(workbook_stream(spark, str(export_dir))),
        create_transactions_df(spark, SMALL_SHOP),
    )
    assert_rows_equal(
        job.rejected.read().select("file_name", "status"),
        [("broken.xlsx", "unreadable")],
    )


def test_stream_validates_same_named_workbooks_in_subdirectories_separately(
    spark, tmp_path
):
    # The corrupt export is synthetic.
    first_workbook, second_workbook = (
        workbook([HEADER, *lines]) for lines in (SMALL_SHOP[:7], SMALL_SHOP[7:])
    )
    content_by_dir = {
        "2024/q1": first_workbook,
        "branch=a": second_workbook,
        "b c": b"?",
    }
    for subdir, content in content_by_dir.items():
        (tmp_path / "exports" / subdir).mkdir(parents=True)
        (tmp_path / "exports" / subdir / "export.xlsx").write_bytes(content)
    job = LiveWorkbooks(spark, str(tmp_path / "out"))
    assert_rows_equal(
        job.catch_up(workbook_stream(spark, str(tmp_path / "exports"))),
        create_transactions_df(spark, SMALL_SHOP),
    )
    assert_rows_equal(job.rejected.read().select("file_name"), [("b c/export.xlsx",)])


def test_workbook_table_stream_matches_batch_result(spark, data_root):
    data_dir = data_root / "sf0.01"
    lines_df = read_workbooks(spark, str(data_dir / "invoice_workbooks.parquet")).lines
    assert_rows_equal(
        streams.stream_workbook_ingest(spark, str(data_dir)),
        clean_transactions(lines_df),
    )
