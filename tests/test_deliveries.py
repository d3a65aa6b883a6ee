"""Test incremental batch merges into persisted tables, including replays and interrupted runs."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from tests.comparing import assert_rows_equal
from tests.samples import (
    SMALL_SHOP,
    create_transactions_df,
    line,
    create_lines_df,
    generate_messy_lines,
)
from tests.stopping import Stopped, fail_before_marker_write
from tillmark.errors import OutputExistsError
from tillmark.operators.features import customer_features
from tillmark.plans.deliveries import HISTORY, CustomerFeatureStore, Ledger
from tillmark.runtime import create_local_df
from tillmark.schemas import FEED_SCHEMA, INVOICE_LINES_SCHEMA, build_schema
from tillmark.sources.incremental import (
    DeduplicatedTable,
    AppendOnlyTable,
    UpsertTable,
    SnapshotTable,
    cluster_by_day,
)
from tillmark.sources.tables import TableFolder

INCREMENTAL_BATCH = [
    SMALL_SHOP[3],
    line("C1002", 2, "2021-05-03 10:00", "5", -4),
    line("1005", 1, "2020-12-24 10:00", "7"),
    line("2001", 3, "2021-03-01 10:00", "7"),
    line("2002", 6, "2021-05-02 10:00", "7"),
    line("2003", 7, None, "7"),
    line(None, 4, "2021-06-01 10:00", "7"),
]
EXPECTED_CHANGES = [
    (1, "updated"),
    (2, "unchanged"),
    (3, "updated"),
    (4, "unchanged"),
    (5, "unchanged"),
    (6, "inserted"),
]


@pytest.mark.parametrize("broadcast_limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_append_inserts_only_new_rows(spark, tmp_path, broadcast_limit):
    table = DeduplicatedTable(
        spark,
        str(tmp_path),
        INVOICE_LINES_SCHEMA,
        cluster_by_day("invoice_date"),
        broadcast_limit=broadcast_limit,
    )
    lines = generate_messy_lines(9, 120)
    batches = {"007": lines[:120], "idle": [], "2024-03": lines[60:], "again": lines}
    first_seen = {row: name for name in reversed(batches) for row in batches[name]}
    for name, rows in batches.items():
        inserted_df = table.append(name, create_lines_df(spark, rows))
        assert_rows_equal(
            inserted_df, [row for row in first_seen if first_seen[row] == name]
        )
    assert table.batches() == list(batches)
    assert_rows_equal(table.read(), [(*row, name) for row, name in first_seen.items()])


def test_uncommitted_batch_is_invisible_and_retry_is_idempotent(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.merge(HISTORY, create_lines_df(spark, SMALL_SHOP))
    with fail_before_marker_write("clean_transactions"), pytest.raises(Stopped):
        ledger.merge("may", create_lines_df(spark, INCREMENTAL_BATCH))
    assert ledger.read().count() == 11

    for _ in range(2):
        ledger.merge("may", create_lines_df(spark, INCREMENTAL_BATCH))
        assert_rows_equal(
            ledger.read().drop("loaded_in"),
            create_transactions_df(spark, SMALL_SHOP + INCREMENTAL_BATCH),
        )


def test_retry_archives_output_of_interrupted_runs(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), build_schema(id=LongType()))
    for num_rows in (1, 2):
        with fail_before_marker_write("_commits"), pytest.raises(Stopped):
            table.append("first", spark.range(num_rows))
    assert table.append("first", spark.range(3)).count() == table.read().count() == 3
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted((tmp_path / "_replaced").iterdir())
    ] == [1, 2]


def test_month_is_merged_again_when_new_rows_arrive(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    feed = [(i, datetime(2024, 3, 1 + i), *row) for i, row in enumerate(SMALL_SHOP)]
    for batch_rows in (feed[:5], feed, feed):
        ledger.merge_by_month(create_local_df(spark, batch_rows, FEED_SCHEMA))
    assert len(ledger.table.batches()) == 2
    assert_rows_equal(
        ledger.read(),
        create_transactions_df(spark, SMALL_SHOP).withColumn(
            "loaded_in", lit("2024-03")
        ),
    )


def test_distinct_batches_with_same_size_and_month_are_both_merged(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    first_batch = SMALL_SHOP[2:5]
    second_batch = SMALL_SHOP[5:8]
    for lines in (first_batch, second_batch, first_batch[::-1]):
        ledger.merge_by_month(
            create_local_df(
                spark, [(0, datetime(2024, 3, 9), *row) for row in lines], FEED_SCHEMA
            )
        )
    assert ledger.table.size() == 2
    assert_rows_equal(
        ledger.read().drop("loaded_in"),
        create_transactions_df(spark, first_batch + second_batch),
    )


def test_rows_differing_only_in_null_position_are_not_deduplicated(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), INVOICE_LINES_SCHEMA)
    for batch, (code, description) in {"one": ("A", None), "two": (None, "A")}.items():
        batch_df = create_lines_df(
            spark, [line("1", 1, None, code=code, description=description)]
        )
        assert table.append(batch, batch_df).count() == 1


@pytest.mark.parametrize(
    "broadcast_limit", [0, 10_000], ids=["large batch", "small batch"]
)
def test_merge_scans_only_digests_for_affected_days(spark, tmp_path, broadcast_limit):
    table = DeduplicatedTable(
        spark,
        str(tmp_path),
        INVOICE_LINES_SCHEMA,
        cluster_by_day("invoice_date"),
        broadcast_limit,
    )
    table.append(HISTORY, create_lines_df(spark, SMALL_SHOP))
    late_lines = [
        line("1", 1, datetime(1950 + month // 12, 1 + month % 12, 1))
        for month in range(240)
    ]
    with mock.patch.object(
        DeduplicatedTable, "_commit", side_effect=Stopped
    ) as mock_commit, pytest.raises(Stopped):
        table.append("late", create_lines_df(spark, late_lines))
    plan = (
        mock_commit.call_args.args[-1]._jdf.queryExecution().executedPlan().toString()
    )
    (scan,) = re.findall("FileScan parquet.*", plan)
    assert "PushedFilters: [In(_cluster" in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == {
        "_cluster",
        "_digest_0",
        "_digest_1",
    }


def test_compaction_limits_number_of_directories_read(spark, tmp_path):
    schema = build_schema(key=LongType(), value=LongType())
    append_table = AppendOnlyTable(spark, f"{tmp_path}/a", schema)
    upsert_table = UpsertTable(spark, f"{tmp_path}/b", schema, key="key")
    for table in (append_table, upsert_table):
        for i in range(18):
            table.append(f"b{i}", create_local_df(spark, [(i % 5, i)], schema))
        assert (
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
            == 18 - len(table.superseded())
            == 4
        )
    assert_rows_equal(append_table.read(), [(i % 5, i, f"b{i}") for i in range(18)])
    assert_rows_equal(
        append_table.append("b3", create_local_df(spark, [], schema)), [(3, 3)]
    )
    assert_rows_equal(upsert_table.read(), [(i % 5, i, f"b{i}") for i in range(13, 18)])


def test_batch_does_not_read_or_rewrite_features_of_unaffected_customers(
    spark, tmp_path
):
    store = CustomerFeatureStore(spark, str(tmp_path))
    features_dir = tmp_path / "customer_features"
    store.apply(HISTORY, create_lines_df(spark, SMALL_SHOP))
    for part_file in features_dir.glob("batch-*/part-*"):
        # Corrupt the file so that any attempt to read it fails.
        part_file.write_bytes(b"unreadable")
    store.apply("may", create_lines_df(spark, INCREMENTAL_BATCH))
    written_df = spark.read.parquet(str(features_dir / "batch-0000000001")).select(
        "customer_id", "change_type"
    )
    assert_rows_equal(
        written_df, [change for change in EXPECTED_CHANGES if change[1] != "unchanged"]
    )


def test_merge_into_non_incremental_table_raises(spark, small_shop, tmp_path):
    TableFolder(spark, str(tmp_path)).write("clean_transactions", small_shop)
    with pytest.raises(OutputExistsError):
        Ledger(spark, str(tmp_path)).merge(
            "may", create_lines_df(spark, INCREMENTAL_BATCH)
        )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_late_arriving_lines_recompute_affected_customers_and_update_recency_for_all(
    spark, tmp_path, broadcast_limit
):
    store = CustomerFeatureStore(spark, str(tmp_path), broadcast_limit)
    store.apply(HISTORY, create_lines_df(spark, SMALL_SHOP))
    updated_df = store.apply("may", create_lines_df(spark, INCREMENTAL_BATCH))
    expected = customer_features(
        create_transactions_df(spark, SMALL_SHOP + INCREMENTAL_BATCH)
    ).collect()
    assert_rows_equal(updated_df.drop("change_type"), expected)
    assert_rows_equal(updated_df.select("customer_id", "change_type"), EXPECTED_CHANGES)

    replayed_df = store.apply("may-resent", create_lines_df(spark, INCREMENTAL_BATCH))
    assert_rows_equal(replayed_df, [(*row, "unchanged") for row in expected])


def test_interrupted_update_keeps_features_readable_and_next_update_recovers(
    spark, tmp_path
):
    store = CustomerFeatureStore(spark, str(tmp_path))
    initial_rows = store.apply(HISTORY, create_lines_df(spark, SMALL_SHOP)).collect()
    with fail_before_marker_write("customer_features"), pytest.raises(Stopped):
        store.apply("may", create_lines_df(spark, INCREMENTAL_BATCH))
    assert_rows_equal(store.read(), initial_rows)

    june_batch = [line("2003", 7, "2021-06-02 10:00")]
    recovered_df = store.apply("june", create_lines_df(spark, june_batch)).drop(
        "change_type"
    )
    assert_rows_equal(
        recovered_df,
        customer_features(
            create_transactions_df(spark, SMALL_SHOP + INCREMENTAL_BATCH + june_batch)
        ),
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), INVOICE_LINES_SCHEMA)
    table.update("one", lambda _: create_lines_df(spark, SMALL_SHOP))
    with pytest.raises(PySparkException):
        table.update(
            "two",
            lambda df: df.withColumn("quantity", (1 / col("quantity")).cast("int")),
        )
    assert_rows_equal(table.read(), SMALL_SHOP)

    assert table.update("two", lambda df: df.filter("customer_id = 5")).count() == 1
    assert table.superseded() == [f"{tmp_path}/batch-0000000000"]


@pytest.mark.parametrize("name", ["", "../elsewhere", "a/b", "*"])
def test_rejects_path_unsafe_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        Ledger(spark, str(tmp_path)).merge(name, create_lines_df(spark, SMALL_SHOP))
