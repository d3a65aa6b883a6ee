"""Test CSV export ingestion and table reads and writes. The malformed records are synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows_equal
from tests.samples import (
    EDGE_CASE_STRINGS,
    SMALL_SHOP,
    as_exported,
    create_transactions_df,
    line,
    generate_messy_lines,
)
from tillmark.errors import MissingColumnsError, MissingInputError, OutputExistsError
from tillmark.plans.ingest import ingest_csv
from tillmark.queries import ledger
from tillmark.runtime import create_local_df
from tillmark.schemas import (
    CSV_FILES_SCHEMA,
    EXPORT_COLUMN_MAPPING,
    LINE_COLUMNS,
    INVOICE_LINES_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from tillmark.sources.csv_exports import decode_csv, read_csv_exports
from tillmark.sources.tables import TableFolder, read_table

HEADER = ",".join(EXPORT_COLUMN_MAPPING)
VALID_CSV_ROW = "1,A,Mug,2,2023-01-05 10:00:00,1.50000,104233.0,UK"
EXPECTED_LINE = ("1", "A", "Mug", 2, datetime(2023, 1, 5, 10), 1.5, 104233, "UK")


def export(lines, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [EXPORT_COLUMN_MAPPING, *map(as_exported, lines)]
    )
    return buffer.getvalue()


def decode(spark, files):
    return decode_csv(create_local_df(spark, files.items(), CSV_FILES_SCHEMA))


def test_lines_round_trip_across_csv_dialects(spark):
    lines = [
        *generate_messy_lines(7, 80),
        line("1", 1, None, description='a "long", long\nnote ' * 20_000),
    ]
    files = {
        "windows": "\N{BOM}" + export(lines, lineterminator="\r\n"),
        "all quoted": export(lines, lineterminator="\n", quoting=csv.QUOTE_ALL),
        "blank lines": export(lines, lineterminator="\r\n\r\n\n"),
        "no last break": export(lines).removesuffix("\r\n"),
    }
    decoded = decode(spark, files | {"empty": "", "header only": HEADER})
    assert_rows_equal(
        decoded.lines, [(name, *as_exported(row)) for name in files for row in lines]
    )
    assert decoded.rejected.isEmpty()


def test_skewed_file_is_split_across_partitions_without_data_loss(spark):
    files = {
        "huge": f"{HEADER}\n" + f"{VALID_CSV_ROW}\n" * 30_000,
        "small": f"{HEADER}\n{VALID_CSV_ROW}\n",
    }
    partition_counts_df = (
        decode(spark, files).lines.groupBy("file_name", spark_partition_id()).count()
    )
    assert_rows_equal(
        partition_counts_df.groupBy("file_name").sum("count"),
        [("huge", 30_000), ("small", 1)],
    )
    assert (
        partition_counts_df.filter("file_name = 'huge'").count()
        == spark.sparkContext.defaultParallelism
    )


def test_invalid_records_are_rejected_without_affecting_adjacent_records(spark):
    reasons = {
        VALID_CSV_ROW + ",extra": "wrong_field_count",
        "1,A,Mug": "wrong_field_count",
        " ": "wrong_field_count",
        HEADER: "bad_quantity",
        VALID_CSV_ROW.replace(",2,", ",2 boxes,"): "bad_quantity",
        VALID_CSV_ROW.replace("01-05", "02-30"): "bad_invoice_date",
        VALID_CSV_ROW.replace("1.50000", '"3,75"'): "bad_unit_price",
        VALID_CSV_ROW.replace("1.50000", "NaN"): "bad_unit_price",
        VALID_CSV_ROW.replace("1.50000", "1.50001"): "bad_unit_price",
        VALID_CSV_ROW.replace("104233.0", "104233.5"): "bad_customer_id",
    }
    decoded = decode(
        spark,
        {
            "file": f"{HEADER}\n"
            + "".join(f"{record}\n{VALID_CSV_ROW}\n" for record in reasons)
        },
    )
    assert_rows_equal(decoded.lines, [("file", *EXPECTED_LINE)] * len(reasons))
    assert_rows_equal(
        decoded.rejected,
        [
            ("file", 2 * n + 1, reasons[record], record)
            for n, record in enumerate(reasons)
        ],
    )


def test_quote_in_unquoted_field_is_literal(spark):
    row_with_quote = VALID_CSV_ROW.replace("Mug", '12" plate')
    lines_df = decode(
        spark, {"file": f"{HEADER}\n{row_with_quote}\n{row_with_quote}\n,,,,,,,"}
    ).lines
    assert_rows_equal(
        lines_df.select("description"), [('12" plate',), ('12" plate',), (None,)]
    )


def test_parsing_generated_exports_matches_stdlib_csv_reader(spark, data_root):
    def make_int_parser(dtype):
        return lambda text: int(dtype(text.removesuffix(".0")))

    def parse_price(text):
        return Decimal(text) if Decimal(text).is_finite() else int(text)

    converters = [
        str,
        str,
        str,
        make_int_parser(np.int32),
        datetime.fromisoformat,
        parse_price,
        make_int_parser(np.int64),
        str,
    ]
    data_dir = data_root / "sf0.01"
    valid = []
    invalid = []
    for file in pq.read_table(data_dir / "invoice_csv_files.parquet").to_pylist():
        records = list(
            filter(None, csv.reader(io.StringIO(file["file_body"], newline="")))
        )
        for record_no, record in enumerate(records[1:], 1):
            try:
                values = [
                    convert(text) if text else None
                    for convert, text in zip(converters, record, strict=True)
                ]
                valid.append((file["file_name"], *values))
            except (ValueError, ArithmeticError):
                invalid.append((file["file_name"], record_no))

    assert_rows_equal(ledger.csv_ingest(spark, str(data_dir)), valid)
    assert_rows_equal(
        ledger.csv_rejected_records(spark, str(data_dir)).select(
            "file_name", "record_no"
        ),
        invalid,
    )


def test_directory_ingestion_quarantines_invalid_records(spark, tmp_path):
    (tmp_path / "week 1.csv").write_bytes(
        ("\N{BOM}" + export(SMALL_SHOP) + "too,short\n").encode()
    )
    (tmp_path / "week 2.csv").write_bytes(b"")
    saved_df = ingest_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(saved_df.select(*LINE_COLUMNS), SMALL_SHOP)
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_records"))
    assert_rows_equal(
        rejected_df, [("week 1.csv", 18, "wrong_field_count", "too,short")]
    )


def test_reading_nested_files_in_small_splits_matches_in_memory_decoding(
    spark, data_root, tmp_path
):
    generated_files = pq.read_table(
        data_root / "sf0.01" / "invoice_csv_files.parquet"
    ).to_pylist()
    multiline_texts = [
        "\n",
        '\n\n"',
        '",\r\n,"',
        '12" by 3"\n""',
        "\r\n\r\n",
        'a "long", long\nnote ' * 900,
    ]
    lines = [
        *generate_messy_lines(7, 80),
        *[line(text, 1, None, "1", 1, text, text, text) for text in multiline_texts],
    ]
    row_with_quote = VALID_CSV_ROW.replace("Mug", '12" plate')
    files = {
        f"2023/{file['file_name']}": file["file_body"] for file in generated_files
    } | {
        "branch=a/export.csv": "\N{BOM}" + export(lines, lineterminator="\r\n\r\n\n"),
        "branch=b/export.csv": export(
            lines, lineterminator="\n", quoting=csv.QUOTE_ALL
        ).removesuffix("\n"),
        "1+1 100% é/inches.CSV": f"{HEADER}\n{row_with_quote}\n{VALID_CSV_ROW}\n{row_with_quote},\n",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    for actual, expected in zip(
        read_csv_exports(small_split_session, str(tmp_path)), decode(spark, files)
    ):
        assert_rows_equal(actual, expected)


def test_failed_overwrite_preserves_existing_table(spark, small_shop, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    saved_df = tables.write("clean_transactions", small_shop)
    with pytest.raises(PySparkException):
        tables.write(
            "clean_transactions", small_shop.filter("1 / (customer_id - 5) < 9")
        )
    assert_rows_equal(tables.read("clean_transactions"), small_shop)
    assert [path.name for path in tmp_path.iterdir()] == ["clean_transactions"]

    assert (
        tables.write("clean_transactions", saved_df.filter("customer_id = 5")).count()
        == 1
    )
    assert_rows_equal(
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*"))), small_shop
    )


def test_edge_case_strings_round_trip_after_csv_overwrite(spark, tmp_path):
    texts = [
        *filter(None, EDGE_CASE_STRINGS),
        None,
        "\r",
        "end\r",
        "nul\x00byte",
        "\N{BOM}mark",
        '"open',
        'close"',
    ]
    lines = [
        line(
            text, 2**62 + 1, "2023-03-12 02:30:00.000001", "0.0001", 1, text, text, text
        )
        for text in texts
    ]
    transactions_df = create_transactions_df(spark, lines)
    tables = TableFolder(spark, str(tmp_path), "csv")
    for _ in range(2):
        tables.write("clean_transactions", transactions_df)
    assert_rows_equal(tables.read("clean_transactions"), transactions_df)


def test_float_formatted_ids_are_read_as_integers(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(f"{','.join(LINE_COLUMNS)}\n{VALID_CSV_ROW}\n")
    assert_rows_equal(
        read_table(spark, str(tmp_path / "lines.csv"), INVOICE_LINES_SCHEMA, "csv"),
        [EXPECTED_LINE],
    )


def test_read_raises_on_missing_table_missing_columns_or_partial_write(
    spark, small_shop, tmp_path
):
    tables = TableFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="clean_transactions"):
        tables.read("clean_transactions")
    tables.write("narrow", small_shop.drop("country"))
    with pytest.raises(MissingColumnsError, match="country"):
        tables.read("narrow", TRANSACTIONS_SCHEMA)
    (tmp_path / "narrow" / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="finished table"):
        tables.read("narrow", TRANSACTIONS_SCHEMA)


def test_write_refuses_to_overwrite_directory_with_unrelated_files(
    spark, small_shop, tmp_path
):
    unrelated_file = tmp_path / "clean_transactions" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(OutputExistsError):
        TableFolder(spark, str(tmp_path)).write("clean_transactions", small_shop)
    assert unrelated_file.exists()
