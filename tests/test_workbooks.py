"""Tests for reading and validating spreadsheet exports. All corrupt files are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.samples import SMALL_SHOP, as_exported, generate_messy_lines
from tests.workbook_builder import HEADER, RawCell, workbook
from tillmark.errors import MissingInputError
from tillmark.plans.ingest import ingest_workbooks
from tillmark.queries import ledger
from tillmark.runtime import create_local_df
from tillmark.schemas import LINE_COLUMNS, WORKBOOK_FILES_SCHEMA
from tillmark.sources.workbooks import decode_workbooks, read_workbooks

VALID_LINE = SMALL_SHOP[0]


def decode(spark, files):
    return decode_workbooks(
        create_local_df(spark, files.items(), WORKBOOK_FILES_SCHEMA)
    )


def test_lines_round_trip_across_workbook_variants(spark):
    lines = generate_messy_lines(6, 80)
    padded_header = [f" {heading}  " for heading in HEADER]
    files = {
        "shared": workbook([HEADER, *lines]),
        "inline": workbook(
            [padded_header, *lines], shared_strings=False, from_1904=True
        ),
        "unnamed cells": workbook([HEADER, *lines], named_cells=False),
        "reordered": workbook([("Remark", *row[::-1]) for row in [HEADER, *lines]]),
    }
    expected = [
        (name, row_number, *as_exported(line))
        for name in files
        for row_number, line in enumerate(lines, 2)
    ]
    assert_rows_equal(decode(spark, files).lines, expected)


def test_cell_values_are_coerced_to_column_types(spark):
    rows = [
        HEADER,
        (
            RawCell("><v>1.4E+8</v>"),
            85123.0,
            2.5,
            " 12 ",
            "2023-03-12 02:30:00",
            "1.00005",
            "104233.0",
            "NA",
        ),
        (None,) * 8 + ("a note beside the table",),
        ("", "", "", "", "", "", "", ""),
        (
            RawCell('t="str"><f>A1</f><v>007</v>'),
            None,
            RawCell('t="b"><v>1</v>'),
            3.0,
            None,
            1e-05,
            2**60,
            " ",
        ),
    ]
    assert [
        tuple(row)
        for row in decode(spark, {"mixed": workbook(rows)})
        .lines.sort("sheet_row")
        .collect()
    ] == [
        (
            "mixed",
            2,
            "140000000",
            "85123",
            "2.5",
            12,
            datetime(2023, 3, 12, 2, 30),
            Decimal("1.0001"),
            104233,
            "NA",
        ),
        ("mixed", 5, "007", None, "TRUE", 3, None, Decimal(0), 2**60, " "),
    ]


def test_validation_rejects_only_invalid_files(spark):
    valid_workbook = workbook([HEADER, VALID_LINE])
    invalid_values = {
        "words": {"quantity": "two dozen"},
        "fraction": {"customer_id": 7.5},
        "too many": {"quantity": 2**31},
        "too dear": {"unit_price": 10**10},
        "no such day": {"invoice_date": "2023-02-30 10:00:00"},
        "before the calendar": {"invoice_date": -5},
        "formula error": {"unit_price": RawCell('t="e"><v>#DIV/0!</v>')},
    }
    unreadable_files = {
        "empty": b"",
        "cut off": valid_workbook[:-40],
        "text": b"not a workbook",
        "broken sheet": workbook([HEADER, VALID_LINE], sheet_end="<row"),
        "broken and short": workbook([HEADER[1:], VALID_LINE[1:]], sheet_end="<row"),
    }
    missing_column_files = {
        "short": workbook([HEADER[:-1], VALID_LINE[:-1]]),
        "wrong case": workbook([[heading.lower() for heading in HEADER], VALID_LINE]),
        "header in row 2": workbook([(), HEADER, VALID_LINE]),
    }
    bad_value_files = {
        name: workbook(
            [HEADER, VALID_LINE, (), *[VALID_LINE._replace(**overrides)] * 2]
        )
        for name, overrides in invalid_values.items()
    }
    valid_files = {
        "whole": valid_workbook,
        "copy": valid_workbook,
        "header only": workbook([HEADER]),
    }
    decoded = decode(
        spark, valid_files | unreadable_files | missing_column_files | bad_value_files
    )

    assert_rows_equal(
        decoded.verdicts,
        [
            ("whole", "ok", 1, None),
            ("copy", "ok", 1, None),
            ("header only", "ok", 0, None),
        ]
        + [(name, "unreadable", None, None) for name in unreadable_files]
        + [(name, "missing_column", None, None) for name in missing_column_files]
        + [(name, "bad_value", 3, 4) for name in bad_value_files],
    )
    assert_rows_equal(
        decoded.lines, [("whole", 2, *VALID_LINE), ("copy", 2, *VALID_LINE)]
    )


def test_random_corruption_does_not_fail_job_or_alter_lines(spark):
    rng = random.Random(2)
    valid_workbook = workbook([HEADER, VALID_LINE])
    files = {}
    for i in range(1500):
        content = bytearray(valid_workbook)
        content[rng.randrange(len(content))] = rng.randrange(256)
        files[str(i)] = bytes(content)
    decoded = decode(spark, files)
    assert decoded.verdicts.count() == len(files)
    assert_rows_equal(decoded.lines.select(*LINE_COLUMNS).distinct(), [VALID_LINE])


def test_ingests_directory_and_reports_empty_files(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "first half.xlsx").write_bytes(workbook([HEADER, *SMALL_SHOP[:9]]))
    (export_dir / "100% crème.XLSX").write_bytes(workbook([HEADER, *SMALL_SHOP[9:]]))
    (export_dir / "not yet.xlsx").write_bytes(b"")
    (export_dir / "notes.txt").write_text("not an export")

    ingested_df = ingest_workbooks(spark, str(export_dir), str(tmp_path / "out"))
    assert_rows_equal(ingested_df.select(*LINE_COLUMNS), SMALL_SHOP)
    assert_rows_equal(
        ingested_df.select("file_name").distinct(),
        [("first half.xlsx",), ("100% crème.XLSX",)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_files"))
    assert_rows_equal(rejected_df, [("not yet.xlsx", "unreadable", None, None)])
    assert read_workbooks(spark, str(export_dir / "first half.xlsx")).lines.count() == 9


def test_same_named_files_in_subdirectories_are_validated_separately(spark, tmp_path):
    valid_workbook = workbook([HEADER, VALID_LINE])
    # The truncated and empty exports are synthetic.
    content_by_dir = {
        "": valid_workbook,
        "2024/q1/": valid_workbook,
        "branch=a/": valid_workbook,
        "branch=b/": valid_workbook[:-99],
        "branch c/": b"",
    }
    for subdir, content in content_by_dir.items():
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / subdir / "export.xlsx").write_bytes(content)
    decoded = read_workbooks(spark, str(tmp_path))
    assert_rows_equal(
        decoded.lines,
        [
            (f"{subdir}export.xlsx", 2, *VALID_LINE)
            for subdir in list(content_by_dir)[:3]
        ],
    )
    assert_rows_equal(
        decoded.rejected.select("file_name"),
        [("branch=b/export.xlsx",), ("branch c/export.xlsx",)],
    )


def test_missing_directory_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="XLSX exports"):
        read_workbooks(spark, str(tmp_path / "nowhere"))


def test_validated_row_count_matches_ingested_row_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    validation_df = ledger.workbook_validation(spark, data_dir)
    valid_row_count = (
        validation_df.filter("status = 'ok'").agg(F.sum("data_rows")).first()[0]
    )
    assert valid_row_count == ledger.workbook_ingest(spark, data_dir).count() > 0
