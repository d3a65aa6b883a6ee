"""Tests for in-memory parsing of small sheets and streaming of large ones. All data and corruption are synthetic."""

from unittest import mock

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import as_exported, generate_messy_lines
from tests.test_workbooks import decode
from tests.workbook_builder import HEADER, workbook
from tillmark.sources import sheets

LINES = generate_messy_lines(6, 80)


def test_small_sheet_is_parsed_in_memory_and_resolves_each_column_once():
    with (
        mock.patch.object(
            sheets.ElementTree,
            "iterparse",
            side_effect=AssertionError("parsed as a stream"),
        ),
        mock.patch.object(
            sheets, "_column_number", wraps=sheets._column_number
        ) as column_number_spy,
    ):
        rows = list(sheets.FirstSheetReader(workbook([HEADER, *LINES])).rows())
    assert (len(rows), column_number_spy.call_count) == (len(LINES) + 1, len(HEADER))


def test_large_sheet_uses_streaming_parser():
    with mock.patch.object(
        sheets.ElementTree, "parse", side_effect=AssertionError("parsed whole")
    ):
        rows = sheets.FirstSheetReader(workbook([HEADER] * 6000)).rows()
        assert sum(1 for _ in rows) == 6000


@pytest.mark.parametrize("whole_part_bytes", [0, 2**20])
def test_both_parsers_return_same_lines_and_validation_results(
    spark, monkeypatch, whole_part_bytes
):
    monkeypatch.setattr(sheets, "_WHOLE_PART_BYTES", whole_part_bytes)
    decoded = decode(
        spark,
        {
            "whole": workbook([HEADER, *LINES]),
            "cut": workbook([HEADER, *LINES], sheet_end="<row"),
        },
    )
    assert_rows_equal(
        decoded.lines,
        [
            ("whole", row_number, *as_exported(line))
            for row_number, line in enumerate(LINES, 2)
        ],
    )
    assert_rows_equal(
        decoded.verdicts.select("file_name", "status"),
        [("whole", "ok"), ("cut", "unreadable")],
    )
