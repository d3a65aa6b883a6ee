"""Parse spreadsheet exports into typed invoice lines, with a validation result for each file.

Spark has no XLSX source, so tasks parse their workbooks into rows of cell text. Spark handles the
rest: converting types, detecting invalid values and rejecting any file that contains one.
"""

import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from tillmark.functions import parsing
from tillmark.runtime import broadcast_if_small, materialize, ensure_parallelism
from tillmark.schemas import (
    EXPORT_COLUMN_MAPPING,
    LINE_COLUMNS,
    WORKBOOK_FILES_SCHEMA,
    build_schema,
)
from tillmark.sources.exports import read_files
from tillmark.sources.sheets import Cell, FirstSheetReader, plain_number

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
BAD_VALUE = "bad_value"

_RAW_ROWS_SCHEMA = build_schema(
    file_name=StringType(),
    sheet_row=IntegerType(),
    file_fault=StringType(),
    date_is_serial=BooleanType(),
    counts_from_1904=BooleanType(),
    **dict.fromkeys(LINE_COLUMNS, StringType()),
)
_NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_id")
_ROWS_PER_BATCH = 10_000

# Exceptions that reading a corrupt archive, compressed stream or XML part can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)


class DecodedWorkbooks(NamedTuple):
    """Invoice ``lines`` from the valid files, and one validation result per file in ``verdicts``."""

    lines: DataFrame
    verdicts: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The validation results of the rejected files."""
        return self.verdicts.where(col("status") != OK)


def _find_columns(header: dict[int, Cell]) -> dict[str, int]:
    """Map each line column to its leftmost header position, or return an empty dict if any is missing."""
    header_positions = {
        text.strip(): position
        for position, (text, _) in sorted(header.items(), reverse=True)
    }
    if not header_positions.keys() >= EXPORT_COLUMN_MAPPING.keys():
        return {}
    return {
        column: header_positions[header_name]
        for header_name, column in EXPORT_COLUMN_MAPPING.items()
    }


def _extract_line_fields(
    cells: dict[int, Cell], column_positions: dict[str, int]
) -> dict:
    """Return a sheet row's values keyed by line column, or an empty dict if all of those cells are empty."""
    fields = {}
    for column, position in column_positions.items():
        if position in cells:
            text, is_number = cells[position]
            fields[column] = (
                plain_number(text)
                if not is_number and column in _NUMERIC_COLUMNS
                else text
            )
            if column == "invoice_date":
                fields["date_is_serial"] = is_number
    return fields


def _parse_workbook(file_name: str, content: bytes) -> Iterator[dict]:
    """Yield the non-empty data rows, then a trailer record with the file-level error, if any."""
    column_positions: dict[str, int] = {}
    try:
        sheet = FirstSheetReader(content)
        for row_number, cells in sheet.rows():
            if row_number == 1:
                column_positions = _find_columns(cells)
            elif fields := _extract_line_fields(cells, column_positions):
                yield dict(
                    fields,
                    file_name=file_name,
                    sheet_row=row_number,
                    counts_from_1904=sheet.counts_from_1904,
                )
        file_error = None if column_positions else MISSING_COLUMN
    except _CORRUPT_FILE_ERRORS:
        file_error = UNREADABLE
    yield {"file_name": file_name, "file_fault": file_error}


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(to_arrow_schema(_RAW_ROWS_SCHEMA))
    rows = (
        row
        for batch in batches
        for file_name, content in zip(batch["file_name"], batch["file_body"])
        for row in _parse_workbook(file_name.as_py(), content.as_py())
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _parse_typed_rows(files_df: DataFrame) -> DataFrame:
    """Parse workbooks into typed rows, setting ``unfit`` where a non-null value failed type conversion."""
    date_text = col("invoice_date")
    typed_cols = {
        "quantity": parsing.parse_integer(col("quantity"), IntegerType()),
        "invoice_date": when(
            col("date_is_serial"),
            parsing.parse_excel_serial_date(date_text, col("counts_from_1904")),
        ).otherwise(parsing.parse_clock_time(date_text)),
        "unit_price": parsing.parse_price(col("unit_price")),
        "customer_id": parsing.parse_integer(col("customer_id"), LongType()),
    }
    non_null_count = sum(col(name).isNotNull().cast("int") for name in typed_cols)
    return (
        ensure_parallelism(files_df.select(WORKBOOK_FILES_SCHEMA.names))
        .mapInArrow(_parse_workbook_batches, _RAW_ROWS_SCHEMA)
        .withColumns({"entered": non_null_count, **typed_cols})
        .withColumn("unfit", non_null_count < col("entered"))
        .select("file_name", "sheet_row", "file_fault", "unfit", *LINE_COLUMNS)
    )


def _aggregate_validation_results(rows_df: DataFrame) -> DataFrame:
    file_error = F.max("file_fault")
    # max() on a string forces a sort-based aggregation, so pre-aggregate to at most two rows per file.
    preaggregated_df = rows_df.groupBy("file_name", "file_fault").agg(
        count("sheet_row").alias("rows"),
        F.min(when(col("unfit"), col("sheet_row"))).alias("bad"),
    )
    return preaggregated_df.groupBy("file_name").agg(
        coalesce(
            file_error, when(F.min("bad").isNull(), OK).otherwise(BAD_VALUE)
        ).alias("status"),
        when(file_error.isNull(), F.sum("rows")).alias("data_rows"),
        when(file_error.isNull(), F.min("bad")).alias("first_bad_row"),
    )


def read_workbook_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file_name`` and ``file_body`` from a directory of XLSX files, a single file, or a table of files."""
    return read_files(spark, location, "xlsx", WORKBOOK_FILES_SCHEMA)


def validate_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one validation result per file without materializing its invoice lines."""
    return _aggregate_validation_results(_parse_typed_rows(files_df))


def decode_workbooks(files_df: DataFrame) -> DecodedWorkbooks:
    """Parse each file once into invoice lines and a validation result. Invalid files do not affect the others."""
    rows_df = materialize(_parse_typed_rows(files_df))
    validation_df = materialize(_aggregate_validation_results(rows_df))
    rejected_files_df = broadcast_if_small(
        validation_df.where(col("status") != OK).select("file_name")
    )
    lines_df = rows_df.where(col("sheet_row").isNotNull()).join(
        rejected_files_df, "file_name", "left_anti"
    )
    return DecodedWorkbooks(
        lines_df.select("file_name", "sheet_row", *LINE_COLUMNS), validation_df
    )


def read_workbooks(spark: SparkSession, location: str) -> DecodedWorkbooks:
    """Read and decode the workbooks at ``location``."""
    return decode_workbooks(read_workbook_files(spark, location))
