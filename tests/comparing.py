"""Helpers for order-independent row comparison and for running reference SQL on a data directory."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7e}") for value in row if isinstance(value, float)
        ]

    normalized_rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(normalized_rows, key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Decimals are cast to floats, and floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _normalize_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (found, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the invoice tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("invoice_*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows_equal(arrow_to_rows(actual), arrow_to_rows(expected))
