"""Ingestion jobs that load exports into typed tables and record rejected files and records."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.csv_exports import read_csv_exports
from tillmark.sources.tables import TableFolder
from tillmark.sources.workbooks import read_workbooks


def ingest_workbooks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``invoice_lines`` and ``rejected_files`` from XLSX exports; return the saved lines."""
    parsed = read_workbooks(spark, source)
    builders = {
        "invoice_lines": lambda: parsed.lines,
        "rejected_files": lambda: parsed.rejected,
    }
    return TableFolder(spark, output).write_all(builders)["invoice_lines"]


def ingest_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``invoice_lines`` and ``rejected_records`` from CSV exports; return the saved lines."""
    parsed = read_csv_exports(spark, source)
    builders = {
        "invoice_lines": lambda: parsed.lines,
        "rejected_records": lambda: parsed.rejected,
    }
    return TableFolder(spark, output).write_all(builders)["invoice_lines"]
