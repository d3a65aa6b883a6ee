"""Read and write full tables, as Parquet by default or as CSV for data exchange."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from tillmark.errors import MissingInputError, require_columns
from tillmark.runtime import run_concurrently
from tillmark.schemas import ANALYSIS_TABLE_SCHEMAS
from tillmark.sources import storage

FileFormat = Literal["parquet", "csv"]

_TABLE_FILES_GLOB = "{part-*,_*,.*.crc}"

# Doubled quotes, preserved whitespace and a fixed line separator let any text round-trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read the columns in ``schema``, raising an error if the table or any column is missing."""
    storage.require_path_exists(spark, path, "a table")
    if file_format == "csv":
        return _read_csv(spark, path, schema)
    # An explicit schema alone would silently fill missing columns with nulls.
    require_columns(
        spark.read.parquet(path).columns, schema.names, f"the table at {path}"
    )
    return spark.read.schema(schema).parquet(path).select(schema.names)


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table, parsing long columns as decimals first because other tools write IDs like ``17850.0``."""
    read_schema = StructType(
        [
            (
                StructField(field.name, DecimalType(20, 0))
                if field.dataType == LongType()
                else field
            )
            for field in schema
        ]
    )
    df = spark.read.schema(read_schema).options(**_CSV_READ_OPTIONS).csv(path)
    return df.select([col(field.name).cast(field.dataType) for field in schema])


def write_table(
    df: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. An existing table is replaced only after the write succeeds."""
    spark = df.sparkSession
    with storage.replacing(spark, path, _TABLE_FILES_GLOB) as write_path:
        df.write.save(
            write_path,
            file_format,
            **(_CSV_WRITE_OPTIONS if file_format == "csv" else {}),
        )
    if file_format == "csv":
        return _read_csv(spark, path, df.schema)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """A job's named tables, each stored in its own subdirectory of ``root``."""

    spark: SparkSession
    root: str
    file_format: FileFormat = "parquet"

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has data files and no in-progress or interrupted write."""
        path = self.path(name)
        has_data_files = storage.count_entries(self.spark, path, "part-*") > 0
        return has_data_files and not storage.exists(self.spark, f"{path}/_temporary")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. ``schema`` is optional for the standard analysis tables."""
        if not self.has(name):
            raise MissingInputError(
                f"Cannot find a finished table at {self.path(name)}"
            )
        table_schema = schema or ANALYSIS_TABLE_SCHEMAS[name]
        return read_table(self.spark, self.path(name), table_schema, self.file_format)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. Standard tables are conformed to their declared schema."""
        if name in ANALYSIS_TABLE_SCHEMAS:
            require_columns(
                df.columns, ANALYSIS_TABLE_SCHEMAS[name].names, f"the rows for {name}"
            )
            df = df.to(ANALYSIS_TABLE_SCHEMAS[name])
        return write_table(df, self.path(name), self.file_format)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the saved tables by name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )
