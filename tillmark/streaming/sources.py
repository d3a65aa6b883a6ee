"""Streaming sources for feed rows and workbook files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillmark.errors import require_columns
from tillmark.schemas import FEED_SCHEMA, WORKBOOK_FILES_SCHEMA, build_schema
from tillmark.sources import exports, storage

_BINARY_FILES_SCHEMA = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

# Spark ignores files a week older than the newest by default, but a late export must still load.
_MAX_FILE_AGE = "36500d"
_MAX_BYTES_PER_BATCH = 64 * 2**30


def _read_file_stream(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType,
    files_per_batch: int | None,
    **options: str,
) -> DataFrame:
    storage.require_path_exists(spark, location, "the stream's input")
    if file_format == "parquet" and storage.count_entries(spark, location, "*.parquet"):
        # Validate first: with an explicit schema, Spark silently fills missing columns with nulls.
        require_columns(
            spark.read.parquet(location).columns,
            schema.names,
            f"the files at {location}",
        )
    if storage.is_file(spark, location):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    else:
        options["maxBytesPerTrigger"] = str(_MAX_BYTES_PER_BATCH)
    return spark.readStream.load(
        location, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )


def feed_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream invoice lines from Parquet files landing at ``location``."""
    return _read_file_stream(spark, location, "parquet", FEED_SCHEMA, files_per_batch)


def workbook_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream XLSX exports from a directory or from a Parquet table of file contents."""
    if exports.is_table(location):
        return _read_file_stream(
            spark, location, "parquet", WORKBOOK_FILES_SCHEMA, files_per_batch
        )
    listing_options = exports.get_listing_options("xlsx")
    files_df = _read_file_stream(
        spark,
        location,
        "binaryFile",
        _BINARY_FILES_SCHEMA,
        files_per_batch,
        **listing_options,
    )
    return exports.select_file_contents(files_df, location)
