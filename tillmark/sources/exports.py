"""Read exported files as rows of ``file_name`` and ``file_body``.

A location ending in ``.parquet`` is a table that already has those columns. Any other location is a
single file or a directory that is searched recursively. File names are relative to that directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.types import StructType

from tillmark.sources import storage
from tillmark.sources.tables import read_table


def is_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of files rather than a path to raw files."""
    return location.rstrip("/").endswith(".parquet")


def get_listing_options(extension: str) -> dict[str, str]:
    """Return reader options that recursively list files with ``extension``, ignoring case."""
    pattern = "*." + "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def file_name(
    spark: SparkSession, location: str, url_col: str = "_metadata.file_path"
) -> Column:
    """Return the decoded file name from ``url_col``, relative to the directory of exports at ``location``."""
    base_depth = storage.depth(spark, location) - storage.is_file(spark, location)
    relative_path = regexp_replace(
        url_col, rf"^[^:]+:(//[^/]*)?(/[^/]+){{{base_depth}}}/", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def select_file_contents(binary_df: DataFrame, location: str) -> DataFrame:
    """Select ``file_name`` and ``file_body`` from a ``binaryFile`` scan of ``location``."""
    return binary_df.select(
        file_name(binary_df.sparkSession, location), col("content").alias("file_body")
    )


def read_files(
    spark: SparkSession, location: str, extension: str, schema: StructType
) -> DataFrame:
    """Read one row per binary export, raising ``MissingInputError`` if ``location`` does not exist."""
    storage.require_path_exists(spark, location, f"the {extension.upper()} exports")
    if is_table(location):
        return read_table(spark, location, schema)
    binary_df = spark.read.format("binaryFile").load(
        location, **get_listing_options(extension)
    )
    # Spark lists empty files but emits no rows for them. Add them back so they are reported as invalid.
    files_df = select_file_contents(binary_df, location)
    empty_files_df = (
        storage.list_input_file_urls(binary_df)
        .select(file_name(spark, location, "url"))
        .join(files_df, "file_name", "left_anti")
    )
    return files_df.unionByName(empty_files_df.withColumn("file_body", lit(b"")))
