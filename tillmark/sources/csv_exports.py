"""Parse CSV exports into typed invoice lines and quarantine invalid records.

Exports can also arrive as table rows, which Spark's CSV reader cannot split into records when a field
contains a line break. That reader also discards the raw text of malformed records. Regular expressions
handle both cases in the JVM. Files in a directory are read once, line by line, so they can be any size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, LongType

from tillmark.functions import parsing
from tillmark.runtime import materialize, ensure_parallelism
from tillmark.schemas import CSV_FILES_SCHEMA, LINE_COLUMNS
from tillmark.sources import exports, storage
from tillmark.sources.tables import read_table

# Possessive quantifiers never backtrack, so matching takes linear time for any input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_BOM_PATTERN = r"\A\x{FEFF}"
_EXCESS_SCALE_PATTERN = r"\.\d{4}0*[1-9]"

_MIN_PARTITION_BYTES = 2**20


class DecodedCsv(NamedTuple):
    """Valid invoice ``lines``, and ``rejected`` records with their raw text and rejection reason."""

    lines: DataFrame
    rejected: DataFrame


def _split_records(files_df: DataFrame) -> DataFrame:
    """Split each file into raw records numbered from 1, skipping the header."""
    body = regexp_replace("file_body", _BOM_PATTERN, "")
    numbered_records = posexplode(
        regexp_extract_all(body, lit(_RECORD_PATTERN), 1)
    ).alias("record_no", "record")
    return files_df.select("file_name", numbered_records).filter(col("record_no") > 0)


def _split_and_rebalance_records(files_df: DataFrame) -> DataFrame:
    """Split files into records, repartitioning those of oversized files across all cores to avoid skew."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    file_bytes = octet_length("file_body")
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum(file_bytes), F.max(file_bytes)).fillna(0).first()
    )
    target_bytes = max(total_bytes // parallelism, _MIN_PARTITION_BYTES)
    small_file_records_df = _split_records(
        ensure_parallelism(files_df.filter(file_bytes <= target_bytes))
    )
    if max_file_bytes <= target_bytes:
        return small_file_records_df
    return small_file_records_df.union(
        _split_records(files_df.filter(file_bytes > target_bytes)).repartition(
            parallelism, "record_no"
        )
    )


def _read_records_from_dir(spark: SparkSession, location: str) -> DataFrame:
    """Read the files at ``location`` by line and reassemble the same records as :func:`_split_records`.

    Each line either preserves the in-quotes state, toggles it, or resets it regardless of its prior value.
    The state is therefore the parity of the number of quote-opening lines since the last reset.
    """
    lines_df = spark.read.options(**exports.get_listing_options("csv")).text(
        location, lineSep="\n"
    )
    lines_df = lines_df.select(
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        "value",
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN).cast("int").alias("opens"),
        concat(lit('"'), "value")
        .rlike(_UNCLOSED_QUOTE_PATTERN)
        .cast("int")
        .alias("stays_open"),
    )
    file_window = Window.partitionBy("url").orderBy("block", "row")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_at_last_reset = F.max(
        when(col("opens") == col("stays_open"), col("opened"))
    ).over(preceding_window)
    in_quotes = (col("opened") - coalesce(opens_at_last_reset, lit(0))) % 2 == 1
    record_text = array_join(
        sort_array(collect_list(struct("block", "row", "value")))["value"], "\n"
    )
    return (
        lines_df.withColumn(
            "opened", coalesce(F.sum("opens").over(preceding_window), lit(0))
        )
        .withColumn("inside", in_quotes)
        .filter(col("inside") | ~col("value").isin("", "\r"))
        .withColumn(
            "record_no", (count_if(~col("inside")).over(file_window) - 1).cast("int")
        )
        .filter(col("record_no") > 0)
        .groupBy("url", "record_no")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
        .repartition("url", "record_no")
        .select(exports.file_name(spark, location, "url"), "record_no", "record")
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _decode_records(records_df: DataFrame) -> DecodedCsv:
    fields = regexp_extract_all(
        concat("record", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    records_df = records_df.withColumn("fields", transform(fields, _unquote_field))
    raw_cols = {name: get("fields", index) for index, name in enumerate(LINE_COLUMNS)}
    raw_price = raw_cols["unit_price"]
    typed_cols = {
        "quantity": parsing.parse_integer(raw_cols["quantity"], IntegerType()),
        "invoice_date": parsing.parse_clock_time(raw_cols["invoice_date"]),
        "unit_price": when(
            ~raw_price.rlike(_EXCESS_SCALE_PATTERN), parsing.parse_price(raw_price)
        ),
        "customer_id": parsing.parse_integer(raw_cols["customer_id"], LongType()),
    }
    rejection_reason = coalesce(
        when(size("fields") != len(LINE_COLUMNS), "wrong_field_count"),
        *[
            when(raw_cols[name].isNotNull() & col(name).isNull(), f"bad_{name}")
            for name in typed_cols
        ],
    )
    validated_df = materialize(
        records_df.withColumns(raw_cols | typed_cols)
        .withColumn("reason", rejection_reason)
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .drop("fields")
    )
    is_valid = col("reason").isNull()
    return DecodedCsv(
        validated_df.filter(is_valid).select("file_name", *LINE_COLUMNS),
        validated_df.filter(~is_valid).select(
            "file_name", "record_no", "reason", "record"
        ),
    )


def decode_csv(files_df: DataFrame) -> DecodedCsv:
    """Decode rows of ``file_name`` and ``file_body`` once, validating each record independently."""
    return _decode_records(_split_and_rebalance_records(files_df))


def read_csv_exports(spark: SparkSession, location: str) -> DecodedCsv:
    """Read and decode CSV exports from a directory of UTF-8 files, a single file, or a table of files."""
    storage.require_path_exists(spark, location, "the CSV exports")
    if exports.is_table(location):
        return decode_csv(read_table(spark, location, CSV_FILES_SCHEMA))
    return _decode_records(_read_records_from_dir(spark, location))
