"""Column expressions and DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillmark.operators.joins import join_lookup

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of the text. Unlike an id, it is never null and is the same for duplicate texts."""
    return unhex(md5(text_or_empty()))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from ``text``."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from JSON, so the value is sent to the JVM in one call."""
    return from_json(lit(json.dumps(value)), schema)


def indexes(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ngram_hashes(tokens: Column, length: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``length`` consecutive ``tokens``, in order."""
    return bind(
        tokens,
        lambda arr: transform(
            indexes(size(arr) - (length - 1)),
            lambda i: xxhash64(*[arr[i + offset] for offset in range(length)]),
        ),
    )


def uniform(hash_col: Column) -> Column:
    """Scale a 64-bit hash to the range [0, 1], preserving order."""
    return hash_col / 2.0**64 + 0.5


def pack_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()]
    )


def unpack_columns(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns` and append ``result_cols``, replacing inputs of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # Rename last, or a result's reference to a temporary column could resolve to an input alias of the same name.
    return packed.select(
        *[col("row")[name] for name in names], *result_cols.values()
    ).toDF(*names, *result_cols)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack ``docs`` and left join the materialized ``findings``, which must have one row per ``text_key``."""
    return join_lookup(
        pack_columns(docs, text_key=text_key()),
        findings,
        "text_key",
        "row.doc_id",
        how="left",
    )
