"""Size shuffles from their input so that partition size stays bounded as tables grow."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, struct

from tillmark.sources import storage

# About 500,000 invoice lines in Parquet, or 100 MB in a hash table.
_FILE_BYTES_PER_TASK = 4 * 2**20


def _estimate_num_partitions(frame: DataFrame) -> int | None:
    """Estimate a partition count from the input file size, or return None if one per core is enough."""
    num_partitions = math.ceil(
        storage.estimate_input_bytes(frame) / _FILE_BYTES_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > frame.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_if_large(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large ``frame`` by ``keys`` to bound partition size before an aggregation or join.

    Small inputs are returned unchanged. Spark sizes its own shuffles by compressed bytes, which can leave
    millions of narrow rows in one task's memory.
    """
    num_partitions = _estimate_num_partitions(frame)
    return frame.repartition(num_partitions, *keys) if num_partitions else frame


@contextmanager
def partitioned_by(frame: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a persisted copy of ``frame`` that can be grouped by ``key`` without a shuffle or sort.

    The partition count is unchanged. A checkpoint loses partitioning and sort order, so the copy is persisted
    to executor disks until the context exits. Lost partitions are recomputed from ``frame``.
    """
    num_partitions = max(frame.rdd.getNumPartitions(), 1)
    persisted_df = (
        frame.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only uses the partitioning and sort order once the cache is fully materialized.
        persisted_df.count()
        yield persisted_df
    finally:
        persisted_df.unpersist()


def _pack_and_repartition(frame: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``_key`` and pack the columns into a ``row`` struct, which hashes faster than many keys.

    Without the explicit shuffle, Spark would partially aggregate each input split in memory, whatever its row count.
    """
    num_partitions = _estimate_num_partitions(frame)
    keyed_df = frame.withColumn("_key", key)
    shuffled_df = (
        keyed_df.repartition(num_partitions, "_key")
        if num_partitions
        else keyed_df.repartition("_key")
    )
    return shuffled_df.select("_key", struct(*frame.columns).alias("row"))


def deduplicate_rows(frame: DataFrame, key: Column) -> DataFrame:
    """Return the distinct rows, co-located by ``key``, a high-cardinality expression derived from the row."""
    return _pack_and_repartition(frame, key).distinct().select("row.*")


def count_row_occurrences(frame: DataFrame, key: Column) -> DataFrame:
    """Like :func:`deduplicate_rows`, but add each row's occurrence count as ``copies``."""
    return (
        _pack_and_repartition(frame, key)
        .groupBy("_key", "row")
        .agg(count("*").alias("copies"))
        .select("row.*", "copies")
    )
