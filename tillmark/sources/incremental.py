"""Crash-safe incremental Parquet tables with idempotent batch writes.

Batches are numbered from 0. Each is written to its own directory, followed by a commit marker. Readers
only see committed batches, so a partial write is invisible and is moved aside on retry, and replaying a
committed batch is a no-op. Markers and directories are looked up by name rather than listed, so a long
history does not slow a table down. Concurrent writers are not supported.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tillmark.functions.times import truncate_to_day
from tillmark.runtime import BROADCAST_KEY_LIMIT, drop_duplicate_rows, create_local_df
from tillmark.schemas import build_schema
from tillmark.sources import storage
from tillmark.sources.partitioning import deduplicate_rows

BATCH_COLUMN = "loaded_in"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_TABLE_ENTRIES_GLOB = "{_commits,_numbers,_new-batch-*,_replaced,batch-*}"
_BATCH_FILES_GLOB = "{part-*,_*,.*.crc}"

# Tiered compaction: every 8th batch merges the previous 7, every 64th the previous 63, and so on.
_COMPACTION_FACTOR = 8
_NUM_KEY_BUCKETS = 4096
_METADATA_SCHEMA = build_schema(
    **{BATCH_COLUMN: StringType()}, _number=IntegerType(), _cluster=IntegerType()
)
_DIGEST_SCHEMA = build_schema(_digest_0=LongType(), _digest_1=LongType())


def cluster_by_day(timestamp_col: str) -> Column:
    """Return a clustering key that groups rows by calendar date."""
    return unix_date(truncate_to_day(timestamp_col))


def cluster_by_bucket(key: str) -> Column:
    """Return a clustering key that hashes ``key`` into a fixed number of buckets."""
    return pmod(F.hash(key), lit(_NUM_KEY_BUCKETS))


@dataclass(frozen=True, eq=False)
class _BatchTable:
    spark: SparkSession
    root: str
    schema: StructType

    def size(self) -> int:
        """Return the number of committed batches."""
        upper_bound = 1
        while self._name(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda batch_number: not self._name(batch_number),
        )

    def batches(self, start: int = 0) -> list[str]:
        """Return the committed batch names, starting at batch number ``start``."""
        return [self._name(batch_number) for batch_number in range(start, self.size())]

    def _name(self, batch_number: int) -> str | None:
        return storage.read_text(
            self.spark, f"{self.root}/_commits/{batch_number:010d}"
        )

    def _number(self, batch_name: str) -> int | None:
        """Return the batch number of ``batch_name``, or None if it is not committed."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"A batch name takes letters, digits, '_', '.' and '-' only: {batch_name!r}"
            )
        recorded_number = storage.read_text(
            self.spark, f"{self.root}/_numbers/{batch_name}"
        )
        return (
            int(recorded_number)
            if recorded_number and self._name(int(recorded_number)) == batch_name
            else None
        )

    def _folder(self, batch_number: int) -> str:
        return f"{self.root}/batch-{batch_number:010d}"

    def _commit(self, batch_name: str, batch_number: int, df: DataFrame) -> None:
        if not batch_number:
            storage.validate_output_dir(self.spark, self.root, _TABLE_ENTRIES_GLOB)
        with storage.replacing(
            self.spark, self._folder(batch_number), _BATCH_FILES_GLOB
        ) as write_path:
            df.write.parquet(write_path)
        storage.write_text(
            self.spark, f"{self.root}/_numbers/{batch_name}", str(batch_number)
        )
        storage.write_text(
            self.spark, f"{self.root}/_commits/{batch_number:010d}", batch_name
        )

    def _scan(self, dir_numbers: Sequence[int], schema: StructType) -> DataFrame:
        if not dir_numbers:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, dir_numbers))

    def _current(self) -> list[int]:
        """Return the numbers of the active batch directories, latest first."""
        return list(range(self.size())[-1:])

    def superseded(self) -> list[str]:
        """Return the directories that are no longer read. They can be archived while no job is running."""
        return [
            self._folder(dir_number)
            for dir_number in sorted(set(range(self.size())) - set(self._current()))
        ]


@dataclass(frozen=True, eq=False)
class SnapshotTable(_BatchTable):
    """A table that each batch replaces in full. The previous snapshot stays readable until the next commits."""

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        return self._scan(self._current(), self.schema)

    def update(
        self, batch_name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Commit ``transform(snapshot)`` unless the batch is already committed, and return the latest snapshot."""
        if self._number(batch_name) is None:
            self._commit(
                batch_name, self.size(), transform(self.read()).to(self.schema)
            )
        return self.read()


def _count_batches_in_dir(dir_number: int) -> int:
    """Count the batches in a directory, up to its own. Batch 0, usually a large backfill, is never compacted."""
    return (
        _COMPACTION_FACTOR * _count_batches_in_dir(dir_number // _COMPACTION_FACTOR)
        if dir_number and not dir_number % _COMPACTION_FACTOR
        else 1
    )


@dataclass(frozen=True, eq=False)
class AppendOnlyTable(_BatchTable):
    """An append-only table. Compaction keeps reads under 50 directories, even after a million batches.

    Each file is sorted by ``cluster``, such as :func:`cluster_by_day`. This enables data skipping similar to
    partition pruning, without a shuffle, small files or a skewed monthly partition.
    """

    cluster: Column | None = None

    def read(self) -> DataFrame:
        """Return all committed rows, with each row's batch name in ``loaded_in``."""
        return self._visible(self._stored(self._current()))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but scan only the clusters present in ``df``."""
        return self._visible(self._stored(self._current()).filter(self._extent(df)[1]))

    def read_batch(self, batch_name: str) -> DataFrame:
        """Return the rows added by a committed batch."""
        batch_number = self._number(batch_name)
        containing_dir_number = min(
            dir_number for dir_number in self._current() if dir_number >= batch_number
        )
        return (
            self._stored([containing_dir_number])
            .filter(col("_number") == batch_number)
            .select(self.schema.names)
        )

    def append(self, batch_name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return the batch's stored rows."""
        if self._number(batch_name) is None:
            batch_number = self.size()
            metadata_cols = {
                BATCH_COLUMN: lit(batch_name),
                "_number": lit(batch_number),
                "_cluster": self._cluster(),
            }
            output_df = self._admitted(df.to(self.schema)).withColumns(metadata_cols)
            if dirs_to_compact := [
                dir_number
                for dir_number in self._current()
                if dir_number > batch_number - _count_batches_in_dir(batch_number)
            ]:
                output_df = self._compacted(
                    output_df.unionByName(self._stored(dirs_to_compact))
                )
            self._commit(
                batch_name, batch_number, output_df.sortWithinPartitions("_cluster")
            )
        return self.read_batch(batch_name)

    def _admitted(self, df: DataFrame) -> DataFrame:
        return df

    def _compacted(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _stored(self, dir_numbers: Sequence[int]) -> DataFrame:
        return self._scan(dir_numbers, build_schema(self.schema, _METADATA_SCHEMA))

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return self._compacted(stored_df).select(*self.schema.names, BATCH_COLUMN)

    def _current(self) -> list[int]:
        dir_numbers, dir_number = [], self.size() - 1
        while dir_number >= 0:
            dir_numbers.append(dir_number)
            dir_number -= _count_batches_in_dir(dir_number)
        return dir_numbers

    def _cluster(self) -> Column:
        return coalesce(lit(self.cluster), lit(0))

    def _extent(self, df: DataFrame) -> tuple[int, str]:
        """Return the row count of ``df`` and a Parquet pushdown predicate that matches only its clusters."""
        cluster_counts = dict(df.groupBy(self._cluster()).count().collect())
        return sum(cluster_counts.values()), (
            f"_cluster IN ({', '.join(map(str, cluster_counts))})"
            if cluster_counts
            else "false"
        )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Filter ``probe_df`` by a bounded, broadcast Bloom filter of ``build_df`` digests. False positives may remain."""
    word_index = pmod("_digest_0", lit(BROADCAST_KEY_LIMIT))
    bit_mask = expr(
        "shiftleft(1L, int(_digest_1 & 63)) | shiftleft(1L, int(shiftright(_digest_1, 6) & 63))"
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return probe_df.join(broadcast(bloom_df), might_contain, "left_semi")


@dataclass(frozen=True, eq=False)
class DeduplicatedTable(AppendOnlyTable):
    """An append-only table that deduplicates rows on write, treating nulls as equal.

    Rows are stored with a 128-bit digest. A batch is compared only with the digests in its own clusters,
    so full rows from earlier batches are never read or shuffled. Rows with the same value of ``together``,
    a high-cardinality expression derived from the row, are co-located on write.
    """

    broadcast_limit: int = BROADCAST_KEY_LIMIT
    together: Column | None = None

    def _stored(self, dir_numbers: Sequence[int]) -> DataFrame:
        return self._scan(
            dir_numbers, build_schema(self.schema, _DIGEST_SCHEMA, _METADATA_SCHEMA)
        )

    def _admitted(self, df: DataFrame) -> DataFrame:
        # Spark's hash skips nulls, so also hash a null indicator for each column.
        hash_inputs = [*self.schema.names, *map(isnull, self.schema.names)]
        digest_cols = {
            name: xxhash64(lit(name), *hash_inputs) for name in _DIGEST_SCHEMA.names
        }
        distinct_df = (
            drop_duplicate_rows(df)
            if self.together is None
            else deduplicate_rows(df, self.together)
        )
        incoming_df = distinct_df.withColumns(digest_cols)
        if not (dir_numbers := self._current()):
            return incoming_df
        row_count, cluster_filter = self._extent(df)
        existing_digests_df = (
            self._stored(dir_numbers).filter(cluster_filter).select(*digest_cols)
        )
        incoming_digests_df = df.withColumns(digest_cols).select(*digest_cols)
        if row_count <= self.broadcast_limit:
            existing_digests_df = existing_digests_df.join(
                broadcast(incoming_digests_df), _DIGEST_SCHEMA.names, "left_semi"
            )
        else:
            existing_digests_df = _apply_bloom_filter(
                existing_digests_df, incoming_digests_df
            )
        return incoming_df.join(existing_digests_df, _DIGEST_SCHEMA.names, "left_anti")


@dataclass(frozen=True, eq=False, kw_only=True)
class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one row per ``key``. Batches write only changed rows; reads return the latest."""

    key: str

    def _compacted(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.groupBy(self.key)
            .agg(max_by(struct(*stored_df.columns), "_number").alias("row"))
            .select("row.*")
        )
