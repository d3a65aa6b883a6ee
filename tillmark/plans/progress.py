"""Persistent completion markers that record which tables a job wrote, and from which input and settings."""

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillmark.errors import MixedRunsError
from tillmark.schemas import ANALYSIS_TABLE_SCHEMAS
from tillmark.sources import storage
from tillmark.sources.tables import TableFolder


def fingerprint(spark: SparkSession, source: str, settings: object = None) -> str:
    """Hash ``settings`` and the path, size and modification time of every file under ``source``."""
    files = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    file_summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return hashlib.sha256(
        repr((tuple(file_summary.first()), settings)).encode()
    ).hexdigest()


def _get_marker_path(store: TableFolder, name: str) -> str:
    return f"{store.path(name)}/_completed.json"


def _read_marker(store: TableFolder, name: str) -> dict:
    try:
        return json.loads(
            storage.read_text(store.spark, _get_marker_path(store, name)) or "{}"
        )
    except json.JSONDecodeError:
        return {}


def require_consistent_run(store: TableFolder) -> TableFolder:
    """Return ``store``, or raise if a rerun with different input or settings overwrote only some of its tables."""
    if (
        len(
            {
                _read_marker(store, name).get("fingerprint")
                for name in ANALYSIS_TABLE_SCHEMAS
                if store.has(name)
            }
        )
        > 1
    ):
        raise MixedRunsError(
            f"The tables in {store.root} come from different runs; resume the analysis first"
        )
    return store


@dataclass(frozen=True)
class ProgressTracker:
    """Manages completion markers for the tables of a run with the given ``fingerprint``.

    Each marker is stored in its table's directory, so overwriting or dropping the table also removes it.
    """

    tables: TableFolder
    fingerprint: str

    def completed_in(self, name: str) -> int | None:
        """Return the attempt that completed the table with the same input and settings, or ``None``."""
        marker = _read_marker(self.tables, name)
        return (
            marker["attempt"] if marker.get("fingerprint") == self.fingerprint else None
        )

    def withdraw(self, name: str) -> None:
        """Invalidate the table's completion marker before a related output is modified."""
        if _read_marker(self.tables, name):
            storage.write_text(
                self.tables.spark, _get_marker_path(self.tables, name), "{}"
            )

    def finish(self, name: str, attempt: int) -> None:
        """Mark the table as complete."""
        marker = json.dumps({"fingerprint": self.fingerprint, "attempt": attempt})
        storage.write_text(
            self.tables.spark, _get_marker_path(self.tables, name), marker
        )
