"""Session setup, shared scratch storage and utilities for running Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum number of keys to broadcast in a join (tens of megabytes as a hash table).
BROADCAST_KEY_LIMIT = 1_000_000
# Wide rows count towards the broadcast limit as one key per this many bytes.
_BYTES_PER_KEY = 64

_MAX_CONCURRENT_JOBS = 8

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Invoice lines compress well, so even a few megabytes of Parquet should be split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

T = TypeVar("T")


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("tillmark").config(
        map={**_SESSION_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Fall back to a temporary directory only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a materialized ``frame`` across all cores unless it has more than two partitions per core.

    One partition per core is not enough to skip the shuffle: Spark splits any small file that way,
    even if all splits but one are empty.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() > 2 * num_cores
        else frame.repartition(num_cores)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` in a row as eight bytes plus any variable-length content."""
    content_bytes = zero = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    return 8 + coalesce(content_bytes, zero)


def fits_broadcast(frame: DataFrame, key_limit: int) -> bool:
    """Return whether a materialized ``frame`` is within ``key_limit`` rows and the equivalent size in bytes."""
    row_bytes = greatest(
        _estimate_value_bytes(col("row"), frame.schema), lit(_BYTES_PER_KEY)
    )
    ((total_bytes,),) = (
        frame.select(struct("*").alias("row")).agg(F.sum(row_bytes)).collect()
    )
    return (total_bytes or 0) <= key_limit * _BYTES_PER_KEY


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``keys_df`` if it fits the limit; otherwise return it unchanged."""
    return (
        broadcast(keys_df) if fits_broadcast(keys_df, BROADCAST_KEY_LIMIT) else keys_df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def drop_duplicate_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate rows by packing each into a single struct, which Spark hashes faster than many keys."""
    return frame.select(struct("*").alias("row")).distinct().select("row.*")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all ``frames`` by column name."""
    return reduce(DataFrame.unionByName, frames)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
