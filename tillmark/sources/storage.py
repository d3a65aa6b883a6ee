"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import MissingInputError, OutputExistsError
from tillmark.runtime import get_shared_dir

_MAX_SAMPLED_FILES = 64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise :class:`MissingInputError` unless ``path`` exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what} at {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries directly under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def validate_output_dir(spark: SparkSession, folder: str, own_names: str) -> None:
    """Raise :class:`OutputExistsError` if any entry in ``folder`` does not match the glob ``own_names``."""
    if count_entries(spark, folder) != count_entries(spark, folder, own_names):
        raise OutputExistsError(
            f"{folder} holds files that this job did not write; choose another place"
        )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_input_file_urls(df: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file of ``df``, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("url")


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the input size of ``frame`` from a sample of its files. Return 0 for a stream or checkpoint."""
    urls = [] if frame.isStreaming else frame._jdf.inputFiles()
    if not (num_files := len(urls)):
        return 0
    spark = frame.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    to_uri = spark._jvm.java.net.URI
    sampled_paths = [
        to_path(to_uri(urls[index]))
        for index in range(0, num_files, num_files // _MAX_SAMPLED_FILES + 1)
    ]
    return (
        sum(
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
            for path in sampled_paths
        )
        * num_files
        // len(sampled_paths)
    )


@contextmanager
def _temp_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively on exit."""
    temp_path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, source = _get_fs_and_path(spark, path)
    _, destination = _get_fs_and_path(spark, target)
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"Cannot move {path} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str, own_names: str) -> Iterator[str]:
    """Yield a write location for ``path`` that leaves existing output intact if the write fails.

    A replacement is staged in a sibling directory and moved into place on success. The previous output is
    archived in the sibling ``_replaced`` directory. Fails if any entry in ``path`` does not match ``own_names``.
    """
    validate_output_dir(spark, path, own_names)
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    with _temp_dir(spark, posixpath.join(parent, f"_new-{name}")) as staging_path:
        yield staging_path
        _move(
            spark,
            path,
            posixpath.join(
                parent, "_replaced", f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            ),
        )
        _move(spark, staging_path, path)


@contextmanager
def scratch_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield ``frame`` materialized as compressed Parquet in a shared temporary directory, deleted on exit.

    For wide rows this uses a fraction of a checkpoint's space, and it allows column pruning.
    """
    spark = frame.sparkSession
    with _temp_dir(spark, f"{get_shared_dir(spark)}/{purpose}") as temp_path:
        frame.write.parquet(temp_path, compression="zstd")
        yield spark.read.schema(frame.schema).parquet(temp_path)
