"""File utilities and scratch storage for any Hadoop-compatible file system."""

import atexit
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftally.session import with_session_conf

_SAVED: ContextVar[list[str]] = ContextVar("saved", default=[])

# Concurrent writers let a task keep one file open per partition, for a few partitions, instead of sorting its rows by
# partition. With this row group size, eight open files buffer no more than one file does by default.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 * 2**20),
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but percent-encode special characters as non-Hadoop libraries expect."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sorted order, or None if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave that unset; it gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    base_dir = base_dir or Path(_get_temp_dir().name).as_uri()
    return f"{base_dir.rstrip('/')}/{purpose}-{uuid4().hex}"


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shelftally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new ``scratch_folder`` path and delete it on exit."""
    path = scratch_folder(spark, purpose)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, so they are computed once and survive executor loss."""
    path = scratch_folder(rows.sparkSession, "rows")
    _SAVED.get().append(path)
    return _write_and_read(rows, path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` like ``saved``, then delete any intermediate data that ``build`` saved."""
    path = scratch_folder(spark, "rows")
    _SAVED.get().append(path)
    with discarding_saved(spark):
        return _write_and_read(build(), path)


def clear_materialized(spark: SparkSession) -> None:
    """Delete all data this process has materialized with ``saved``. Call only once no dependent result is needed."""
    while paths := _SAVED.get():
        fs, hadoop_path = _get_filesystem_and_path(spark, paths.pop())
        fs.delete(hadoop_path, True)


@contextmanager
def discarding_saved(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data materialized by ``saved`` in the block, keeping any saved earlier or by other threads."""
    token = _SAVED.set([])
    try:
        yield
    finally:
        clear_materialized(spark)
        _SAVED.reset(token)


@contextmanager
def staged(rows: DataFrame, apart_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``saved``, but delete the data on exit.

    ``apart_by`` lists low-cardinality columns to partition by, so that filters on them benefit from partition pruning.
    """
    with short_lived_folder(rows.sparkSession, "staged") as path:
        if apart_by:
            with_session_conf(rows, _CONCURRENT_WRITER_CONF).write.partitionBy(
                *apart_by
            ).parquet(path)
            yield rows.sparkSession.read.schema(rows.schema).parquet(path)
        else:
            yield _write_and_read(rows, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
