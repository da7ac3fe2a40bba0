"""Distributed listing and reading of directories that contain many small files.

Spark's built-in reader launches a task per subdirectory, collects the full file listing on the driver, and then
launches a task for every few dozen files. Here the listing is a DataFrame, and each task lists or reads many files.
"""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from shelftally.sources import files

_TASKS_PER_CORE = 2
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 8 << 20

# Subdirectories are redistributed across tasks down to this depth. Below it, one task lists each subtree recursively.
_MAX_REPARTITION_DEPTH = 3


def read_small_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively read the ``path``, ``modificationTime`` and ``content`` of files whose names match ``pattern``.

    Hidden and empty files are skipped, as in Spark's built-in readers. Falls back to the ``binaryFile`` reader if
    Arrow can't open the path as a directory, such as a glob or a file system that only Hadoop supports.
    """
    num_partitions = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    if not (arrow_directory := _resolve_arrow_directory(files.to_uri(spark, path))):
        files_df = (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, pathGlobFilter=pattern)
            .load(path)
        )
        return files_df.select("path", "modificationTime", "content").coalesce(
            num_partitions
        )
    fs, root = arrow_directory
    entries_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(None).cast("long").alias("time")
    )
    for depth in range(_MAX_REPARTITION_DEPTH + 1):
        entries_df = _expand_directories(
            entries_df, fs, pattern, to_bottom=depth == _MAX_REPARTITION_DEPTH
        ).repartition(num_partitions, "path")
    files_df = _with_file_content(entries_df, fs)
    return files_df.select(
        "path", timestamp_millis("time").alias("modificationTime"), "content"
    )


def _resolve_arrow_directory(uri: str) -> tuple[FileSystem, str] | None:
    try:
        fs, root = FileSystem.from_uri(uri)
        return (fs, root) if fs.get_file_info(root).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def _expand_directories(
    entries_df: DataFrame, fs: FileSystem, pattern: str, to_bottom: bool
) -> DataFrame:
    """Replace each directory entry (null ``time``) with its subdirectories and matching files.

    With ``to_bottom``, subdirectories are listed recursively, so only files are returned.
    """

    def list_entries(directory: str) -> Iterator[dict]:
        for child in fs.get_file_info(FileSelector(directory)):
            try:
                name = child.base_name
            except UnicodeDecodeError:
                continue
            if (
                name.startswith(".")
                or name.startswith("_")
                and "=" not in name
                or name.endswith("._COPYING_")
            ):
                continue
            if child.type == FileType.Directory:
                yield from (
                    list_entries(child.path) if to_bottom else [{"path": child.path}]
                )
            elif child.size and fnmatchcase(name, pattern):
                yield {"path": child.path, "time": child.mtime_ns // 1_000_000}

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["time"].is_valid())
            directories = batch["path"].filter(batch["time"].is_null()).to_pylist()
            for entries in batched(
                chain.from_iterable(map(list_entries, directories)), _BATCH_ENTRIES
            ):
                yield pa.RecordBatch.from_pylist(list(entries), batch.schema)

    return entries_df.mapInArrow(expand_batches, "path string, time long")


def _with_file_content(entries_df: DataFrame, fs: FileSystem) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return entries_df.mapInArrow(
        read_contents, "path string, time long, content binary"
    )
