"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelftally.sources import files

BLOCK_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already shipped or is running from an archive."""
    with _DISTRIBUTION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            path = f"{files.scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            files.create_file_atomically(spark, path, _zip_package())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema,
) -> DataFrame:
    """Apply the generator ``func`` to each partition and convert the column lists it yields to ``schema``."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise hold on to this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[list[str]], Sequence], result_schema: str
) -> DataFrame:
    """Replace ``text`` with the ``result_schema`` columns that ``func`` computes from a list of texts."""
    passthrough_schema = df.drop("text").schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            yield [
                *batch.drop_columns("text").columns,
                *func(to_strings(batch["text"])),
            ]

    return map_batches(
        df,
        process_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(result_schema)]),
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Sequence], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF of SQL type ``return_type``. Only the text column is serialized to Python."""
    distribute_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def text_udf(column: pa.Array) -> pa.Array:
        results = (
            func(to_strings(batch["text"]))
            for batch in slice_batches([pa.record_batch({"text": column})], "text")
        )
        return pa.chunked_array(
            [pa.array(values, arrow_type) for values in results], arrow_type
        ).combine_chunks()

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    return arrow_udf(text_udf, return_type).asNondeterministic()


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Group by ``key`` and map each group to a list of columns. The caller must bound the group size."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding less than ``max_bytes`` of ``column``, not counting each slice's last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        slice_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(row_sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(row_sizes)]):
            yield batch.slice(start, end - start)


def to_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose i-th element holds the bytes of the next ``sizes[i]`` values."""
    buffers = map(pa.py_buffer, (sizes_to_offsets(sizes) * values.itemsize, values))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, *buffers])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
