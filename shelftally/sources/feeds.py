"""Readers for the feeds that the crawler and the document store write to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    struct,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import number_rows_by_block
from shelftally.sources import files
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.small_files import read_small_files
from shelftally.sources.tables import TableFolder

# Feeds that may arrive as plain text instead of a table, mapped to (file or directory name, line column name).
_TEXT_FEEDS = {
    "category_urls": ("category_urls.txt", "line"),
    "document_export": ("document_export.jsonl", "doc"),
}

# JSON and HTML feeds, which are far more expensive to parse than their compressed size suggests.
_PARSED_FEEDS = ("listing_pages", "category_pages", "document_export")

_RESPONSE_FILE_PATTERN = r"/([^/]+)/response_([^/]*)_page_(-?[0-9]+)\.json\z"


def read_feed(
    spark: SparkSession, landing_dir: str, name: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Read a feed with its declared schema, from its text files if present or else from the table of the same name.

    ``dates`` filters responses or observations on the date of ``observed_at`` and is pushed down to the scan.
    """
    folder = TableFolder(spark, landing_dir)
    file_name, column = _TEXT_FEEDS.get(name, (None, None))
    if file_name and files.exists(spark, f"{folder.path}/{file_name}"):
        df = read_lines(spark, f"{folder.path}/{file_name}", column)
    else:
        df = folder.read(name)
    df = df.filter(dates.holds("observed_at"))
    return spread(df) if name in _PARSED_FEEDS else df


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read text files as lines, with a 1-based ``line_no`` that runs across the files in name order."""
    return add_line_numbers(_with_file_split(spark.read.text(path)), column)


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from text files anywhere under ``path``, to be numbered per micro-batch by ``add_line_numbers``."""
    return _with_file_split(_create_stream_reader(spark, max_files).text(path))


def add_line_numbers(lines_df: DataFrame, column: str, after: int = 0) -> DataFrame:
    """Return the lines as ``column``, with ``line_no`` running from ``after + 1`` across the files in name order."""
    numbered_df = number_rows_by_block(lines_df, "split", "line_no")
    return numbered_df.select(
        (col("line_no") + after).alias("line_no"), col("value").alias(column)
    )


def _with_file_split(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "value",
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files named ``<run>/response_<slug>_page_<page>.json`` as listing responses with status 200.

    The slug may be percent-encoded, and a non-numeric run is hashed to a numeric ID. ``observed_at`` is the file's
    modification time in the session time zone. ``response_id`` is a hash of the run, slug, page and body, so it is
    stable when files are copied.
    """
    files_df = read_small_files(spark, path, "*.json")
    run, slug, page = (
        regexp_extract("path", _RESPONSE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    responses_df = files_df.filter(col("path").rlike(_RESPONSE_FILE_PATTERN)).select(
        coalesce(run.try_cast("bigint"), xxhash64(run)).alias("run_id"),
        coalesce(try_url_decode(replace(slug, lit("+"), lit("%2B"))), slug).alias(
            "slug"
        ),
        page.try_cast("int").alias("page"),
        col("modificationTime").cast("timestamp_ntz").alias("observed_at"),
        lit(200).alias("status_code"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    return responses_df.dropna().select(
        xxhash64("run_id", "slug", "page", "body").alias("response_id"), "*"
    )


def read_feed_stream(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from anywhere under ``path``, using the declared schema of feed ``name``."""
    return _create_stream_reader(spark, max_files).schema(SCHEMAS[name]).parquet(path)


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that it uses all cores. Large scans are returned as is, without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return df
