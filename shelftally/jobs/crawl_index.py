"""Index landed crawls so that a backfill can find its crawls without scanning the full landing history.

Three tables are published atomically. ``crawl_index`` holds each crawl's dates and pages, ``indexed_responses`` is used
to deduplicate responses, and ``crawl_files`` maps landing files to crawls. Files are identified by path, size and
modification time, so a file added or modified since the last update is never skipped.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftally.operators import crawls
from shelftally.operators.filters import FULL_CRAWL, DateRange
from shelftally.operators.frames import union_by_name
from shelftally.operators.listings import (
    CRAWL_KEY,
    filter_to_crawl_window,
    parse_responses,
)
from shelftally.operators.upserts import with_snapshot_date
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.feeds import spread
from shelftally.sources.files import staged
from shelftally.sources.tables import (
    Append,
    AppendToPartitions,
    TableFolder,
    collect_distinct_dates,
)

CRAWL_INDEX_TABLE = "crawl_index"
INDEXED_RESPONSES_TABLE = "indexed_responses"
CRAWL_FILES_TABLE = "crawl_files"

_LANDING_TABLE = "listing_pages"
_FILE_METADATA_FIELDS = ["file_path", "file_size", "file_modification_time"]
_FILE_METADATA_COLUMNS = [f"_metadata.{name}" for name in _FILE_METADATA_FIELDS]


def index_crawls(
    spark: SparkSession, landing: str, index: str | None = None
) -> DataFrame:
    """Update the crawl index from unindexed landing files and return all indexed crawls.

    The index is stored in the landing folder unless ``index`` is given.
    """
    source = TableFolder(spark, landing)
    index_folder = TableFolder(spark, index or landing)
    new_files = _list_landing_files(source)
    if index_folder.has(CRAWL_FILES_TABLE):
        new_files = new_files.join(
            index_folder.read(CRAWL_FILES_TABLE), _FILE_METADATA_FIELDS, "left_anti"
        )
    responses = _read_responses_from_files(
        source, _paths(new_files) if index_folder.has(CRAWL_FILES_TABLE) else None
    )
    index_folder.write(
        {
            CRAWL_FILES_TABLE: Append(
                new_files.join(
                    responses.select(*_FILE_METADATA_FIELDS, *CRAWL_KEY).distinct(),
                    _FILE_METADATA_FIELDS,
                    "left",
                )
            )
        }
    )
    index_responses(index_folder, spread(responses.drop(*_FILE_METADATA_FIELDS)))
    return read_indexed_crawls(index_folder)


def index_responses(folder: TableFolder, responses: DataFrame) -> None:
    """Add responses to the index and publish it. Crawls may be partial; already indexed responses are ignored."""
    with staged(
        with_snapshot_date(parse_responses(responses, page_range=FULL_CRAWL))
    ) as new_responses:
        if folder.has(INDEXED_RESPONSES_TABLE):
            new_responses = new_responses.join(
                folder.read(
                    INDEXED_RESPONSES_TABLE, collect_distinct_dates(new_responses)
                ),
                "response_id",
                "left_anti",
            )
        summaries = crawls.summarize_responses(new_responses)
        folder.ensure(CRAWL_INDEX_TABLE, summaries.schema)
        buckets = read_buckets_for_keys(
            folder, CRAWL_INDEX_TABLE, summaries.select("run_id")
        )
        merged = buckets.replaced_by(
            crawls.merge_summaries(union_by_name(buckets.rows, summaries))
        )
        folder.publish(
            {
                CRAWL_INDEX_TABLE: merged,
                INDEXED_RESPONSES_TABLE: AppendToPartitions(
                    new_responses.select("response_id", "date")
                ),
            }
        )


def read_indexed_crawls(folder: TableFolder) -> DataFrame:
    """Return one row per crawl with its dates, response count, terminating page and failed pages."""
    return crawls.with_failed_pages(folder.read(CRAWL_INDEX_TABLE))


def read_overlapping_crawl_responses(
    spark: SparkSession,
    landing: str,
    dates: DateRange,
    slug: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Read landed responses that fully cover every crawl overlapping ``dates``, pruning files if an index exists."""
    source = TableFolder(spark, landing)
    index_folder = TableFolder(spark, index or landing)
    slug_filter = lit(True) if slug is None else col("slug") == slug
    paths = None
    if index_folder.has(CRAWL_FILES_TABLE):
        landing_files = _list_landing_files(source)
        indexed_files = index_folder.read(CRAWL_FILES_TABLE)
        paths = _paths(
            landing_files.join(indexed_files, _FILE_METADATA_FIELDS, "left_anti")
        )
        unindexed_crawls = (
            _read_responses_from_files(source, paths)
            .filter(dates.holds("observed_at"))
            .select(*CRAWL_KEY)
            .distinct()
        )
        matching_crawls = union_by_name(
            crawls.filter_overlapping_crawls(
                index_folder.read(CRAWL_INDEX_TABLE), dates
            ),
            unindexed_crawls,
        ).filter(slug_filter)
        paths += _paths(
            landing_files.join(
                indexed_files.join(matching_crawls, list(CRAWL_KEY), "left_semi"),
                _FILE_METADATA_FIELDS,
                "left_semi",
            )
        )
    return spread(
        filter_to_crawl_window(
            _read_responses_from_files(source, paths)
            .drop(*_FILE_METADATA_FIELDS)
            .filter(slug_filter),
            dates,
        )
    )


def _list_landing_files(source: TableFolder) -> DataFrame:
    """Return metadata for every file in the landing table without reading file contents."""
    reader = source.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(source.locations(_LANDING_TABLE)).select(*_FILE_METADATA_COLUMNS)


def _read_responses_from_files(
    source: TableFolder, paths: Collection[str] | None
) -> DataFrame:
    """Read responses with file metadata from ``paths`` (all files if None). Spark prunes other files before the scan."""
    responses = union_by_name(
        *(
            scan.select("*", *_FILE_METADATA_COLUMNS)
            for scan in source.scans(_LANDING_TABLE)
        )
    )
    return (
        responses if paths is None else responses.filter(col("file_path").isin(paths))
    )


def _paths(files: DataFrame) -> list[str]:
    """Collect file paths to the driver. The list is no larger than the one Spark builds to plan a scan."""
    return files.select("file_path").toArrow()[0].to_pylist()
