"""Archive of raw listing responses, stored as day-partitioned UTF-8 JSON files with the bodies unchanged.

The archive table has the same name as the feed, so load jobs can use the archive as their landing directory.
"""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import broadcast_if_small
from shelftally.operators.upserts import with_snapshot_date
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import staged
from shelftally.sources.layouts import DayPartitionLayout
from shelftally.sources.tables import (
    AppendToPartitions,
    ReplacePartitions,
    TableFolder,
    collect_distinct_dates,
)

ARCHIVE_TABLE = "listing_pages"

_LAYOUT = DayPartitionLayout("json")


def archive_responses(
    spark: SparkSession, landing: str, archive: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Archive HTTP 200 responses in the date range, overwriting only their partitions. Return the full archive."""
    folder = TableFolder(spark, archive)
    responses = _filter_successful_responses(
        read_feed(spark, landing, "listing_pages", dates)
    )
    folder.publish(
        {
            ARCHIVE_TABLE: ReplacePartitions(
                _deduplicate_and_partition(
                    responses, collect_distinct_dates(responses)
                ),
                _LAYOUT,
                deal=False,
            )
        }
    )
    return folder.read(ARCHIVE_TABLE)


def extend_archive(folder: TableFolder, pages: DataFrame) -> None:
    """Append HTTP 200 responses that aren't archived yet, without rewriting existing data."""
    responses = _filter_successful_responses(pages)
    partition_dates = collect_distinct_dates(responses)
    with ExitStack() as stack:
        if folder.has(ARCHIVE_TABLE):
            archived_ids = stack.enter_context(
                staged(
                    folder.read(ARCHIVE_TABLE, partition_dates).select("response_id")
                )
            )
            responses = responses.join(
                broadcast_if_small(archived_ids), "response_id", "left_anti"
            )
        folder.publish(
            {
                ARCHIVE_TABLE: AppendToPartitions(
                    _deduplicate_and_partition(responses, partition_dates),
                    _LAYOUT,
                    deal=False,
                )
            }
        )


def _filter_successful_responses(pages: DataFrame) -> DataFrame:
    return with_snapshot_date(pages.filter(col("status_code") == 200))


def _deduplicate_and_partition(
    responses: DataFrame, partition_dates: Collection[date]
) -> DataFrame:
    """Deduplicate responses. The same shuffle partitions by date and hash bucket, giving roughly one file per task."""
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(
        xxhash64("response_id"), lit(num_partitions // max(len(partition_dates), 1) + 1)
    )
    repartitioned = responses.withColumn("_bucket", bucket).repartition(
        "date", "_bucket"
    )
    return repartitioned.dropDuplicates(["date", "_bucket", "response_id"]).drop(
        "_bucket"
    )
