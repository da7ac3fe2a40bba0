"""Crawl summaries that can be merged in any order, so that an index can track in-progress crawls incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    sequence,
    when,
)

from shelftally.functions.periods import to_calendar_day
from shelftally.operators.filters import FULL_CRAWL, DateRange
from shelftally.operators.listings import CRAWL_KEY


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Convert each ``parse_responses`` row to a partial crawl summary. Page sets are bitmasks with one bit per page."""
    day = to_calendar_day("observed_at")
    verdict = col("verdict")

    def page_bit_if(condition: Column) -> Column:
        return when(
            FULL_CRAWL.holds() & condition, expr("shiftleft(1L, page)")
        ).otherwise(0)

    return responses.select(
        *CRAWL_KEY,
        day.alias("first_day"),
        day.alias("last_day"),
        lit(1).cast("bigint").alias("responses"),
        when(verdict == "empty", col("page")).alias("end_page"),
        page_bit_if(lit(True)).alias("tried"),
        page_bit_if(verdict == "accepted").alias("accepted"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per crawl. The inputs must cover disjoint sets of responses."""
    return summaries.groupBy(*CRAWL_KEY).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("responses").alias("responses"),
        F.min("end_page").alias("end_page"),
        bit_or("tried").alias("tried"),
        bit_or("accepted").alias("accepted"),
    )


def with_failed_pages(summaries: DataFrame) -> DataFrame:
    """Add ``failed_pages``: the pages before the crawl's end page that were attempted but never accepted."""

    def has_failed(page: Column) -> Column:
        is_before_end = coalesce(page < col("end_page"), lit(True))
        return is_before_end & (getbit("tried", page) > getbit("accepted", page))

    pages = sequence(lit(FULL_CRAWL.first), lit(FULL_CRAWL.last))
    return summaries.withColumn("failed_pages", F.filter(pages, has_failed)).drop(
        "tried", "accepted"
    )


def filter_overlapping_crawls(summaries: DataFrame, dates: DateRange) -> DataFrame:
    """Keep the crawls whose span from ``first_day`` to ``last_day`` overlaps the date range."""
    return summaries.filter(
        DateRange(end=dates.end).holds("first_day")
        & DateRange(dates.start).holds("last_day")
    )
