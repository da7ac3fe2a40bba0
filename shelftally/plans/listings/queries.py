"""Queries that parse, validate and archive raw crawler output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, octet_length

from shelftally.functions.listing_rules import read_leniently, read_strictly
from shelftally.functions.periods import to_calendar_day
from shelftally.jobs.archive import archive_responses
from shelftally.operators import categories, listings
from shelftally.operators.filters import FULL_CRAWL, DateRange, PageRange
from shelftally.plans.workspace import (
    read,
    publish_and_read_back,
    copy_tables_to_scratch,
)
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import staged


def category_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the slugs that the loaders use from the manually maintained category URLs."""
    return categories.category_slugs(read_feed(spark, data_dir, "category_urls"))


def advertised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product count advertised on each captured category page."""
    return categories.extract_advertised_counts(
        read_feed(spark, data_dir, "category_pages")
    ).drop("captured_at")


def listing_page_gate(
    spark: SparkSession, data_dir: str, pages: PageRange = FULL_CRAWL
) -> DataFrame:
    """Validate each landed response, reporting whether it is accepted or why it is rejected."""
    return listings.validate_responses(
        read_feed(spark, data_dir, "listing_pages"), page_range=pages
    )


def listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listed product with its description and both forms of its promotion text."""
    return listings.extract_listed_products(read_feed(spark, data_dir, "listing_pages"))


def variant_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sanitized row per variant, using the snapshot loader's lenient defaults."""
    responses = listings.parse_responses(
        read_feed(spark, data_dir, "listing_pages"), read_leniently
    )
    return listings.extract_accepted_variants(responses)


def variant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the variants that the snapshot loader rejects, and return them with reasons."""
    responses = listings.parse_responses(
        read_feed(spark, data_dir, "listing_pages"), read_leniently
    )
    return publish_and_read_back(
        "rejected_variants", listings.rejected_variants(responses)
    ).drop("observed_at")


def variant_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unmodified observation per variant that passes the document loader's rules, and quarantine the rest."""
    with staged(
        listings.parse_responses(
            read_feed(spark, data_dir, "listing_pages"), read_strictly
        )
    ) as responses:
        rejects = listings.rejected_variants(responses)
        return publish_and_read_back(
            "variants",
            listings.extract_accepted_variants(responses),
            rejected_variants=rejects,
        )


def strict_variant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the variants that fail the document loader's strict rules, and return each with its first error."""
    responses = listings.parse_responses(
        read_feed(spark, data_dir, "listing_pages"), read_strictly
    )
    return publish_and_read_back(
        "rejected_variants", listings.rejected_variants(responses)
    ).drop("observed_at")


def ingest_counts(
    spark: SparkSession, data_dir: str, pages: PageRange = FULL_CRAWL
) -> DataFrame:
    """Report crawl volume per page, per category and overall."""
    responses = listings.validate_responses(
        read_feed(spark, data_dir, "listing_pages"), read_leniently, pages
    )
    return listings.ingest_counts(responses)


def raw_response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all responses, re-archive the latest day in case it was incomplete, and list the archive's contents."""
    archive_dir = copy_tables_to_scratch(spark, data_dir)
    archive_responses(spark, data_dir, archive_dir)
    (pages,) = read(spark, data_dir, "listing_pages")
    (last_day,) = (
        pages.filter(col("status_code") == 200)
        .agg(F.max(to_calendar_day("observed_at")))
        .first()
    )
    return archive_responses(
        spark, data_dir, archive_dir, DateRange(last_day, last_day)
    ).select(
        "response_id",
        "date",
        "run_id",
        "slug",
        "page",
        "observed_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
        md5("body").alias("body_md5"),
    )
