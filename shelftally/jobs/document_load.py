"""Jobs that load the product document store. Each reads and rewrites only the buckets of the affected products."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col

from shelftally.functions.listing_rules import read_strictly
from shelftally.jobs.archive import extend_archive
from shelftally.jobs.quarantine import build_quarantine_changes
from shelftally.operators import document_import, listings
from shelftally.operators.daily import FEED_ORDER
from shelftally.operators.documents import apply_observations, prepare_polls
from shelftally.operators.filters import ALL_TIME, FULL_CRAWL, DateRange, PageRange
from shelftally.session import run_concurrently
from shelftally.sources.buckets import choose_bucket_layout, read_buckets_for_keys
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import staged
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import Change, ReplaceTable, TableFolder

DOCUMENTS_TABLE = "product_documents"


def load_documents(
    spark: SparkSession,
    landing: str,
    store: str,
    pages: PageRange = FULL_CRAWL,
    slug: str | None = None,
    dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Archive landed responses under ``<store>/archive`` and merge their variants into the documents.

    Returns the number of responses, listed products and variants read per category.
    """
    landed = read_feed(spark, landing, "listing_pages", dates)
    if slug is not None:
        landed = landed.filter(col("slug") == slug)
    steps = {
        "archive": partial(
            extend_archive, TableFolder(spark, f"{store}/archive"), landed
        ),
        "load": partial(fold_responses, TableFolder(spark, store), landed, pages),
    }
    return run_concurrently(spark, steps)["load"]


def fold_responses(
    folder: TableFolder, landed: DataFrame, pages: PageRange
) -> DataFrame:
    """Publish the documents, quarantine tables and load report for a batch of responses, and return the report."""
    folder.ensure(DOCUMENTS_TABLE)
    with staged(listings.parse_responses(landed, read_strictly, pages)) as parsed:
        responses = listings.validate_stored_responses(parsed)
        variants = listings.extract_accepted_variants(listings.accepted(responses))
        folder.publish(
            {
                DOCUMENTS_TABLE: partial(
                    polled_documents, folder, variants, listings.LISTING_ORDER
                ),
                "load_report": partial(listings.volume_by_category, responses),
                **build_quarantine_changes(folder, responses),
            }
        )
    return folder.read("load_report")


def polled_documents(
    folder: TableFolder,
    polls: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    skip_late: bool = False,
) -> Change:
    """Build a change that applies the polls to the documents, rewriting only the polled products' buckets."""
    prepared_polls = prepare_polls(polls, order, skip_late)
    buckets = read_buckets_for_keys(
        folder, DOCUMENTS_TABLE, prepared_polls.closing.select("product_id")
    )
    return buckets.replaced_by(apply_observations(buckets.rows, prepared_polls))


def import_documents(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Overwrite the store with exported documents so that later loads extend their histories.

    Documents are deduplicated by keeping the last export line. Lines without a document or an ``_id`` go to
    ``rejected_lines``, and values that don't fit the store's schema go to ``rejected_values``, both with their raw text.
    """
    folder = TableFolder(spark, store)
    with staged(
        document_import.parse_document_lines(
            read_feed(spark, landing, "document_export")
        )
    ) as lines:
        folder.publish(
            {
                DOCUMENTS_TABLE: ReplaceTable(
                    document_import.get_latest_versions(lines),
                    choose_bucket_layout(DOCUMENTS_TABLE, lines.count()),
                ),
                "rejected_lines": document_import.rejected_lines(lines),
                "rejected_values": document_import.rejected_values(lines),
            }
        )
    return folder.read(DOCUMENTS_TABLE)


def upsert_documents(
    spark: SparkSession, landing: str, store: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Upsert the observation feed into the stored documents, extending their histories, and return the documents."""
    folder = TableFolder(spark, store)
    folder.ensure(DOCUMENTS_TABLE)
    folder.publish(
        {
            DOCUMENTS_TABLE: partial(
                polled_documents,
                folder,
                read_feed(spark, landing, "observations", dates),
            )
        }
    )
    return folder.read(DOCUMENTS_TABLE)


def rebuild_documents(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Rebuild the store from the observation feed alone, applying late-arriving polls in event-time order."""
    folder = TableFolder(spark, store)
    polls = read_feed(spark, landing, "observations")
    empty_documents = spark.createDataFrame([], SCHEMAS[DOCUMENTS_TABLE]).limit(0)
    layout = choose_bucket_layout(
        DOCUMENTS_TABLE, polls.agg(approx_count_distinct("product_id")).first()[0]
    )
    folder.publish(
        {
            DOCUMENTS_TABLE: lambda: ReplaceTable(
                apply_observations(empty_documents, polls), layout
            )
        }
    )
    return folder.read(DOCUMENTS_TABLE)
