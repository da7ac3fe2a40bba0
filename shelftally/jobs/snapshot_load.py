"""Load jobs for the product table and the daily price and stock snapshots.

Invalid pages and variants are quarantined as rows, so a failing category never blocks the others. A load reads and
rewrites only the snapshot partitions and product buckets that it has observations for.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftally.functions.listing_rules import read_leniently
from shelftally.jobs.crawl_index import read_overlapping_crawl_responses
from shelftally.jobs.quarantine import build_quarantine_changes
from shelftally.operators import categories, listings, upserts
from shelftally.operators.daily import FEED_ORDER, PRODUCT_DAY, usable
from shelftally.operators.filters import (
    ALL_TIME,
    FULL_CRAWL,
    QUICK_CRAWL,
    DateRange,
    PageRange,
)
from shelftally.operators.frames import filter_by_keys, union_by_name
from shelftally.operators.listings import LISTING_ORDER
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import staged
from shelftally.sources.tables import (
    Change,
    ReplacePartitions,
    TableFolder,
    collect_distinct_dates,
)

SNAPSHOT_TABLES = ("price_snapshots", "stock_snapshots")
TABLES = ("products", *SNAPSHOT_TABLES)


def load_listed_categories(
    spark: SparkSession,
    landing: str,
    tables: str,
    pages: PageRange = FULL_CRAWL,
    dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Run the nightly load of landed responses for the listed categories, and return the volume per category.

    If ``dates`` is given, the job behaves as if only the responses from those days had landed.
    """
    with listed_responses(
        read_feed(spark, landing, "listing_pages", dates), landing, pages
    ) as responses:
        return load_responses(TableFolder(spark, tables), responses)


@contextmanager
def listed_responses(
    landed: DataFrame, landing: str, pages: PageRange = FULL_CRAWL
) -> Iterator[DataFrame]:
    """Yield the validated responses of the listed categories, parsed once and staged until the context exits."""
    with staged(
        listings.parse_responses(
            filter_listed_categories(landed, landing), read_leniently, pages
        )
    ) as parsed:
        yield listings.validate_stored_responses(parsed)


def filter_listed_categories(pages: DataFrame, landing: str) -> DataFrame:
    """Keep the pages whose category is in the landing folder's category list."""
    slugs = categories.category_slugs(
        read_feed(pages.sparkSession, landing, "category_urls")
    )
    return categories.filter_by_categories(pages, slugs.select("slug"))


def backfill(
    spark: SparkSession,
    landing: str,
    tables: str,
    dates: DateRange,
    slug: str | None = None,
    pages: PageRange = QUICK_CRAWL,
    target_date: date | None = None,
    index: str | None = None,
) -> DataFrame:
    """Replay the responses observed within the date range, without overwriting newer rows.

    ``target_date`` overrides the snapshot date of all responses. If a crawl index exists, in the ``index`` folder or
    else in the landing folder, only the files of the matching crawls are read. Returns the volume per category.
    """
    dates.require_ends()
    landed = read_overlapping_crawl_responses(spark, landing, dates, slug, index)
    with staged(listings.parse_responses(landed, read_leniently, pages)) as parsed:
        responses = listings.validate_stored_responses(parsed).filter(
            dates.holds("observed_at")
        )
        return load_responses(TableFolder(spark, tables), responses, target_date)


def load_counted_categories(
    spark: SparkSession,
    landing: str,
    tables: str,
    pages: PageRange = QUICK_CRAWL,
    dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Load the crawls whose category page was captured, and return the advertised and loaded counts per crawl."""
    folder = TableFolder(spark, tables)
    folder.ensure("products")
    landed = read_feed(spark, landing, "listing_pages", dates)
    category_pages = read_feed(spark, landing, "category_pages")
    with staged(listings.parse_responses(landed, read_leniently, pages)) as parsed:
        responses = listings.validate_stored_responses(
            parsed, only_crawls=categories.list_captured_crawls(category_pages)
        )
        advertised = categories.get_latest_advertised_counts(category_pages)
        if dates != ALL_TIME:
            advertised = filter_by_keys(
                advertised, responses.select(*listings.CRAWL_KEY)
            )
        build_report = partial(_build_crawl_report, folder, advertised, responses)
        folder.publish(
            {"crawl_report": build_report, **build_snapshot_changes(folder, responses)}
        )
    return folder.read("crawl_report")


def _build_crawl_report(
    folder: TableFolder, advertised: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the stored crawl report with rows upserted for the crawls in ``advertised``."""
    existing_report = (
        folder.read("crawl_report") if folder.has("crawl_report") else None
    )
    report = listings.crawl_report(
        advertised, responses, folder.read("products"), existing_report
    )
    return (
        report
        if existing_report is None
        else upserts.replace_rows(existing_report, report, listings.CRAWL_KEY)
    )


def load_responses(
    folder: TableFolder, responses: DataFrame, target_date: date | None = None
) -> DataFrame:
    """Publish the table changes for validated responses, and return the volume per category."""
    build_report = partial(listings.volume_by_category, responses)
    folder.publish(
        {
            "load_report": build_report,
            **build_snapshot_changes(folder, responses, target_date),
        }
    )
    return folder.read("load_report")


def build_snapshot_changes(
    folder: TableFolder,
    responses: DataFrame,
    target_date: date | None = None,
    streaming: bool = False,
) -> dict[str, Change]:
    """Build the changes to the product, snapshot and quarantine tables from validated responses.

    The product and snapshot tables are created if missing.
    """
    for table_name in TABLES:
        folder.ensure(table_name)
    accepted = listings.accepted(responses)
    snapshot_dates = collect_distinct_dates(
        upserts.with_snapshot_date(accepted, target_date)
    )
    variants = upserts.with_snapshot_date(
        listings.extract_accepted_variants(accepted), target_date
    )

    def upsert_partitions(table_name: str) -> ReplacePartitions:
        return ReplacePartitions(
            upserts.upsert_snapshots(
                folder.read(table_name, snapshot_dates), variants, LISTING_ORDER
            )
        )

    return {
        **{
            table_name: partial(upsert_partitions, table_name)
            for table_name in SNAPSHOT_TABLES
        },
        "products": partial(
            merged_products, folder, variants, LISTING_ORDER, streaming
        ),
        **build_quarantine_changes(folder, responses),
    }


def merged_products(
    folder: TableFolder, polls: DataFrame, order: Sequence[str], streaming: bool = False
) -> Change:
    """Build the change that upserts dated observations into their product buckets. Stored buckets aren't shuffled."""
    existing_buckets = read_buckets_for_keys(
        folder, "products", polls.select("product_id")
    )
    return existing_buckets.replaced_by(
        upserts.upsert_products(
            existing_buckets.rows, polls, order, streaming, existing_buckets.aligned
        )
    )


def merge_products(
    spark: SparkSession, landing: str, tables: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Upsert each product's latest observation from the feed into the product table, and return the table."""
    folder = TableFolder(spark, tables)
    folder.ensure("products")
    observations = upserts.with_snapshot_date(
        usable(read_feed(spark, landing, "observations", dates), [])
    )
    folder.publish({"products": merged_products(folder, observations, FEED_ORDER)})
    return folder.read("products")


def merge_price_snapshots(
    spark: SparkSession, landing: str, tables: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Upsert the latest prices per product and day from the observation feed, and return the snapshot table."""
    folder = TableFolder(spark, tables)
    _merge_feed(
        folder,
        "price_snapshots",
        usable(read_feed(spark, landing, "observations", dates), []),
    )
    return folder.read("price_snapshots")


def merge_stock_snapshots(
    spark: SparkSession, landing: str, tables: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Upsert the latest stock levels per product and day, and return the table with each row's merge action."""
    folder = TableFolder(spark, tables)
    stock_levels = usable(
        read_feed(spark, landing, "observations", dates), ["stock_quantity"]
    )
    snapshot_dates, previous_rows = _merge_feed(folder, "stock_snapshots", stock_levels)
    unaffected_rows = folder.read("stock_snapshots").filter(
        ~col("date").isin(snapshot_dates)
    )
    rewritten_rows = upserts.with_merge_action(
        folder.read("stock_snapshots", snapshot_dates), previous_rows, PRODUCT_DAY
    )
    return union_by_name(
        rewritten_rows, unaffected_rows.withColumn("action", lit("unchanged"))
    )


def _merge_feed(
    folder: TableFolder, table_name: str, feed: DataFrame
) -> tuple[list[date], DataFrame]:
    """Upsert the feed into a snapshot table and publish it. Returns the rewritten dates and their previous rows."""
    folder.ensure(table_name)
    observations = upserts.with_snapshot_date(feed)
    snapshot_dates = collect_distinct_dates(observations)
    previous_rows = folder.read(table_name, snapshot_dates)
    folder.publish(
        {
            table_name: ReplacePartitions(
                upserts.upsert_snapshots(previous_rows, observations, FEED_ORDER)
            )
        }
    )
    return snapshot_dates, previous_rows
