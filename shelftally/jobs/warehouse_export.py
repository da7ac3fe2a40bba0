"""Export product documents incrementally to the nested warehouse table.

All documents with the same id are in one bucket of the store. The warehouse tracks which store writes it has processed,
so an export reads only the buckets written since the last run and rewrites only the buckets containing their ids.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs.document_load import DOCUMENTS_TABLE, fold_responses
from shelftally.operators import categories
from shelftally.operators.filters import ALL_TIME, DateRange, PageRange
from shelftally.operators.frames import union_by_name
from shelftally.operators.warehouse import (
    merge_documents,
    project_documents,
    rejected_documents,
)
from shelftally.sources.buckets import BucketSubset, read_buckets_for_keys
from shelftally.sources.derived import DerivedTable
from shelftally.sources.feeds import read_feed, spread
from shelftally.sources.files import staged
from shelftally.sources.tables import Change, TableFolder

WAREHOUSE_TABLE = "warehouse_products"
REJECTED_DOCUMENTS_TABLE = "rejected_documents"
FIRST_PAGE = PageRange(1, 1)

_LAST_EXPORT_TABLE = "last_export"


def export_documents(spark: SparkSession, store: str, warehouse: str) -> DataFrame:
    """Merge all documents into the warehouse table, quarantining invalid ones, and return the table.

    The table is created if missing. A schema mismatch fails the job before anything is written.
    """

    def build_merge_change(
        existing_buckets: BucketSubset, projected: DataFrame
    ) -> Change:
        return lambda: existing_buckets.replaced_by(
            merge_documents(existing_buckets.rows, projected)
        )

    folder = TableFolder(spark, warehouse)
    write_export(TableFolder(spark, store), folder, build_merge_change)
    folder.publish()
    return folder.read(WAREHOUSE_TABLE)


def write_export(
    store: TableFolder,
    folder: TableFolder,
    merge_fn: Callable[[BucketSubset, DataFrame], Change],
) -> None:
    """Write the warehouse and quarantine changes without publishing them.

    ``merge_fn`` builds the warehouse change from the existing buckets and the projected documents.
    """
    folder.ensure(WAREHOUSE_TABLE, exact=True)
    derived_table = DerivedTable(
        store, DOCUMENTS_TABLE, folder, WAREHOUSE_TABLE, _LAST_EXPORT_TABLE
    )
    stale_buckets = derived_table.stale_partitions()
    if stale_buckets == []:
        return
    with staged(
        project_documents(spread(store.read(DOCUMENTS_TABLE, stale_buckets)))
    ) as projected:
        rejected = rejected_documents(projected)
        if stale_buckets is not None:
            rejected = union_by_name(
                rejected,
                folder.read(REJECTED_DOCUMENTS_TABLE).join(
                    projected, "mongo_id", "left_anti"
                ),
            )
        existing_buckets = read_buckets_for_keys(
            folder, WAREHOUSE_TABLE, projected.filter("reason IS NULL").select("row.id")
        )
        folder.write(
            {
                WAREHOUSE_TABLE: merge_fn(existing_buckets, projected),
                REJECTED_DOCUMENTS_TABLE: rejected,
            }
        )
    derived_table.note()


def crawl_to_warehouse(
    spark: SparkSession,
    landing: str,
    store: str,
    warehouse: str,
    pages: PageRange = FIRST_PAGE,
    dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Load the listed categories into the document store, export all documents, and return the warehouse table.

    Each stage publishes independently and is idempotent, so the job can be restarted between stages.
    """
    slugs = categories.category_slugs(
        read_feed(spark, landing, "category_urls")
    ).select("path_slug")
    listing_pages = categories.filter_by_categories(
        read_feed(spark, landing, "listing_pages", dates), slugs
    )
    fold_responses(TableFolder(spark, store), listing_pages, pages)
    return export_documents(spark, store, warehouse)
