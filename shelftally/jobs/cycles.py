"""Pipelines that chain load, migration and reporting jobs. Each stage publishes independently and is idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs.dashboards import (
    inventory_reports,
    refresh_sales_page,
    write_sales_page,
)
from shelftally.jobs.derived_histories import derive_histories
from shelftally.jobs.document_load import load_documents
from shelftally.jobs.document_migration import (
    resolve_run_timestamp,
    open_flat_tables,
    migrate_documents,
    migrate_store,
)
from shelftally.jobs.monitoring import LAST_CHECK_TABLE, build_next_check
from shelftally.jobs.sales_rollup import update_monthly_sales
from shelftally.jobs.snapshot_load import load_listed_categories
from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.migration import migrated_category_sales
from shelftally.sources.tables import TableFolder

CATEGORY_REPORT_TABLE = "category_sales"
PUBLICATION_TABLE = "publication"


def migrate_and_refresh(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Migrate the export and publish sales per category only if the tables changed. Returns the change check row.

    The fingerprint is published atomically with the report, so the next run rebuilds a report that failed to publish.
    """
    migrate_documents(spark, landing, tables, run_time)
    source = open_flat_tables(spark, tables)
    output_folder = TableFolder(spark, output)
    output_folder.write({LAST_CHECK_TABLE: build_next_check(source, output_folder)})
    if output_folder.read(LAST_CHECK_TABLE).first().changed:
        report = migrated_category_sales(
            source.read("products"), source.read("stock_history")
        )
        publication = output_folder.read(LAST_CHECK_TABLE).select(
            "fingerprint", resolve_run_timestamp(spark, run_time).alias("published_at")
        )
        output_folder.write(
            {CATEGORY_REPORT_TABLE: report, PUBLICATION_TABLE: publication}
        )
    output_folder.publish()
    return output_folder.read(LAST_CHECK_TABLE)


def crawl_to_sales_page(
    spark: SparkSession,
    landing: str,
    store: str,
    tables: str,
    output: str,
    dates: DateRange,
) -> DataFrame:
    """Merge landed responses into the documents, migrate the documents, and publish the sales page for ``dates``.

    Returns the page's KPIs. If a stage fails, the previously published page is left intact.
    """
    dates.require_ends()
    load_documents(spark, landing, store)
    migrate_store(spark, store, tables)
    open_flat_tables(spark, tables)
    return refresh_sales_page(spark, tables, output, dates)


def load_to_pages(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    dates: DateRange,
    load_dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Run the nightly load, derive the histories from the snapshots, and publish the sales and inventory pages.

    ``dates`` is the sales page's reporting range, and ``load_dates`` selects the responses to load. Both pages read the
    same table version and are published atomically, so neither changes if a stage fails. Returns the sales page's KPIs.
    """
    dates.require_ends()
    load_listed_categories(spark, landing, tables, dates=load_dates)
    source = TableFolder(spark, tables)
    output_folder = TableFolder(spark, output)
    derive_histories(source)
    update_monthly_sales(source)
    write_sales_page(source, output_folder, dates)
    output_folder.publish(inventory_reports(source.read("products")))
    return output_folder.read("sales_headline")
