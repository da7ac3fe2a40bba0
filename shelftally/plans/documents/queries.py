"""Queries that update scratch copies of the document store and the warehouse, and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelftally.jobs import changed_rows, cycles, document_load, warehouse_export
from shelftally.jobs.document_load import DOCUMENTS_TABLE
from shelftally.jobs.warehouse_export import WAREHOUSE_TABLE
from shelftally.operators import warehouse
from shelftally.operators.filters import DateRange
from shelftally.operators.migration import HISTORIES, with_record_counts
from shelftally.plans.workspace import CRAWLED_DATES, read, copy_tables_to_scratch


def document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a document store from the JSON Lines export, ready for incremental loads."""
    return document_load.import_documents(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir)
    )


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed listing responses into the document store and return it."""
    store_dir = copy_tables_to_scratch(spark, data_dir, DOCUMENTS_TABLE)
    document_load.load_documents(spark, data_dir, store_dir)
    return read(spark, store_dir, DOCUMENTS_TABLE)[0]


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observations into the document store, resuming each history from its stored state."""
    return document_load.upsert_documents(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, DOCUMENTS_TABLE)
    )


def document_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all documents from the observations alone, so that late-arriving rows are applied in event-time order."""
    return document_load.rebuild_documents(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir)
    ).drop("mongo_id")


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all documents into the warehouse table and return it."""
    return warehouse_export.export_documents(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, WAREHOUSE_TABLE)
    )


def crawl_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first page of each listed category into the document store, then export and return the warehouse table."""
    tables_dir = copy_tables_to_scratch(
        spark, data_dir, DOCUMENTS_TABLE, WAREHOUSE_TABLE
    )
    return warehouse_export.crawl_to_warehouse(
        spark, data_dir, store=tables_dir, warehouse=tables_dir
    )


def crawl_to_dashboard(
    spark: SparkSession, data_dir: str, dates: DateRange = CRAWLED_DATES
) -> DataFrame:
    """Load responses through the documents and flat tables to the sales dashboard, and return per-product metrics."""
    store_dir, tables_dir, dashboard_dir = copy_tables_to_scratch(
        spark, data_dir, DOCUMENTS_TABLE
    ), *(copy_tables_to_scratch(spark, data_dir) for _ in range(2))
    cycles.crawl_to_sales_page(
        spark, data_dir, store_dir, tables_dir, dashboard_dir, dates
    )
    (products,), (sales,) = read(spark, tables_dir, "products"), read(
        spark, dashboard_dir, "product_sales"
    )
    products = products.select(
        "product_id", "mongo_id", "category", "price", "stock_quantity"
    )
    products_with_counts = with_record_counts(
        products, *read(spark, tables_dir, *HISTORIES)
    )
    return products_with_counts.join(
        sales.select("product_id", "units"), "product_id"
    ).withColumn("revenue", expr("units * price"))


def changed_rows_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all three tables in two batches and return the change log.

    The second batch holds one category's observations from the last day; the first holds the rest.
    """
    tables_dir = copy_tables_to_scratch(
        spark, data_dir, "products", DOCUMENTS_TABLE, WAREHOUSE_TABLE
    )
    (observations,) = read(spark, data_dir, "observations")
    is_last_batch = (col("category") == "tra-va-ca-phe") & DateRange(
        CRAWLED_DATES.end
    ).holds("observed_at")
    for batch_filter in (~is_last_batch, is_last_batch):
        changed_rows.apply_polls(observations.filter(batch_filter), tables_dir)
    return changed_rows.read_change_log(spark, tables_dir)


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents the export would reject, with reasons, so they can be fixed before the warehouse goes stale."""
    return warehouse.rejected_documents(
        warehouse.project_documents(*read(spark, data_dir, DOCUMENTS_TABLE))
    )


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product is current, stale, missing or orphaned in the warehouse."""
    return warehouse.warehouse_drift(
        *read(spark, data_dir, DOCUMENTS_TABLE, WAREHOUSE_TABLE)
    )


def warehouse_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ordered units and revenue from the warehouse's nested histories."""
    return warehouse.monthly_sales(*read(spark, data_dir, WAREHOUSE_TABLE))
