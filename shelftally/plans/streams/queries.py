"""Replay a full stored feed through each streaming job in batches, stopping and restarting the job after each."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs.document_load import DOCUMENTS_TABLE
from shelftally.jobs.snapshot_load import TABLES
from shelftally.operators.listings import CRAWL_KEY
from shelftally.operators.migration import (
    HISTORIES,
    PRODUCT_COLUMNS,
    with_record_counts,
)
from shelftally.operators.snapshots import join_price_and_stock_snapshots
from shelftally.plans.workspace import read, copy_tables_to_scratch
from shelftally.streaming import loads, reports
from shelftally.streaming.replay import split_by_key, split_by_range, replay


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing responses into the price and stock snapshot tables and return the two tables joined."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    batches = split_by_key(*read(spark, data_dir, "listing_pages"), CRAWL_KEY)
    replay(
        batches, lambda feed: loads.stream_snapshots(spark, feed, data_dir, tables_dir)
    )
    return join_price_and_stock_snapshots(
        *read(spark, tables_dir, "price_snapshots", "stock_snapshots")
    )


def stream_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations into the document store and return its contents."""
    store_dir = copy_tables_to_scratch(spark, data_dir, DOCUMENTS_TABLE)
    batches = split_by_range(*read(spark, data_dir, "observations"), "seq")
    replay(batches, lambda feed: loads.stream_documents(spark, feed, store_dir))
    return read(spark, store_dir, DOCUMENTS_TABLE)[0].drop("last_seq")


def stream_document_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a stream of export lines and return the products with their history row counts."""
    tables_dir = copy_tables_to_scratch(spark, data_dir)
    batches = split_by_key(*read(spark, data_dir, "document_export"), ["line_no"])
    replay(batches, lambda feed: loads.stream_migration(spark, feed, tables_dir))
    products, *histories = read(spark, tables_dir, "products", *HISTORIES)
    return with_record_counts(products.select(*PRODUCT_COLUMNS), *histories)


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily sales, stock movements and prices per product from the observation stream."""
    output_dir = copy_tables_to_scratch(spark, data_dir)
    batches = split_by_range(*read(spark, data_dir, "observations"), "seq")
    replay(batches, lambda feed: reports.stream_daily_history(spark, feed, output_dir))
    return reports.read_daily_history(spark, output_dir)


def stream_inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute product counts and stock per category and status from the observation stream."""
    output_dir = copy_tables_to_scratch(spark, data_dir)
    batches = split_by_key(*read(spark, data_dir, "observations"), ["seq"])
    replay(batches, lambda feed: reports.stream_inventory(spark, feed, output_dir))
    return read(spark, output_dir, "inventory_counts")[0]


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily revenue per category from a stream of stock movements."""
    output_dir = copy_tables_to_scratch(spark, data_dir)
    batches = split_by_key(*read(spark, data_dir, "stock_history"), ["id"])
    replay(
        batches, lambda feed: reports.stream_revenue(spark, feed, data_dir, output_dir)
    )
    return read(spark, output_dir, "category_revenue")[0]
