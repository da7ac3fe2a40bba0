"""Queries that load listing responses and observations into scratch copies of the product and snapshot tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftally.functions.measures import zero_if_null
from shelftally.jobs import cycles, snapshot_load
from shelftally.jobs.crawl_index import index_responses, read_indexed_crawls
from shelftally.jobs.derived_histories import refresh_histories
from shelftally.jobs.maintenance import partition_tables
from shelftally.jobs.snapshot_load import SNAPSHOT_TABLES, TABLES
from shelftally.operators import listings, snapshots
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import union_by_name
from shelftally.operators.upserts import with_merge_action
from shelftally.plans.workspace import (
    AS_OF,
    BACKFILL_DATES,
    CRAWLED_DATES,
    read,
    copy_tables_to_scratch,
)
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import saved
from shelftally.sources.tables import TableFolder


def daily_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load of the listed categories and return each product with its snapshot day counts."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    snapshot_load.load_listed_categories(spark, data_dir, tables_dir)
    products, price_snapshots, stock_snapshots = read(spark, tables_dir, *TABLES)
    return products.join(
        snapshots.snapshot_coverage(price_snapshots, stock_snapshots),
        "product_id",
        "left",
    ).selectExpr(
        "product_id",
        "category",
        "name",
        "price",
        "original_price",
        "promotion",
        "stock_quantity",
        "total_sold",
        "date",
        "created_at",
        "updated_at",
        "coalesce(price_days, 0) AS price_days",
        "coalesce(stock_days, 0) AS stock_days",
    )


def nightly_incremental_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run three loads (through ``as_of``, the next day, the rest) and return the merge action per run and product."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    next_day = as_of + timedelta(1)
    date_ranges = (
        DateRange(None, as_of),
        DateRange(next_day, next_day),
        DateRange(next_day + timedelta(1), None),
    )
    reports = []
    for run_no, dates in enumerate(date_ranges, start=1):
        folder = TableFolder(spark, tables_dir)
        before = folder.read("products")
        with snapshot_load.listed_responses(
            read_feed(spark, data_dir, "listing_pages", dates), data_dir
        ) as responses:
            snapshot_load.load_responses(folder, responses)
            loaded_ids = saved(
                listings.extract_accepted_variants(listings.accepted(responses))
                .select("product_id")
                .distinct()
            )
        products, price_snapshots, stock_snapshots = (
            folder.read(name).join(loaded_ids, "product_id", "left_semi")
            for name in TABLES
        )
        changes = with_merge_action(products, before, ["product_id"])
        report = changes.join(
            snapshots.snapshot_coverage(price_snapshots, stock_snapshots), "product_id"
        )
        reports.append(report.withColumn("run_no", lit(run_no)))
    value_cols = (
        "price",
        "stock_quantity",
        "created_at",
        "updated_at",
        "price_days",
        "stock_days",
    )
    return union_by_name(*reports).select("run_no", "product_id", "action", *value_cols)


def nightly_load_to_dashboard(
    spark: SparkSession, data_dir: str, dates: DateRange = CRAWLED_DATES
) -> DataFrame:
    """Load responses through the snapshots and derived histories to both dashboards, and return per-product metrics."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    dashboards_dir = copy_tables_to_scratch(spark, data_dir)
    cycles.load_to_pages(spark, data_dir, tables_dir, dashboards_dir, dates)
    folder, (inventory, sales) = TableFolder(spark, tables_dir), read(
        spark, dashboards_dir, "inventory_detail", "product_sales"
    )
    records = union_by_name(
        folder.read_within("price_history", dates).selectExpr(
            "product_id", "1 AS price_records"
        ),
        folder.read_within("stock_history", dates).selectExpr(
            "product_id", "stock_increased AS units_in"
        ),
        sales.selectExpr("product_id", "units AS units_out"),
    )
    metric_cols = ["price_records", "units_in", "units_out"]
    totals = records.groupBy("product_id").agg(
        *(F.sum(column).alias(column) for column in metric_cols)
    )
    products = inventory.select(
        "product_id", "category", "price", "stock_quantity", "status"
    )
    revenue = zero_if_null(col("units_out") * col("price"))
    return (
        products.join(totals, "product_id", "left")
        .fillna(0, metric_cols)
        .withColumn("revenue", revenue)
    )


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive both histories, merge the observations into the snapshots, and refresh from the first changed day.

    Returns the stock movements and prices per product and day.
    """
    tables_dir = copy_tables_to_scratch(spark, data_dir, *SNAPSHOT_TABLES)
    partition_tables(spark, tables_dir)
    refresh_histories(spark, tables_dir)
    snapshot_load.merge_stock_snapshots(spark, data_dir, tables_dir)
    snapshot_load.merge_price_snapshots(spark, data_dir, tables_dir)
    refresh_histories(spark, tables_dir)
    join_keys, (stock_history, price_history) = ["product_id", "date"], read(
        spark, tables_dir, "stock_history", "price_history"
    )
    stock_history = stock_history.select(
        *join_keys, "stock_increased", "stock_decreased"
    )
    return stock_history.join(
        price_history.select(*join_keys, "price", "original_price"), join_keys, "full"
    )


def crawl_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all landed crawls in two batches (first pages, then the rest) to simulate crawls in progress."""
    index_dir = copy_tables_to_scratch(spark, data_dir)
    responses = read_feed(spark, data_dir, "listing_pages")
    for batch_filter in ("page = 1", "page != 1"):
        index_responses(TableFolder(spark, index_dir), responses.filter(batch_filter))
    return read_indexed_crawls(TableFolder(spark, index_dir))


def counted_category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first pages of every captured crawl and return its advertised and loaded counts."""
    return snapshot_load.load_counted_categories(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, *TABLES)
    )


def snapshot_backfill(
    spark: SparkSession, data_dir: str, dates: DateRange = BACKFILL_DATES
) -> DataFrame:
    """Backfill gaps by replaying the pages in a date range, and return the joined price and stock snapshots."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    snapshot_load.backfill(spark, data_dir, tables_dir, dates)
    return snapshots.join_price_and_stock_snapshots(
        *read(spark, tables_dir, "price_snapshots", "stock_snapshots")
    )


def restamped_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = BACKFILL_DATES,
    target_date: date | None = None,
) -> DataFrame:
    """Replay a date range into a single snapshot date, and return the joined price and stock snapshots.

    ``target_date`` defaults to the start of the range. Each row keeps its observation time as its audit timestamp.
    """
    tables_dir = copy_tables_to_scratch(spark, data_dir, *TABLES)
    snapshot_load.backfill(
        spark, data_dir, tables_dir, dates, target_date=target_date or dates.start
    )
    return snapshots.join_price_and_stock_snapshots(
        *read(spark, tables_dir, "price_snapshots", "stock_snapshots")
    )


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest observation into the product table and return it."""
    return snapshot_load.merge_products(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, "products")
    )


def price_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prices per product and day into the price snapshots and return them."""
    return snapshot_load.merge_price_snapshots(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, "price_snapshots")
    )


def stock_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest stock level per product and day, and return the stock snapshots with each row's merge action."""
    return snapshot_load.merge_stock_snapshots(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir, "stock_snapshots")
    )
