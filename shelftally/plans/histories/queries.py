"""Reports on recorded prices, stock movements and daily stock levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs.monitoring import summarize_prices
from shelftally.operators import histories, price_profiles, snapshots
from shelftally.operators.filters import DateRange, filter_products
from shelftally.plans.workspace import (
    AS_OF,
    PROFILED_DATES,
    REPORT_DATES,
    read,
    copy_tables_to_scratch,
)
from shelftally.sources.tables import TableFolder


def stock_history_list(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """List the stock movements in a date range with product names, newest first."""
    history, products = read(spark, data_dir, "stock_history", "products")
    return histories.list_history(
        history, filter_products(products, category, keyword), dates
    )


def price_history_list(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """List the price records in a date range with product names, newest first."""
    history, products = read(spark, data_dir, "price_history", "products")
    return histories.list_history(
        history, filter_products(products, category, keyword), dates
    )


def price_change_summary(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return each product's price record count in a date range, with the first and last record."""
    return histories.price_change_summary(
        *read(spark, data_dir, "price_history", "products"), dates
    )


def stock_change_summary(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Count each product's stock movements in a date range, split into inbound and outbound."""
    return histories.stock_change_summary(
        *read(spark, data_dir, "stock_history", "products"), dates
    )


def recent_prices(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    limit: int = histories.RECENT_ROWS,
) -> DataFrame:
    """Return the latest price records, overall and per product."""
    return histories.recent_prices(
        *read(spark, data_dir, "price_history", "products"), product_id, limit
    )


def recent_stock_changes(
    spark: SparkSession, data_dir: str, limit: int = histories.RECENT_ROWS
) -> DataFrame:
    """Return the latest stock movements."""
    return histories.recent_stock_changes(
        *read(spark, data_dir, "stock_history", "products"), limit
    )


def price_history_sample(
    spark: SparkSession, data_dir: str, dates: DateRange = PROFILED_DATES
) -> DataFrame:
    """Return the first five price records in a date range with product names, for spot checks."""
    return histories.price_history_sample(
        *read(spark, data_dir, "price_history", "products"), dates
    )


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily records where the price changed, with the previous price and the size of the change."""
    return histories.price_moves(*read(spark, data_dir, "price_history"))


def approx_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the price history by month, with approximate distinct product counts, from stored daily summaries."""
    return summarize_prices(spark, data_dir, copy_tables_to_scratch(spark, data_dir))


def approx_price_band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's approximate price terciles, along with the counts in the fixed price bands."""
    return price_profiles.compute_price_band_limits(
        *read(spark, data_dir, "price_history", "products")
    )


def stock_day_over_day(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = snapshots.RECENT_DAYS,
    product_id: str | None = None,
) -> DataFrame:
    """Return each product's stock change between consecutive snapshots, by default over the last week."""
    recent_snapshots = TableFolder(spark, data_dir).read_since(
        "stock_snapshots", snapshots.get_lookback_start(as_of, days)
    )
    return snapshots.recent_level_changes(recent_snapshots, as_of, days, product_id)


def snapshots_to_revenue(
    spark: SparkSession, data_dir: str, grain: str = "week"
) -> DataFrame:
    """Compute revenue per category and period (weekly by default) from the changes between daily stock levels."""
    return snapshots.snapshot_revenue(
        *read(spark, data_dir, "stock_snapshots", "products"), grain
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a product was out of stock, with its restock date."""
    return snapshots.stockout_spells(*read(spark, data_dir, "stock_snapshots"))
