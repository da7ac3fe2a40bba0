"""Catalogue search and inventory dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs.dashboards import refresh_inventory_page
from shelftally.operators import catalogue
from shelftally.plans.workspace import read, copy_tables_to_scratch


def inventory_dashboard_refresh(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Publish the inventory dashboard and return its summary metrics."""
    return refresh_inventory_page(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir), status
    )


def inventory_status(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Label each product as out of stock, nearly out, low or well stocked, optionally filtering by status."""
    return catalogue.inventory_status(*read(spark, data_dir, "products"), status)


def product_search(
    spark: SparkSession,
    data_dir: str,
    category: str | None = "Tất cả",
    keyword: str | None = "bánh",
) -> DataFrame:
    """Return products whose name contains a keyword, ignoring case and accents. Defaults to all baked goods."""
    return catalogue.product_search(
        *read(spark, data_dir, "products"), category, keyword
    )


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories available in the report filters."""
    return catalogue.category_list(*read(spark, data_dir, "products"))
