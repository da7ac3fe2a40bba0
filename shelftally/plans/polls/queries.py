"""Queries that depend only on the observation feed."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators import daily
from shelftally.sources.feeds import read_feed


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units ordered per product and day from the shop's cumulative order counter."""
    return daily.daily_sales(read_feed(spark, data_dir, "observations"))


def daily_stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily inflow, outflow and closing stock from polled stock levels."""
    return daily.daily_stock_movement(read_feed(spark, data_dir, "observations"))


def daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's closing selling price and list price for every observed day."""
    return daily.daily_price(read_feed(spark, data_dir, "observations"))


def observation_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, invalid and late observations that streams drop per day, to show when a rebuild is due."""
    return daily.audit_feed(read_feed(spark, data_dir, "observations"))


def observations_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category directly from raw observations."""
    return daily.polled_revenue(read_feed(spark, data_dir, "observations"))


def sales_measure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order-counter sales with stock decreases per product, including overnight decreases that reports miss."""
    return daily.sales_measure_gap(read_feed(spark, data_dir, "observations"))
