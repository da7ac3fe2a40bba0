"""Analysis of daily stock levels.

A snapshot table has at most one row per product and day, so every window partition is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    max_by,
    when,
    xxhash64,
)

from shelftally.functions.measures import total
from shelftally.functions.periods import period_label
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import latest

RECENT_DAYS = 7


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("date")


def _filter_known_levels(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(col("stock_quantity").isNotNull()).select(
        "product_id", "date", "stock_quantity"
    )


def stock_changes(snapshots: DataFrame) -> DataFrame:
    """Compute the change from each product's previous non-null stock level, across date gaps; null on its first row."""
    lagged = _filter_known_levels(snapshots).withColumn(
        "previous", lag("stock_quantity").over(_product_date_window())
    )
    previous = col("previous")
    change = col("stock_quantity") - previous
    return lagged.withColumns(
        {
            "stock_change": change,
            "change_percent": when(previous == 0, 0.0).otherwise(
                100.0 * change / previous
            ),
            "stock_increased": when(change < 0, 0).otherwise(change),
            "stock_decreased": when(change > 0, 0).otherwise(-change),
        }
    ).drop("previous")


def to_stock_history(snapshots: DataFrame) -> DataFrame:
    """Convert non-null stock levels to the stock history schema used by reports. A product's first movement is zero."""
    movement_columns = ["stock_increased", "stock_decreased"]
    return _to_history(
        stock_changes(snapshots).fillna(0, movement_columns), movement_columns
    )


def get_latest_levels_before(snapshots: DataFrame, day: date) -> DataFrame:
    """Return each product's latest non-null level before ``day``, the only prior state that later movements need."""
    return latest(
        _filter_known_levels(snapshots).filter(~DateRange(day).holds()),
        ["product_id"],
        ["date"],
    )


def to_price_history(snapshots: DataFrame) -> DataFrame:
    """Convert daily price snapshots to the price history schema used by reports."""
    return _to_history(snapshots, ["price", "original_price"])


def _to_history(days: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Build history rows timestamped at midnight. ``id`` hashes product and day, so it is stable as rows are added."""
    midnight = col("date").cast("timestamp_ntz")
    key_columns = (
        xxhash64("product_id", "date").alias("id"),
        "product_id",
        midnight.alias("date"),
    )
    return days.select(
        *key_columns,
        *value_columns,
        lit("").alias("note"),
        midnight.alias("created_at")
    )


def get_lookback_start(as_of: date, days: int = RECENT_DAYS) -> date:
    """Return the first day of the lookback window used by ``recent_level_changes``."""
    return as_of - timedelta(days=days)


def recent_level_changes(
    snapshots: DataFrame,
    as_of: date,
    days: int = RECENT_DAYS,
    product_id: str | None = None,
) -> DataFrame:
    """Compute ``stock_changes`` over snapshots from ``days`` days before ``as_of`` onwards, optionally for one product."""
    recent = snapshots.filter(DateRange(start=get_lookback_start(as_of, days)).holds())
    return stock_changes(
        recent if product_id is None else recent.filter(col("product_id") == product_id)
    )


def snapshot_revenue(
    snapshots: DataFrame, products: DataFrame, grain: str = "week"
) -> DataFrame:
    """Aggregate units in, units out and revenue by period and category, treating every stock decrease as a sale."""
    movements = stock_changes(snapshots).filter(col("stock_change") != 0)
    daily_totals = (
        movements.join(products.select("product_id", "category", "price"), "product_id")
        .groupBy("date", "category")
        .agg(
            F.sum("stock_increased").alias("units_in"),
            F.sum("stock_decreased").alias("units_out"),
            total(col("stock_decreased") * col("price")).alias("revenue"),
        )
    )
    aggregates = [
        F.sum(column).alias(column) for column in ("units_in", "units_out", "revenue")
    ]
    return daily_totals.groupBy(
        period_label("date", grain).alias("period"), "category"
    ).agg(*aggregates)


def stockout_spells(snapshots: DataFrame) -> DataFrame:
    """Return each run of zero-stock snapshots with its restock date. Missing or null levels don't end a run."""
    is_out_of_stock = col("stock_quantity") == 0
    # Gaps and islands: the running count of in-stock days is constant within a stockout, so it identifies the run.
    levels = _filter_known_levels(snapshots).withColumns(
        {
            "spell": count_if(~is_out_of_stock).over(
                _product_date_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_day": lead("date").over(_product_date_window()),
        }
    )
    stockouts = (
        levels.filter(is_out_of_stock)
        .groupBy("product_id", "spell")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").alias("snapshots"),
            max_by("next_day", "date").alias("restocked_on"),
        )
    )
    return stockouts.drop("spell").withColumn(
        "days_out", datediff("restocked_on", "first_day")
    )


def check_stock_consistency(
    products: DataFrame, snapshots: DataFrame, product_ids: Sequence[str] | None = None
) -> DataFrame:
    """Check whether each product's stock matches its latest snapshot, for all ids in either table or the given ids.

    A product without snapshots passes, and an id missing from the product table fails.
    """
    current = products.selectExpr(
        "product_id",
        "stock_quantity AS current_stock",
        "date AS product_date",
        "true AS known",
    )
    latest_snapshots = snapshots.groupBy("product_id").agg(
        max_by("stock_quantity", "date").alias("snapshot_stock"),
        F.max("date").alias("snapshot_date"),
    )
    if product_ids is not None:
        requested = products.sparkSession.createDataFrame(
            [(pid,) for pid in set(product_ids)], "product_id string"
        )
        is_requested = col("product_id").isin(list(product_ids))
        current = requested.join(current.filter(is_requested), "product_id", "left")
        latest_snapshots = latest_snapshots.filter(is_requested)
    is_consistent = expr(
        "known IS NOT NULL AND (snapshot_date IS NULL OR current_stock <=> snapshot_stock)"
    )
    return (
        current.join(latest_snapshots, "product_id", "full")
        .withColumn("consistent", is_consistent)
        .drop("known")
    )


def snapshot_coverage(
    price_snapshots: DataFrame, stock_snapshots: DataFrame
) -> DataFrame:
    """Return ``price_days``, ``stock_days`` and the sum of stock levels for each product with snapshots."""
    prices = price_snapshots.selectExpr(
        "product_id", "true AS is_price", "0L AS stock_quantity"
    )
    levels = stock_snapshots.selectExpr(
        "product_id", "false AS is_price", "stock_quantity"
    )
    return (
        prices.unionByName(levels)
        .groupBy("product_id")
        .agg(
            count_if("is_price").alias("price_days"),
            count_if(~col("is_price")).alias("stock_days"),
            total("stock_quantity").alias("stock_total"),
        )
    )


def join_price_and_stock_snapshots(
    price_snapshots: DataFrame, stock_snapshots: DataFrame
) -> DataFrame:
    """Full outer join the price and stock snapshots on product and day."""
    join_keys = ["product_id", "date"]
    prices = price_snapshots.selectExpr(
        *join_keys, "price", "original_price", "created_at AS price_created_at"
    )
    levels = stock_snapshots.selectExpr(
        *join_keys, "stock_quantity", "created_at AS stock_created_at"
    )
    return prices.join(levels, join_keys, "full")
