"""Queries and summaries over the stock and price history tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit, struct

from shelftally.functions.labels import display_name
from shelftally.functions.measures import EXACT_DECIMAL_TYPE, zero_if_null, total
from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import union_by_name, top, top_n_per_key
from shelftally.operators.skew import join_products
from shelftally.operators.timelines import split_timelines

MOVEMENT_COLUMNS = ("stock_increased", "stock_decreased")
PRICE_COLUMNS = ("price", "original_price")
RECENT_ROWS = 20
SAMPLE_ROWS = 5

_HAS_MOVEMENT = "stock_increased > 0 OR stock_decreased > 0"


def _newest_first() -> list[Column | str]:
    return [desc("date"), "product_id", "id"]


def _select_product_names(products: DataFrame) -> DataFrame:
    return products.select("product_id", col("name").alias("product_name"))


def with_display_name(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``, falling back to a name derived from the id if the product or its name is unknown."""
    joined = rows.join(_select_product_names(products), "product_id", "left")
    return joined.withColumn(
        "product_name", display_name(col("product_name"), col("product_id"))
    )


def list_history(
    history: DataFrame, products: DataFrame, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Return the stock or price records of the given products in the date range, newest first."""
    value_columns = [
        column
        for column in (*MOVEMENT_COLUMNS, *PRICE_COLUMNS)
        if column in history.columns
    ]
    joined = join_products(date_range.within(history), _select_product_names(products))
    return joined.select(
        "id", "product_id", "product_name", *value_columns, "date"
    ).orderBy(*_newest_first())


def _summarize_changes(
    rows: DataFrame, products: DataFrame, *extra_counts: Column
) -> DataFrame:
    date_bounds = [
        F.min("date").alias("first_change"),
        F.max("date").alias("last_change"),
    ]
    summary = rows.groupBy("product_id").agg(
        count("*").alias("change_count"), *extra_counts, *date_bounds
    )
    named_summary = with_display_name(summary, products).selectExpr(
        "product_id", "product_name AS name", *summary.columns[1:]
    )
    return named_summary.orderBy(desc("change_count"), "name", "product_id")


def price_change_summary(
    price_history: DataFrame, products: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count price records per product in the date range, including unchanged prices, with the first and last dates."""
    return _summarize_changes(date_range.within(price_history), products)


def stock_change_summary(
    stock_history: DataFrame, products: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count stock movements per product in the date range. One movement can be both inbound and outbound."""
    return _summarize_changes(
        date_range.within(stock_history).filter(_HAS_MOVEMENT),
        products,
        count_if(col("stock_increased") > 0).alias("import_count"),
        count_if(col("stock_decreased") > 0).alias("export_count"),
    )


def summarize_range(
    products: DataFrame, stock_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Summarize each product in either history: record counts, date range, outbound units and revenue at current price.

    Migrated values can reach the BIGINT limit, so the sums use decimals to avoid overflow.
    """
    movements = stock_history.selectExpr(
        "product_id", "date", "true AS is_stock", "stock_decreased"
    )
    records = union_by_name(
        movements, price_history.selectExpr("product_id", "date", "false AS is_stock")
    )
    summary = records.groupBy("product_id").agg(
        count_if("is_stock").alias("stock_records"),
        count_if(~col("is_stock")).alias("price_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        total(col("stock_decreased").cast(EXACT_DECIMAL_TYPE)).alias("units"),
    )
    summary_with_price = summary.join(
        products.select("product_id", "category", "price"), "product_id", "left"
    )
    revenue = zero_if_null(col("units") * col("price")).alias("revenue")
    return summary_with_price.select(
        "product_id", "category", *summary.columns[1:], revenue
    )


def recent_prices(
    price_history: DataFrame,
    products: DataFrame,
    product_id: str | None = None,
    limit: int = RECENT_ROWS,
) -> DataFrame:
    """Return the latest price records overall and per product, distinguished by the ``scope`` column."""
    if product_id is not None:
        price_history = price_history.filter(col("product_id") == product_id)
    latest_prices = union_by_name(
        top(price_history, limit, *_newest_first()).withColumn("scope", lit("overall")),
        top_n_per_key(
            price_history, "product_id", limit, desc("date"), "id"
        ).withColumn("scope", lit("product")),
    )
    named_prices = with_display_name(latest_prices, products)
    return named_prices.select(
        "scope", "id", "rank", "product_id", "product_name", "date", *PRICE_COLUMNS
    )


def recent_stock_changes(
    stock_history: DataFrame, products: DataFrame, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest stock movements of known products."""
    movements = stock_history.filter(_HAS_MOVEMENT)
    # The latest rows can only belong to the ``limit`` products with the most recent movements.
    # Broadcast those products to avoid shuffling the history.
    last_movement_dates = (
        movements.groupBy("product_id")
        .agg(F.max("date").alias("date"))
        .join(_select_product_names(products), "product_id")
    )
    candidate_products = broadcast(
        last_movement_dates.orderBy(desc("date"), "product_id")
        .limit(limit)
        .drop("date")
    )
    rows = movements.join(candidate_products, "product_id").select(
        "id", "product_id", "product_name", "date", *MOVEMENT_COLUMNS
    )
    return top(rows, limit, *_newest_first())


def price_history_sample(
    price_history: DataFrame,
    products: DataFrame,
    date_range: DateRange,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the first ``limit`` price records in the date range for manual inspection."""
    sample = date_range.within(price_history).orderBy("id").limit(limit)
    # Broadcast the sample, whose size is bounded by the limit, to avoid shuffling the products.
    sample_products = products.join(broadcast(sample), "product_id", "left_semi")
    return with_display_name(sample, sample_products).select(
        "id", "product_id", "product_name", "date", *PRICE_COLUMNS
    )


def price_moves(price_history: DataFrame) -> DataFrame:
    """Return records whose price differs from the product's previous price. A price of 0 means unknown and is skipped."""
    price_timelines = split_timelines(
        price_history.filter(col("price") > 0), ["date", "id"]
    )
    prices_with_previous = price_timelines.with_running_max(
        "previous", struct("date", "id", "price")
    ).rows
    price = col("price")
    previous_price = col("previous.price")
    return prices_with_previous.filter(price != previous_price).select(
        "id",
        "product_id",
        "date",
        "price",
        previous_price.alias("previous_price"),
        col("previous.date").alias("previous_date"),
        (100.0 * (price - previous_price) / previous_price).alias("change_percent"),
    )
