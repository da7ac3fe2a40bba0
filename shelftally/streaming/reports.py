"""Streaming reports. Each monitors a feed directory for new Parquet files.

State is stored in a bucketed table with one narrow row per product. Each micro-batch reads only the buckets that
contain its products, and rewrites the unchanged rows in those buckets without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from shelftally.functions.labels import stock_status
from shelftally.operators import daily, sales
from shelftally.operators.daily import DAILY_COLUMNS, FEED_ORDER, READINGS
from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import filter_by_keys, latest, union_by_name
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.feeds import read_feed_stream
from shelftally.sources.files import staged
from shelftally.sources.schemas import LONG, TEXT, record
from shelftally.sources.tables import AppendToPartitions, TableFolder
from shelftally.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_micro_batch_stream,
)

_PRODUCT_KEY = ("product_id",)


def stream_daily_history(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update daily sales, stock movements and prices from observations, for ``read_daily_history``.

    Observations arrive in ``seq`` order and late ones are dropped, so only a product's latest day can still change.
    Those rows are kept as state in ``latest_days``, and each is appended to ``closed_days`` once a later day arrives.
    Spark's built-in stateful operators would send all polls of a pinned product (a hot key) to a single task.
    """

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        polls_df = daily.drop_late_polls(daily.build_feed_timelines(batch_df))
        state_df = None
        if not (has_state := folder.has("latest_days")):
            folder.ensure("latest_days", daily.daily_history(polls_df).schema)
        affected_buckets = read_buckets_for_keys(
            folder, "latest_days", batch_df.select(*_PRODUCT_KEY)
        )
        if has_state:
            state_df = filter_by_keys(
                affected_buckets.rows, batch_df.select(*_PRODUCT_KEY)
            )
            high_water_marks_df = state_df.selectExpr(
                "product_id", "observed_at AS last_observed_at", "seq AS last_seq"
            )
            polls_df = daily.after(polls_df, high_water_marks_df)
        with staged(daily.daily_history(polls_df, resume_from=state_df)) as updates_df:
            next_day = lead("date").over(
                Window.partitionBy(*_PRODUCT_KEY).orderBy(*FEED_ORDER)
            )
            daily_df = (
                union_by_name(state_df, updates_df) if has_state else updates_df
            ).withColumn("is_closed", next_day > col("date"))
            closed_days_append = AppendToPartitions(
                daily_df.filter("is_closed").select(*DAILY_COLUMNS)
            )
            latest_days_upsert = affected_buckets.with_rows(
                latest(updates_df, _PRODUCT_KEY, FEED_ORDER), *_PRODUCT_KEY
            )
            folder.write(
                {"closed_days": closed_days_append, "latest_days": latest_days_upsert}
            )

    stream_df = daily.usable(
        read_feed_stream(spark, feed, "observations", pace.max_files)
    )
    stream_df = stream_df.select(
        "product_id", *FEED_ORDER, *READINGS, "price", "original_price"
    )
    return start_micro_batch_stream(
        stream_df, output, "daily_history", write_batch, pace
    )


def read_daily_history(
    spark: SparkSession, output: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Read the history committed so far by ``stream_daily_history``, with one row per product and day."""
    folder = TableFolder(spark, output)
    latest_days_df = dates.within(folder.read("latest_days")).select(*DAILY_COLUMNS)
    return union_by_name(folder.read_within("closed_days", dates), latest_days_df)


def stream_inventory(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update ``inventory_counts`` by category and stock status from observations in any order.

    ``latest_stock`` holds each product's latest poll and never expires, because a product with no new observations
    still has stock. Each micro-batch subtracts only its own products from their old groups and adds them to the new.
    """

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        folder.ensure("latest_stock", batch_df.schema)
        folder.ensure(
            "inventory_counts",
            record(category=TEXT, status=TEXT, products=LONG, total_stock=LONG),
        )
        affected_buckets = read_buckets_for_keys(
            folder, "latest_stock", batch_df.select(*_PRODUCT_KEY)
        )
        existing_df = filter_by_keys(
            affected_buckets.rows, batch_df.select(*_PRODUCT_KEY)
        )
        with staged(
            latest(union_by_name(existing_df, batch_df), _PRODUCT_KEY, FEED_ORDER)
        ) as latest_df:
            counts_and_deltas_df = union_by_name(
                folder.read("inventory_counts"),
                _to_count_deltas(existing_df, -1),
                _to_count_deltas(latest_df, 1),
            )
            agg_exprs = [
                F.sum(column).cast("bigint").alias(column)
                for column in ("products", "total_stock")
            ]
            counts_df = (
                counts_and_deltas_df.groupBy("category", "status")
                .agg(*agg_exprs)
                .filter(col("products") > 0)
            )
            folder.write(
                {
                    "inventory_counts": counts_df,
                    "latest_stock": affected_buckets.with_rows(
                        latest_df, *_PRODUCT_KEY
                    ),
                }
            )

    polls_df = daily.usable(
        read_feed_stream(spark, feed, "observations", pace.max_files),
        ["stock_quantity"],
    )
    stream_df = polls_df.select("product_id", "category", "stock_quantity", *FEED_ORDER)
    return start_micro_batch_stream(stream_df, output, "inventory", write_batch, pace)


def _to_count_deltas(products_df: DataFrame, sign: int) -> DataFrame:
    """Return each product's signed delta to its category and status totals. Decimals keep intermediate sums exact."""
    stock = col("stock_quantity")
    delta_cols = lit(sign).alias("products"), (
        stock.cast("decimal(20,0)") * sign
    ).alias("total_stock")
    return products_df.select(
        "category", stock_status(stock).alias("status"), *delta_cols
    )


def stream_revenue(
    spark: SparkSession,
    feed: str,
    tables: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``category_revenue`` by day and category from stock movements, however late they arrive."""

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        totals_df = sales.daily_revenue(
            TableFolder(batch_df.sparkSession, tables).read("products"), batch_df
        )
        if folder.has("category_revenue"):
            agg_exprs = [
                F.sum(column).alias(column)
                for column in ("sale_rows", "units", "revenue")
            ]
            totals_df = (
                union_by_name(totals_df, folder.read("category_revenue"))
                .groupBy("date", "category")
                .agg(*agg_exprs)
            )
        folder.write({"category_revenue": totals_df})

    stream_df = read_feed_stream(spark, feed, "stock_history", pace.max_files)
    return start_micro_batch_stream(
        stream_df.select("product_id", "date", "stock_decreased"),
        output,
        "revenue",
        write_batch,
        pace,
    )
