"""Aggregate polls of the shop into daily sales, stock movements and prices.

The tracker has no access to individual orders. It observes a cumulative order counter and a stock level, and infers
sales from their deltas between consecutive polls of a product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from shelftally.functions.measures import total
from shelftally.functions.periods import to_calendar_day
from shelftally.operators.frames import latest, union_by_name
from shelftally.operators.timelines import BUCKET_KEY, Timelines, split_timelines
from shelftally.sources.schemas import SCHEMAS

FEED_ORDER = ("observed_at", "seq")
PRODUCT_DAY = ("product_id", "date")
READINGS = ("total_sold", "stock_quantity")
DAILY_VALUES = (
    "total_sold",
    "sold_in_date",
    "stock_quantity",
    "stock_increased",
    "stock_decreased",
    "price",
    "original_price",
)
DAILY_COLUMNS = (*PRODUCT_DAY, *DAILY_VALUES)

_CLOSING_COLUMNS = (*READINGS, "price", "original_price")
_RESUMED_BUCKET = -1


def usable(
    observations: DataFrame, required_cols: Sequence[str] = READINGS
) -> DataFrame:
    """Keep the observations where ``product_id`` and all ``required_cols`` are non-null."""
    return observations.filter(
        " AND ".join(
            f"{column} IS NOT NULL" for column in ("product_id", *required_cols)
        )
    )


def get_closing_polls(observations: DataFrame) -> DataFrame:
    """Return each product's latest complete and latest incomplete poll, each with its group's ``first_seen`` time.

    A poll is complete if all its readings are non-null. The result has at most two rows per product and provides the
    latest state both to loads that require the readings and to those that don't.
    """
    polls = usable(observations, []).select(*SCHEMAS["observations"].names)
    flagged = polls.withColumn(
        "complete", expr(" AND ".join(f"{name} IS NOT NULL" for name in READINGS))
    )
    return latest(
        flagged, ["product_id", "complete"], FEED_ORDER, first_seen=F.min("observed_at")
    ).drop("complete")


def build_feed_timelines(
    observations: DataFrame, required_cols: Sequence[str] = READINGS
) -> Timelines:
    """Split the feed's usable observations into timelines for ordered window operations."""
    return split_timelines(usable(observations, required_cols), FEED_ORDER)


def daily_history(polls: Timelines, resume_from: DataFrame | None = None) -> DataFrame:
    """Aggregate polls to one row per product and polled day. Spark prunes the columns that the caller doesn't select.

    * ``total_sold``, ``stock_quantity``, the prices and the ordering columns come from the day's last poll.
    * ``opening_total_sold`` and ``opening_stock_quantity`` come from the day's first poll.
    * ``sold_in_date`` sums the counter's increases, including any since the last poll before that day.
    * ``stock_increased`` and ``stock_decreased`` sum the stock changes within the day; ``overnight_decrease``
      is the decrease between the last poll before that day and the day's first poll.
    * ``polls`` counts distinct polls.

    For incremental runs, ``resume_from`` holds each product's last row from a previous result. Such a row
    is returned only if its day has new polls.
    """
    buckets = _summarize_buckets(polls)
    if resume_from is not None:
        buckets = union_by_name(
            buckets, resume_from.withColumn("piece", lit(_RESUMED_BUCKET))
        )

    window = Window.partitionBy("product_id").orderBy("date", "piece")
    lagged = buckets.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in ("date", *READINGS)}
    )
    deltas = lagged.selectExpr(
        "*", "date = previous_date AS same_day", *_delta_expressions("opening_")
    )
    daily = _group(
        deltas,
        PRODUCT_DAY,
        *(
            f"max_by({name}, piece) AS {name}"
            for name in (*_CLOSING_COLUMNS, *polls.order)
        ),
        *(f"min_by(opening_{name}, piece) AS opening_{name}" for name in READINGS),
        "sum(sold_in_date + counter_rise) AS sold_in_date",
        "sum(stock_increased + if(same_day, level_rise, 0)) AS stock_increased",
        "sum(stock_decreased + if(same_day, level_fall, 0)) AS stock_decreased",
        "sum(overnight_decrease + if(same_day, 0, level_fall)) AS overnight_decrease",
        "sum(polls) AS polls",
        "max(piece) AS piece",
    )
    return daily.filter(col("piece") != _RESUMED_BUCKET).drop("piece")


def _summarize_buckets(polls: Timelines) -> DataFrame:
    """Pre-aggregate the ``daily_history`` columns per bucket and day, ignoring deltas across bucket boundaries."""
    window = Window.partitionBy(*BUCKET_KEY, "date").orderBy(*polls.order)
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in READINGS}
    dated = polls.rows.withColumn("date", to_calendar_day("observed_at"))
    deltas = dated.withColumns(
        {"poll": dense_rank().over(window), **lag_cols}
    ).selectExpr("*", *_delta_expressions(""))
    return _group(
        deltas,
        [*BUCKET_KEY, "date"],
        *(
            f"max_by({name}, poll) AS {name}"
            for name in (*_CLOSING_COLUMNS, *polls.order)
        ),
        *(f"min_by({name}, poll) AS opening_{name}" for name in READINGS),
        "sum(counter_rise) AS sold_in_date",
        "sum(level_rise) AS stock_increased",
        "sum(level_fall) AS stock_decreased",
        "0 AS overnight_decrease",
        "max(poll) AS polls",
    )


def _delta_expressions(prefix: str) -> list[str]:
    """Return SQL for the deltas from the previous readings to the prefixed ones, or 0 without previous readings."""
    return [
        f"greatest({prefix}total_sold - previous_total_sold, 0) AS counter_rise",
        f"greatest({prefix}stock_quantity - previous_stock_quantity, 0) AS level_rise",
        f"greatest(previous_stock_quantity - {prefix}stock_quantity, 0) AS level_fall",
    ]


def _group(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    return df.groupBy(*keys).agg(*map(expr, aggregates))


def daily_sales(observations: DataFrame) -> DataFrame:
    """Return units ordered per product and day. A counter decrease counts as zero sales and resets the baseline."""
    daily = daily_history(build_feed_timelines(observations, ["total_sold"]))
    return daily.select(*PRODUCT_DAY, "total_sold", "sold_in_date")


def daily_stock_movement(observations: DataFrame) -> DataFrame:
    """Return closing stock, units in and units out per product and day. Overnight changes aren't counted."""
    daily = daily_history(build_feed_timelines(observations, ["stock_quantity"]))
    return daily.select(
        *PRODUCT_DAY, "stock_quantity", "stock_increased", "stock_decreased"
    )


def daily_price(observations: DataFrame) -> DataFrame:
    """Return the selling and list price from the last poll per product and day, even if they are null."""
    polls = usable(observations, []).withColumn("date", to_calendar_day("observed_at"))
    closing = max_by(struct("price", "original_price"), struct(*FEED_ORDER))
    return (
        polls.groupBy(*PRODUCT_DAY)
        .agg(closing.alias("closing"))
        .select(*PRODUCT_DAY, "closing.*")
    )


def sales_measure_gap(observations: DataFrame) -> DataFrame:
    """Compare, per product, units sold according to the order counter with units inferred from stock decreases."""
    by_product = daily_history(build_feed_timelines(observations)).groupBy("product_id")
    return by_product.agg(
        F.sum("polls").alias("polls"),
        count("*").alias("days"),
        F.sum("sold_in_date").alias("counter_units"),
        F.sum("stock_decreased").alias("stock_units"),
        F.sum("overnight_decrease").alias("overnight_units"),
    ).withColumn("gap", col("counter_units") - col("stock_units"))


def polled_revenue(observations: DataFrame) -> DataFrame:
    """Return daily units out and revenue per category, using each product's latest polled category and price."""
    polls = usable(observations, ["stock_quantity"]).select(
        "product_id", "category", "price", *FEED_ORDER
    )
    sales = daily_stock_movement(observations).filter(col("stock_decreased") > 0)
    return (
        sales.join(latest(polls, ["product_id"], FEED_ORDER), "product_id")
        .groupBy("date", "category")
        .agg(
            count("*").alias("products"),
            F.sum("stock_decreased").alias("units"),
            total(col("stock_decreased") * col("price")).alias("revenue"),
        )
    )


def late(polls: Timelines) -> Timelines:
    """Return the late-arriving polls: those delivered after a newer poll of the same product."""
    return _with_min_later_seq(polls).filter(expr("~_overtaker < seq"))


def drop_late_polls(polls: Timelines) -> Timelines:
    """Drop late-arriving polls. Streaming jobs apply only the remaining ones."""
    return _with_min_later_seq(polls).filter(
        expr("_overtaker IS NULL OR ~_overtaker >= seq")
    )


def _with_min_later_seq(polls: Timelines) -> Timelines:
    """Add the minimum ``seq`` of the product's later polls, bitwise-inverted so it can be computed as a running max."""
    # Scanning in reverse event-time order, instead of arrival order, uses the same buckets as the daily
    # history, so that both share one shuffle.
    return polls.with_running_max("_overtaker", bitwise_not("seq"), backwards=True)


def after(polls: Timelines, watermarks: DataFrame) -> Timelines:
    """Keep the polls newer than each product's last applied poll.

    ``watermarks`` has ``product_id``, ``last_observed_at`` and optionally ``last_seq``. Without ``last_seq``,
    every poll at exactly ``last_observed_at`` counts as already applied.
    """
    observed_at = col("observed_at")
    last_observed_at = col("last_observed_at")
    is_new = last_observed_at.isNull() | (observed_at > last_observed_at)
    if "last_seq" in watermarks.columns and "seq" in polls.order:
        is_new |= (observed_at == last_observed_at) & (col("seq") > col("last_seq"))
    return polls.attach(watermarks).filter(is_new)


def audit_feed(observations: DataFrame) -> DataFrame:
    """Count, per day, how many delivered observations were duplicates, unusable, late or applied."""
    day = to_calendar_day("observed_at").alias("date")
    is_usable = (
        col("product_id").isNotNull()
        & col("total_sold").isNotNull()
        & col("stock_quantity").isNotNull()
    )
    delivery_counts = (
        observations.groupBy("seq", day, is_usable.alias("usable"))
        .agg(count("*").alias("copies"))
        .groupBy("date")
        .agg(
            F.sum("copies").alias("delivered"),
            count("*").alias("unique"),
            count_if("usable").alias("usable"),
        )
    )
    late_counts = (
        late(build_feed_timelines(observations))
        .rows.groupBy(day)
        .agg(
            count_distinct("seq").alias("late"),
            count_distinct("product_id").alias("late_products"),
        )
    )
    return (
        delivery_counts.join(late_counts, "date", "left")
        .fillna(0)
        .selectExpr(
            "date",
            "delivered",
            "delivered - unique AS repeats",
            "unique - usable AS unusable",
            "late",
            "usable - late AS applied",
            "late_products",
        )
    )
