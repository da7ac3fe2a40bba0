"""Pre-aggregated profiles of the price history, which is too large to scan for every query."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    when,
    xxhash64,
)

from shelftally.functions.labels import PRICE_BANDS
from shelftally.functions.measures import total
from shelftally.functions.periods import to_calendar_day, period_label
from shelftally.operators.filters import ALL_TIME, DateRange, in_price_band

# 2^15 HyperLogLog buckets: a standard error of 0.6% for about 32 KiB per day.
_SKETCH_BITS = 15

# Log-scale bucket resolution and (numerator, denominator) quantiles for ``compute_price_band_limits``.
_BUCKETS_PER_DOUBLING = 256
_QUANTILES = {"lower_third": (1, 3), "median_price": (1, 2), "upper_third": (2, 3)}


def summarize_daily_prices(price_history: DataFrame) -> DataFrame:
    """Return each day's row count, first and last timestamps, and a mergeable HyperLogLog sketch of product ids."""
    return price_history.groupBy(to_calendar_day("date").alias("date")).agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        hll_sketch_agg(xxhash64("product_id"), _SKETCH_BITS).alias("products"),
    )


def build_monthly_profile(
    daily_summaries: DataFrame, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Roll up ``summarize_daily_prices`` output in the date range by month and into an overall ``all`` period."""
    periods = explode(array(period_label("date", "month"), lit("all"))).alias("period")
    return (
        daily_summaries.filter(dates.holds())
        .select(periods, "*")
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            hll_sketch_estimate(hll_union_agg("products")).alias("unique_products"),
        )
    )


def compute_price_band_limits(
    price_history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each category's row count per fixed price band, along with its price tertiles and median.

    A product keeps its price for weeks, so the history is pre-aggregated to a count per price before the shuffle.
    Quantiles are computed from that histogram, whose size depends on the range of prices rather than the row count.
    """
    histogram = (
        price_history.filter(col("price") > 0)
        .groupBy("product_id", "price")
        .agg(count("*").alias("rows"))
        .join(products.select("product_id", "category").dropna(), "product_id")
        .groupBy("category", "price")
        .agg(F.sum("rows").alias("rows"))
    )
    # Rank prices within narrow buckets, so that only a category's bucket totals have to be processed in one task.
    histogram = histogram.withColumn(
        "range", floor(log2("price") * _BUCKETS_PER_DOUBLING)
    )
    category_window = Window.partitionBy("category")
    buckets = histogram.groupBy("category", "range").agg(
        F.sum("rows").alias("in_range")
    )
    rows_below = F.sum("in_range").over(category_window.orderBy("range")) - col(
        "in_range"
    )
    buckets = buckets.withColumns(
        {"below": rows_below, "overall": F.sum("in_range").over(category_window)}
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("category", "range").orderBy("price")
    )
    ranked = histogram.join(buckets, ["category", "range"]).withColumn(
        "up_to", col("below") + running_count
    )
    return ranked.groupBy("category").agg(
        F.sum("rows").alias("price_rows"),
        *(
            total(when(in_price_band(band), col("rows"))).alias(f"{band}_rows")
            for band in PRICE_BANDS
        ),
        *(
            F.min(
                when(
                    col("up_to") * denominator >= col("overall") * numerator,
                    col("price"),
                )
            ).alias(name)
            for name, (numerator, denominator) in _QUANTILES.items()
        ),
    )
