"""Sales and revenue reports.

A sale is an outbound stock movement of a known product. Its revenue is the units sold times the product's
current price, because the tracker has no record of what a customer paid.

Most reports build on one of two aggregates, ``product_sales`` and ``daily_revenue``. Each shuffles the movements
at most once and aggregates those of a pinned product (a hot key) map-side. The product table grows with the shop,
so it has no broadcast hint; Spark broadcasts it only if its estimated size is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    get,
    greatest,
    grouping_id,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from shelftally.functions.labels import OTHER_CATEGORY, price_band
from shelftally.functions.measures import zero_if_null, total
from shelftally.functions.periods import (
    GRAINS,
    to_calendar_day,
    period_label,
    explode_periods,
)
from shelftally.operators.filters import (
    ALL_TIME,
    DateRange,
    in_price_band,
    is_specific_category,
)
from shelftally.operators.frames import (
    combine_single_rows,
    union_by_name,
    top,
    with_null_row,
)
from shelftally.operators.skew import join_products
from shelftally.operators.timelines import split_timelines

TREND_GRAINS = ("day", "month", "year")
TOP_CATEGORIES = 5


def filter_sales(stock_history: DataFrame) -> DataFrame:
    """Keep outbound stock movements, renaming ``stock_decreased`` to ``units``."""
    return stock_history.filter(col("stock_decreased") > 0).withColumnRenamed(
        "stock_decreased", "units"
    )


def _sales_value(units: str = "units") -> Column:
    return col(units) * col("price")


def sales_fact(products: DataFrame, stock_history: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per sale, with its revenue, price band and period labels."""
    return join_products(
        filter_sales(stock_history), products.select("product_id", "category", "price")
    ).select(
        "id",
        "product_id",
        "date",
        "category",
        "units",
        "price",
        _sales_value().alias("revenue"),
        price_band(col("price")).alias("price_band"),
        *(period_label("date", grain).alias(f"{grain}_label") for grain in GRAINS),
    )


def monthly_sales(stock_history: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``sale_rows`` by product and month, with ``date`` set to the first of the month.

    ``selling_days`` is a bitmask with bit d set for a sale on day d, so partial months merge without double counting.
    """
    day_bit = F.expr("shiftleft(1L, day(date))")
    return (
        filter_sales(stock_history)
        .groupBy("product_id", trunc(to_calendar_day("date"), "month").alias("month"))
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("sale_rows"),
            bit_or(day_bit).alias("selling_days"),
        )
        .withColumnRenamed("month", "date")
    )


def product_sales(
    products: DataFrame,
    stock_history: DataFrame,
    dates: DateRange = ALL_TIME,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """Return every product with in-range ``units`` and ``sale_rows``, and all-time ``all_units`` and ``all_sale_rows``.

    If ``monthly_sales`` is provided, only movements in the date range are scanned, and none at all for ``ALL_TIME``.
    """
    if monthly is None:
        sales = filter_sales(stock_history)
        aggregates = {
            "units": F.sum(when(dates.holds(), col("units"))),
            "sale_rows": count_if(dates.holds()),
            "all_units": F.sum("units"),
            "all_sale_rows": count("*"),
        }
    else:
        in_range = (
            monthly
            if dates == ALL_TIME
            else filter_sales(dates.within(stock_history)).withColumn(
                "sale_rows", lit(1)
            )
        )
        all_time = monthly.selectExpr(
            "product_id", "units AS all_units", "sale_rows AS all_sale_rows"
        )
        sales = union_by_name(
            in_range.select("product_id", "units", "sale_rows"), all_time
        )
        aggregates = {name: F.sum(name) for name in sales.drop("product_id").columns}
    product_totals = sales.groupBy("product_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return products.join(product_totals, "product_id", "left").fillna(
        0, list(aggregates)
    )


def daily_revenue(
    products: DataFrame, stock_history: DataFrame, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Aggregate ``sale_rows``, ``units`` and ``revenue`` for each ``date`` and ``category`` with a sale."""
    sales = filter_sales(dates.within(stock_history)).select(
        "product_id", to_calendar_day("date").alias("date"), "units"
    )
    return (
        join_products(sales, products.select("product_id", "category", "price"))
        .groupBy("date", "category")
        .agg(
            count("*").alias("sale_rows"),
            F.sum("units").alias("units"),
            total(_sales_value()).alias("revenue"),
        )
    )


def revenue_by_period(daily: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll up ``daily_revenue`` by ``grain``, ``period`` and ``category``."""
    periods = daily.select(explode_periods("date", grains), "category", "revenue")
    return periods.groupBy("grain", "period", "category").agg(
        F.sum("revenue").alias("revenue")
    )


def sales_trend(
    daily: DataFrame,
    dates: DateRange,
    grains: Sequence[str] = TREND_GRAINS,
    include_partial: bool = False,
) -> DataFrame:
    """Build a gap-filled time series of ``daily_revenue`` for each grain, with 0 for periods without sales.

    A period that extends past the end of the range is excluded unless ``include_partial`` is set.
    """
    dates.require_ends()
    offsets = daily.sparkSession.range(
        max((dates.end - dates.start).days + 1, 0), numPartitions=1
    )
    date_spine = offsets.select(
        date_add(lit(dates.start.isoformat()), col("id").cast("int")).alias("date")
    )
    gap_filled = union_by_name(
        date_spine, daily.filter(dates.holds()).select("date", "revenue")
    )
    series = gap_filled.select(explode_periods("date", grains), "revenue")
    if not include_partial:
        day_after_end = date_add(lit(dates.end.isoformat()), 1)
        series = series.filter(
            ~col("period").isin(
                [period_label(day_after_end, grain) for grain in grains]
            )
        )
    return series.groupBy("grain", "period").agg(total("revenue").alias("revenue"))


def find_peak_periods(daily: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return the highest-revenue period of ``daily_revenue`` for each grain, breaking ties by earliest period."""
    return (
        daily.select(explode_periods("date", grains), "revenue")
        .groupBy("grain", "period")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("grain")
        .agg(
            min_by(
                struct("period", "revenue"), struct(-col("revenue"), "period")
            ).alias("peak")
        )
        .select("grain", "peak.*")
    )


def get_top_categories(daily: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the non-null categories of ``daily_revenue`` with the highest revenue, each with its ``rank``."""
    totals = daily.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    # Ranking the null category last, instead of filtering it early, lets Spark reuse ``daily`` elsewhere in the plan.
    ranked = top(totals, limit, isnull("category"), desc("revenue"), "category")
    return ranked.filter(col("category").isNotNull())


def top_categories_with_other(
    daily: DataFrame, grain: str = "day", limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return revenue by period for the top categories, grouping the rest under ``OTHER_CATEGORY``."""
    # Safe to broadcast: the table has at most ``limit`` rows.
    top_categories = broadcast(
        get_top_categories(daily, limit).select(col("category").alias("leader"))
    )
    category_or_other = coalesce("leader", lit(OTHER_CATEGORY))
    return (
        daily.join(top_categories, col("category") == col("leader"), "left")
        .groupBy(
            period_label("date", grain).alias("period"),
            category_or_other.alias("category"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    )


def sales_totals(sold: DataFrame, band: str | None = None) -> DataFrame:
    """Aggregate ``product_sales`` to a single row of product count, revenue and units. ``band`` filters revenue only."""
    return sold.agg(
        count("*").alias("product_count"),
        total(when(in_price_band(band), _sales_value())).alias("total_revenue"),
        total("units").alias("total_sold"),
    )


def sales_kpis(
    sold: DataFrame,
    products: DataFrame,
    category: str | None = None,
    band: str | None = None,
) -> DataFrame:
    """Return ``sales_totals`` with the number of selected categories and a flag set if products exist but none sold."""
    kpis = sales_totals(sold, band)
    if is_specific_category(category):
        kpis = kpis.withColumn("category_count", lit(1).cast("bigint"))
    else:
        kpis = combine_single_rows(
            kpis, products.agg(count_distinct("category").alias("category_count"))
        )
    return kpis.withColumn(
        "no_sales", (col("product_count") > 0) & (col("total_sold") == 0)
    )


def sales_summary(
    products: DataFrame, stock_history: DataFrame, monthly: DataFrame | None = None
) -> DataFrame:
    """Return all-time units, revenue and selling days for every product, highest revenue first.

    If ``monthly_sales`` is provided, the stock history is not scanned.
    """
    product_totals = (
        (monthly_sales(stock_history) if monthly is None else monthly)
        .groupBy("product_id", "date")
        .agg(
            F.sum("units").alias("units"),
            bit_count(bit_or("selling_days")).alias("days"),
        )
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum("days").alias("days"))
    )
    return (
        products.join(product_totals, "product_id", "left")
        .select(
            "product_id",
            "name",
            "category",
            "price",
            "stock_quantity",
            zero_if_null("units").alias("total_sold"),
            zero_if_null(_sales_value()).alias("total_revenue"),
            zero_if_null("days").alias("days_sold"),
        )
        .orderBy(desc("total_revenue"), "product_id")
    )


def category_analysis(sold: DataFrame) -> DataFrame:
    """Return all-time ``product_sales`` totals for each non-null category, highest revenue first.

    ``product_count`` weights each product by its number of sales, counting an unsold product once;
    ``distinct_products`` is the unweighted count.
    """
    return (
        sold.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.sum(greatest("all_sale_rows", lit(1))).alias("product_count"),
            count("*").alias("distinct_products"),
            total(_sales_value("all_units")).alias("total_revenue"),
            F.sum("all_units").alias("total_sold"),
        )
        .orderBy(desc("total_revenue"), "category")
    )


def category_overview(analysis: DataFrame) -> DataFrame:
    """Aggregate ``category_analysis`` to a single row of category count, total revenue and mean revenue."""
    totals = analysis.agg(
        count("*").alias("categories"), total("total_revenue").alias("total_revenue")
    )
    return totals.withColumn("mean_revenue", try_divide("total_revenue", "categories"))


def revenue_by_category_and_band(sold: DataFrame) -> DataFrame:
    """Cube ``product_sales`` by category and price band, including subtotals and a grand total."""
    banded = sold.withColumn("band", coalesce(price_band(col("price")), lit("none")))
    grouping_level = get(
        lit(["both", "category", "band", "total"]), grouping_id().cast("int")
    )
    return (
        with_null_row(banded)
        .cube("category", "band")
        .agg(
            grouping_level.alias("level"),
            count("product_id").alias("products"),
            total("units").alias("units"),
            total(_sales_value()).alias("revenue"),
        )
        .filter("products > 0 OR level = 'total'")
        .selectExpr(
            "level",
            "category",
            "coalesce(band, 'all') AS price_band",
            "products",
            "units",
            "revenue",
        )
    )


def revenue_at_sale_price(
    products: DataFrame, stock_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Return monthly sales per category, valued at both the last price recorded as of each sale and the current price.

    The as-of join unions sales and prices into one timeline per product, so each sale matches at most one price.
    """
    events = union_by_name(
        price_history.filter("price IS NOT NULL").selectExpr(
            "product_id", "date", "false AS is_sale", "id", "price"
        ),
        filter_sales(stock_history).selectExpr(
            "product_id", "date", "true AS is_sale", "id", "units"
        ),
    )
    price_record = when(~col("is_sale"), struct("date", "id", "price"))
    priced_sales = (
        split_timelines(events, ["date", "is_sale", "id"])
        .with_running_max("then", price_record)
        .rows.filter("is_sale")
    )
    units = col("units")
    price_at_sale = col("then.price")
    per_product = priced_sales.groupBy(
        "product_id", trunc(to_calendar_day("date"), "month").alias("month")
    ).agg(
        F.sum(units).alias("units"),
        total(units * price_at_sale).alias("revenue_then"),
        total(when(price_at_sale.isNull(), units)).alias("unpriced_units"),
    )
    aggregates = [
        F.sum(column).alias(column)
        for column in ("units", "revenue_then", "unpriced_units")
    ]
    return (
        per_product.join(
            products.select("product_id", "category", "price"), "product_id"
        )
        .groupBy(period_label("month", "month").alias("month"), "category")
        .agg(*aggregates, total(_sales_value()).alias("revenue_now"))
    )
