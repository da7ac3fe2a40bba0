"""Best- and slow-seller rankings built on ``sales.product_sales``. Ties are broken by ascending product id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc

from shelftally.functions.periods import STORED_DAY
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import top, top_n_per_key
from shelftally.operators.sales import product_sales

DEFAULT_TOP_N = 10
SLOW_SELLER_MAX_SALES = 10


def get_sales_for_ranking(
    products: DataFrame,
    stock_history: DataFrame,
    dates: DateRange,
    limit: int,
    by_category: bool = False,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """Return ``product_sales`` for best-seller rankings, reading only as much history as they need.

    Days outside the range matter only when a ranking must be padded with never-sold products. If the history is
    partitioned by day, they are scanned only in that case. They are never scanned if ``monthly_sales`` is provided.
    """
    if monthly is None and STORED_DAY in stock_history.columns:
        sold = product_sales(products, dates.within(stock_history))
        groups = (
            sold.dropna(subset="category").groupBy("category") if by_category else sold
        )
        if (
            groups.agg(count_if(col("sale_rows") > 0).alias("sellers"))
            .filter(col("sellers") < limit)
            .isEmpty()
        ):
            return sold
    return product_sales(products, stock_history, dates, monthly)


def _filter_ranking_candidates(sold: DataFrame) -> DataFrame:
    """Keep products that sold in the date range or have never sold, excluding those that sold only outside it."""
    candidates = sold.filter("sale_rows > 0 OR all_sale_rows = 0")
    return candidates.selectExpr(
        "category", "product_id", "name AS product_name", "units AS total_sold"
    )


def _coverage_aggregates() -> dict[str, Column]:
    return {
        "with_sales": count_if(col("total_sold") > 0),
        "without_sales": count_if(col("total_sold") == 0),
    }


def best_sellers(sold: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top products by units sold, padded with never-sold products if fewer than ``limit`` sold."""
    return top(
        _filter_ranking_candidates(sold).drop("category"),
        limit,
        desc("total_sold"),
        "product_id",
    )


def seller_coverage(sellers: DataFrame) -> DataFrame:
    """Return a single row counting the ``best_sellers`` with and without sales."""
    return sellers.agg(
        *(
            count.alias(f"sellers_{name}")
            for name, count in _coverage_aggregates().items()
        )
    )


def best_sellers_by_category(sold: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the best sellers of each non-null category, with the category's coverage counts on every row."""
    categorized = _filter_ranking_candidates(sold).filter(col("category").isNotNull())
    ranked = top_n_per_key(
        categorized, "category", limit, desc("total_sold"), "product_id"
    )
    coverage = [
        count.over(Window.partitionBy("category")).alias(name)
        for name, count in _coverage_aggregates().items()
    ]
    return ranked.select(
        "category", "rank", "product_id", "product_name", "total_sold", *coverage
    )


def slow_sellers(sold: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return rarely sold products: one per distinct transaction count first, then the rest, fewest sales first."""
    slow = sold.filter(col("sale_rows").between(1, SLOW_SELLER_MAX_SALES)).selectExpr(
        "product_id", "name AS product_name", "sale_rows AS transaction_count"
    )
    candidates = top_n_per_key(
        slow, "transaction_count", limit, "product_id"
    ).withColumn("follows", col("rank") > 1)
    return top(
        candidates.drop("rank"), limit, "follows", "transaction_count", "product_id"
    ).drop("follows")
