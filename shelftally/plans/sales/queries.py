"""Sales and revenue reports. The optional ``category`` and ``keyword`` filters are case- and accent-insensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftally.functions.periods import GRAINS
from shelftally.jobs.dashboards import refresh_sales_page
from shelftally.jobs.maintenance import partition_tables
from shelftally.jobs.sales_rollup import roll_up_sales, read_monthly_sales
from shelftally.operators import rankings, sales
from shelftally.operators.filters import ALL_TIME, DateRange, filter_products
from shelftally.plans.workspace import REPORT_DATES, read, copy_tables_to_scratch
from shelftally.sources.tables import TableFolder


def _read_filtered_inputs(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_TIME,
    category: str | None = None,
    keyword: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the products matching the filters and the stock movements in the date range."""
    folder = TableFolder(spark, data_dir)
    return filter_products(
        folder.read("products"), category, keyword
    ), folder.read_within("stock_history", dates)


def _read_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_monthly_sales(TableFolder(spark, data_dir))


def sales_dashboard_refresh(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Publish all sales dashboard reports and return the dashboard's KPIs."""
    return refresh_sales_page(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir), dates
    )


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = "tra-va-ca-phe",
    keyword: str | None = "cà phê",
    band: str | None = "medium",
) -> DataFrame:
    """Compute KPIs for a category, keyword, price band and date range. Defaults to mid-priced coffee."""
    products, stock_history = _read_filtered_inputs(spark, data_dir, dates)
    product_sales_df = sales.product_sales(
        filter_products(products, category, keyword), stock_history
    )
    return sales.sales_kpis(product_sales_df, products, category, band)


def sales_totals(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
    band: str | None = None,
) -> DataFrame:
    """Return the product count, total revenue and total units sold. Defaults to all products."""
    return sales.sales_totals(
        sales.product_sales(
            *_read_filtered_inputs(spark, data_dir, dates, category, keyword)
        ),
        band,
    )


def sales_fact(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Build the sales fact table underlying all revenue reports, with price band and period labels."""
    return sales.sales_fact(*_read_filtered_inputs(spark, data_dir, dates))


def revenue_by_category_period(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate revenue per category by day, week, month and year."""
    daily_revenue_df = sales.daily_revenue(
        *_read_filtered_inputs(spark, data_dir, dates)
    )
    return sales.revenue_by_period(daily_revenue_df, grains).orderBy(
        "grain", "period", "category"
    )


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
    grains: Sequence[str] = sales.TREND_GRAINS,
    include_partial: bool = False,
) -> DataFrame:
    """Return a revenue time series by day, month and year, zero-filling periods with no sales."""
    daily_revenue_df = sales.daily_revenue(
        *_read_filtered_inputs(spark, data_dir, dates, category, keyword)
    )
    return sales.sales_trend(daily_revenue_df, dates, grains, include_partial)


def top_categories_with_other(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    grain: str = "day",
) -> DataFrame:
    """Return revenue over time for the top five categories, combining the rest into a single group."""
    return sales.top_categories_with_other(
        sales.daily_revenue(*_read_filtered_inputs(spark, data_dir, dates)), grain
    )


def peak_period(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Find the day, week, month and year with the highest revenue."""
    return sales.find_peak_periods(
        sales.daily_revenue(*_read_filtered_inputs(spark, data_dir, dates))
    )


def best_sellers(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
    limit: int = rankings.DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top products by units sold in a date range."""
    inputs = _read_filtered_inputs(spark, data_dir, ALL_TIME, category, keyword)
    sales_df = rankings.get_sales_for_ranking(
        *inputs, dates, limit, monthly=_read_monthly_sales(spark, data_dir)
    )
    return rankings.best_sellers(sales_df, limit)


def seller_coverage(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Count the best sellers that had sales and those included only to pad the list."""
    return rankings.seller_coverage(
        best_sellers(spark, data_dir, dates, category, keyword)
    )


def best_sellers_by_category(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    limit: int = rankings.DEFAULT_TOP_N,
) -> DataFrame:
    """Return the best sellers in each category, with a count of those that had sales."""
    inputs = _read_filtered_inputs(spark, data_dir)
    sales_df = rankings.get_sales_for_ranking(
        *inputs,
        dates,
        limit,
        by_category=True,
        monthly=_read_monthly_sales(spark, data_dir)
    )
    return rankings.best_sellers_by_category(sales_df, limit)


def slow_sellers(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_DATES,
    category: str | None = None,
    keyword: str | None = None,
    limit: int = rankings.DEFAULT_TOP_N,
) -> DataFrame:
    """Return slow-moving products, stratified by number of sales."""
    return rankings.slow_sellers(
        sales.product_sales(
            *_read_filtered_inputs(spark, data_dir, dates, category, keyword)
        ),
        limit,
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time units, revenue and days with sales for each product."""
    return sales.sales_summary(
        *_read_filtered_inputs(spark, data_dir), _read_monthly_sales(spark, data_dir)
    )


def rolled_up_sales(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Partition stock history by day, roll it up by month, and return each product's in-range and all-time sales.

    All-time metrics are computed from the stored monthly rollup only.
    """
    tables_dir = copy_tables_to_scratch(spark, data_dir, "products", "stock_history")
    partition_tables(spark, tables_dir, ["stock_history"])
    roll_up_sales(spark, tables_dir)
    inputs = _read_filtered_inputs(spark, tables_dir)
    monthly_df = _read_monthly_sales(spark, tables_dir)
    sales_df = sales.product_sales(*inputs, dates, monthly_df)
    metrics_df = sales_df.select(
        "product_id",
        "category",
        "price",
        "units",
        "sale_rows",
        "all_units",
        "all_sale_rows",
    )
    return metrics_df.join(
        sales.sales_summary(*inputs, monthly_df).select("product_id", "days_sold"),
        "product_id",
    )


def category_analysis(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Return all-time revenue, units and product counts per category."""
    inputs = _read_filtered_inputs(spark, data_dir, ALL_TIME, category, keyword)
    return sales.category_analysis(
        sales.product_sales(*inputs, monthly=_read_monthly_sales(spark, data_dir))
    )


def category_overview(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Return the number of categories and their total and mean all-time revenue."""
    return sales.category_overview(
        category_analysis(spark, data_dir, category, keyword)
    )


def revenue_by_category_and_band(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return product counts, units and revenue for each combination of category and price band, with subtotals."""
    return sales.revenue_by_category_and_band(
        sales.product_sales(*_read_filtered_inputs(spark, data_dir, dates))
    )


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical revenue at point-in-time prices with the same sales valued at current prices."""
    return sales.revenue_at_sale_price(
        *read(spark, data_dir, "products", "stock_history", "price_history")
    )
