"""Build the reports for the sales and inventory dashboard pages.

All reports on a page read the same table version and are published atomically. If one fails, the job
raises and the previously published reports are left intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, sort_array, struct

from shelftally.jobs.sales_rollup import read_monthly_sales
from shelftally.operators import catalogue, histories, rankings, sales, segments
from shelftally.operators.filters import DateRange, filter_products
from shelftally.operators.frames import combine_single_rows
from shelftally.sources.tables import TableFolder


def refresh_sales_page(
    spark: SparkSession,
    tables: str,
    output: str,
    dates: DateRange,
    grain: str = "day",
    category: str | None = None,
    keyword: str | None = None,
    band: str | None = None,
) -> DataFrame:
    """Publish all sales page reports and return the page's KPIs.

    ``category`` and ``keyword`` filter every report except the category list; ``band`` filters total revenue only.
    If ``roll_up_sales`` has pre-aggregated the history, partitions outside ``dates`` are not read.
    """
    output_folder = TableFolder(spark, output)
    write_sales_page(
        TableFolder(spark, tables), output_folder, dates, grain, category, keyword, band
    )
    output_folder.publish()
    return output_folder.read("sales_headline")


def write_sales_page(
    source: TableFolder,
    output_folder: TableFolder,
    dates: DateRange,
    grain: str = "day",
    category: str | None = None,
    keyword: str | None = None,
    band: str | None = None,
) -> None:
    """Write the reports of ``refresh_sales_page`` without publishing them."""
    dates.require_ends()
    all_products = source.read("products")
    stock_history = source.read("stock_history")
    products = filter_products(all_products, category, keyword).select(
        "product_id", "name", "category", *segments.FEATURES
    )

    output_folder.write(
        {
            "product_sales": sales.product_sales(
                products, stock_history, dates, read_monthly_sales(source)
            ),
            "daily_revenue": sales.daily_revenue(products, stock_history, dates),
            "stock_history_list": histories.list_history(
                stock_history, products, dates
            ),
            "price_history_list": histories.list_history(
                source.read_within("price_history", dates), products
            ),
            "category_list": lambda: catalogue.category_list(all_products),
            "segment_model": lambda: segments.fit_segments(products),
        }
    )
    product_sales = output_folder.read("product_sales")
    daily_revenue = output_folder.read("daily_revenue")
    kpis = sales.sales_kpis(
        product_sales, output_folder.read("category_list"), category, band
    )
    output_folder.write(
        {
            "top_category_revenue": sales.top_categories_with_other(
                daily_revenue, grain
            ),
            "sales_trend": sales.sales_trend(daily_revenue, dates, ["day"]),
            "best_sellers": rankings.best_sellers(product_sales),
            "price_segments": segments.segment_report(
                product_sales, output_folder.read("segment_model")
            ),
            "category_analysis": sales.category_analysis(product_sales),
        }
    )
    output_folder.write(
        {
            "sales_headline": _build_kpi_summary(
                kpis, daily_revenue, output_folder.read("best_sellers")
            ),
            "category_overview": sales.category_overview(
                output_folder.read("category_analysis")
            ),
        }
    )


def _build_kpi_summary(
    kpis: DataFrame, daily_revenue: DataFrame, best_sellers: DataFrame
) -> DataFrame:
    ranked_categories = sort_array(collect_list(struct("rank", "category")))
    return combine_single_rows(
        kpis.selectExpr(
            "product_count AS total_products",
            "category_count",
            "total_revenue",
            "total_sold",
            "no_sales",
        ),
        sales.find_peak_periods(daily_revenue, ["day"]).selectExpr(
            "date(period) AS peak_day", "revenue AS peak_revenue"
        ),
        sales.get_top_categories(daily_revenue).agg(
            array_join(ranked_categories["category"], ", ").alias("top_categories")
        ),
        rankings.seller_coverage(best_sellers),
    )


def refresh_inventory_page(
    spark: SparkSession, tables: str, output: str, status: str | None = None
) -> DataFrame:
    """Publish the inventory detail, optionally filtered by ``status``, and the inventory KPIs. Returns the KPIs."""
    output_folder = TableFolder(spark, output)
    output_folder.publish(
        inventory_reports(TableFolder(spark, tables).read("products"), status)
    )
    return output_folder.read("inventory_headline")


def inventory_reports(
    products: DataFrame, status: str | None = None
) -> dict[str, DataFrame]:
    """Return the inventory page reports, keyed by table name."""
    return {
        "inventory_detail": catalogue.inventory_status(products, status),
        "inventory_headline": catalogue.inventory_kpis(products),
    }
