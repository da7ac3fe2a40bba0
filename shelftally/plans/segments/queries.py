"""Price segmentation by clustering products on price and stock."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs import segment_model
from shelftally.operators import segments
from shelftally.operators.filters import filter_products
from shelftally.operators.sales import product_sales
from shelftally.plans.workspace import read, copy_tables_to_scratch


def price_segments(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Cluster the matching products into three segments and report each segment's size and share of units sold."""
    products, stock_history = read(spark, data_dir, "products", "stock_history")
    products = filter_products(products, category, keyword)
    return segments.segment_report(
        product_sales(products, stock_history), segments.fit_segments(products)
    )


def price_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its assigned segment."""
    (products,) = read(spark, data_dir, "products")
    labelled_df = segments.label(products, segments.fit_segments(products))
    return labelled_df.select("product_id", *segments.FEATURES, "price_segment")


def price_segments_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and report three segments separately for each category."""
    products, stock_history = read(spark, data_dir, "products", "stock_history")
    model = segments.fit_segments(products, by=["category"])
    return segments.category_segment_report(
        product_sales(products, stock_history), model
    )


def price_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the product table, then use it to score newly observed products."""
    model_dir = copy_tables_to_scratch(spark, data_dir)
    segment_model.learn_segments(spark, data_dir, model_dir)
    return segment_model.score_observations(spark, data_dir, model_dir)


def price_segments_from_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the fixed price bands into segments, without random initialization."""
    return segments.refine_bands(*read(spark, data_dir, "products"))
