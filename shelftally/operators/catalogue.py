"""Reports that need only the product table: search, categories and inventory status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelftally.functions.labels import (
    LOW_STOCK,
    NEARLY_OUT_OF_STOCK,
    OUT_OF_STOCK,
    STOCK_STATUSES,
    WELL_STOCKED,
    stock_status,
)
from shelftally.functions.measures import total
from shelftally.operators.filters import filter_products
from shelftally.operators.frames import with_row_number


def product_search(
    products: DataFrame, category: str | None = None, keyword: str | None = None
) -> DataFrame:
    """Return the matching products, sorted by name."""
    matches = filter_products(products, category, keyword)
    columns = [
        "product_id",
        "name",
        "category",
        "price",
        "stock_quantity",
        "promotion",
        "date",
    ]
    return matches.select(*columns).orderBy("name", "product_id")


def category_list(products: DataFrame) -> DataFrame:
    """Return the distinct non-null categories with their ``rank`` in code point order."""
    categories = with_row_number(
        products.select("category").dropna().distinct(), "rank", "category"
    )
    return categories.withColumn("rank", col("rank").cast("int"))


def inventory_status(products: DataFrame, status: str | None = None) -> DataFrame:
    """Return products with their stock status, lowest stock first, optionally filtered by ``status``."""
    inventory = products.select(
        "product_id",
        col("name").alias("product_name"),
        "stock_quantity",
        stock_status(col("stock_quantity")).alias("status"),
        "price",
        "category",
    )
    if status is not None:
        if status not in STOCK_STATUSES:
            raise ValueError(
                f"unknown stock status {status!r}; choose one of {', '.join(STOCK_STATUSES)}"
            )
        inventory = inventory.filter(col("status") == status)
    return inventory.orderBy("stock_quantity", "product_id")


def inventory_kpis(products: DataFrame) -> DataFrame:
    """Return one row with the product count, total stock, and out-of-stock, low-stock and well-stocked counts."""
    status = stock_status(col("stock_quantity"))
    return products.agg(
        count("*").alias("total_products"),
        total("stock_quantity").alias("total_stock"),
        count_if(status == OUT_OF_STOCK).alias("out_of_stock"),
        count_if(status.isin(NEARLY_OUT_OF_STOCK, LOW_STOCK)).alias("low_stock"),
        count_if(status == WELL_STOCKED).alias("good_stock"),
    )
