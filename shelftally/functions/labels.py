"""The shop's fixed classifications and their display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# Price bands and the inclusive bounds of the medium band, in dong.
PRICE_BANDS = ("low", "medium", "high")
MEDIUM_BAND_MIN_PRICE = 31_500
MEDIUM_BAND_MAX_PRICE = 75_000

# Stock statuses from worst to best, and the inclusive upper bounds of the middle two.
OUT_OF_STOCK = "Hết hàng"
NEARLY_OUT_OF_STOCK = "Sắp hết"
LOW_STOCK = "Tồn kho thấp"
WELL_STOCKED = "Tồn kho tốt"
STOCK_STATUSES = (OUT_OF_STOCK, NEARLY_OUT_OF_STOCK, LOW_STOCK, WELL_STOCKED)
NEARLY_OUT_OF_STOCK_MAX = 10
LOW_STOCK_MAX = 50

# Labels of the learned price segments, in ascending price order.
SEGMENT_NAMES = ("Giá thấp", "Giá trung", "Giá cao")

# The catch-all label for small categories, and the filter values that match all categories.
OTHER_CATEGORY = "Khác"
ALL_CATEGORY_ALIASES = ("", "all", "Tất cả")

# Placeholders for missing listing fields.
NO_PROMOTION = "Không có khuyến mãi"
DEFAULT_PROMOTION_NAME = "Khuyến mãi"
MISSING_NAME_PLACEHOLDER = "Unknown Product"
BLANK_NAME_PLACEHOLDER = "Unknown"


def price_band(price: Column) -> Column:
    """Map a price to its fixed band; return null for a null price."""
    low, medium, high = PRICE_BANDS
    return (
        when(price < MEDIUM_BAND_MIN_PRICE, low)
        .when(price <= MEDIUM_BAND_MAX_PRICE, medium)
        .when(price > MEDIUM_BAND_MAX_PRICE, high)
    )


def stock_status(stock_level: Column) -> Column:
    """Map a stock level to its status. Only exactly 0 is out of stock, and null is treated as well stocked."""
    return (
        when(stock_level == 0, OUT_OF_STOCK)
        .when(stock_level <= NEARLY_OUT_OF_STOCK_MAX, NEARLY_OUT_OF_STOCK)
        .when(stock_level <= LOW_STOCK_MAX, LOW_STOCK)
        .otherwise(WELL_STOCKED)
    )


def display_name(name: Column, product_id: Column) -> Column:
    """Return the product name, or a placeholder built from the product id if the name is null."""
    return coalesce(name, concat(lit("Product "), product_id))
