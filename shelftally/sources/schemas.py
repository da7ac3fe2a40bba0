"""Schemas of the feeds and stored tables.

Monetary amounts are in whole Vietnamese dong. Timestamps are in the shop's local time, without a time zone.
A product is one variant of a listed item.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DAY, MOMENT = DateType(), TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _history(**fields: DataType) -> ArrayType:
    return ArrayType(record(**fields))


SCHEMAS = {
    # Feeds
    "category_urls": record(line_no=LONG, line=TEXT),
    "category_pages": record(
        capture_id=LONG, run_id=LONG, url=TEXT, captured_at=MOMENT, html=TEXT
    ),
    "listing_pages": record(
        response_id=LONG,
        run_id=LONG,
        slug=TEXT,
        page=INT,
        observed_at=MOMENT,
        status_code=INT,
        body=TEXT,
    ),
    "observations": record(
        seq=LONG,
        product_id=TEXT,
        observed_at=MOMENT,
        category=TEXT,
        name=TEXT,
        price=LONG,
        original_price=LONG,
        stock_quantity=LONG,
        total_sold=LONG,
        promotion=TEXT,
        description=TEXT,
    ),
    "document_export": record(line_no=LONG, doc=TEXT),
    # Nested tables
    "product_documents": record(
        mongo_id=TEXT,
        id=TEXT,
        name=TEXT,
        category=TEXT,
        stock_quantity=LONG,
        total_sold=LONG,
        price=LONG,
        original_price=LONG,
        promotion=TEXT,
        description=TEXT,
        date=TEXT,
        sales_history=_history(date=TEXT, total_sold=LONG, sold_in_date=LONG),
        stock_history=_history(
            date=TEXT, stock_quantity=LONG, stock_increased=LONG, stock_decreased=LONG
        ),
        price_history=_history(date=TEXT, price=LONG, original_price=LONG),
        last_observed_at=MOMENT,
    ),
    "warehouse_products": record(
        id=TEXT,
        name=TEXT,
        stock_quantity=DOUBLE,
        total_sold=DOUBLE,
        price=DOUBLE,
        original_price=DOUBLE,
        promotion=TEXT,
        description=TEXT,
        date=DAY,
        sales_history=_history(date=DAY, sold_in_date=DOUBLE),
        stock_history=_history(
            date=DAY, stock_increased=DOUBLE, stock_decreased=DOUBLE
        ),
        price_history=_history(date=DAY, price=DOUBLE, original_price=DOUBLE),
    ),
    # Flat tables
    "products": record(
        product_id=TEXT,
        mongo_id=TEXT,
        original_id=TEXT,
        category=TEXT,
        name=TEXT,
        price=LONG,
        promotion=TEXT,
        date=MOMENT,
        original_price=LONG,
        stock_quantity=LONG,
        total_sold=LONG,
        created_at=MOMENT,
        updated_at=MOMENT,
    ),
    "stock_history": record(
        id=LONG,
        product_id=TEXT,
        date=MOMENT,
        stock_increased=LONG,
        stock_decreased=LONG,
        note=TEXT,
        created_at=MOMENT,
    ),
    "price_history": record(
        id=LONG,
        product_id=TEXT,
        date=MOMENT,
        price=LONG,
        original_price=LONG,
        note=TEXT,
        created_at=MOMENT,
    ),
    "stock_snapshots": record(
        product_id=TEXT, date=DAY, stock_quantity=LONG, created_at=MOMENT
    ),
    "price_snapshots": record(
        product_id=TEXT, date=DAY, price=LONG, original_price=LONG, created_at=MOMENT
    ),
}
