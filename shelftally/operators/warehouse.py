"""Export transformations and reports for the nested warehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exists,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DateType, DoubleType, StructType

from shelftally.functions.cleaning import exact_day
from shelftally.functions.measures import total
from shelftally.functions.periods import period_label
from shelftally.operators.frames import (
    broadcast_if_small,
    union_by_name,
    with_column_computed_once,
)
from shelftally.sources.files import saved
from shelftally.sources.schemas import SCHEMAS

_SCHEMA = SCHEMAS["warehouse_products"]
_NUMERIC_COLUMNS = ("stock_quantity", "total_sold", "price", "original_price")
_HISTORY_COLUMNS = ("sales_history", "stock_history", "price_history")


def project_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``mongo_id``, its ``row`` in the warehouse schema, and a rejection ``reason`` if invalid."""
    fields = [
        _to_warehouse_type(col(field.name), field.dataType).alias(field.name)
        for field in _SCHEMA
        if field.name != "id"
    ]
    projected = with_column_computed_once(
        documents.select("mongo_id", *_SCHEMA.names), "row", struct("id", *fields)
    )

    def has_null(values: Column) -> Column:
        return exists(values, isnull)

    row = col("row")
    reason = (
        when(row["id"].isNull(), "missing_id")
        .when(
            has_null(array(*(row[column] for column in _NUMERIC_COLUMNS))),
            "missing_number",
        )
        .when(row["date"].isNull(), "invalid_date")
    )
    for history_col in _HISTORY_COLUMNS:
        for field in _SCHEMA[history_col].dataType.elementType.names:
            reason = reason.when(
                has_null(row[history_col][field]), f"invalid_{history_col}"
            )
    return projected.select("mongo_id", "row", reason.alias("reason"))


def _to_warehouse_type(value: Column, data_type: DataType) -> Column:
    """Recursively convert a document value to ``data_type``, replacing apostrophes in strings with spaces."""
    if isinstance(data_type, ArrayType):
        return transform(
            coalesce(value, array()),
            lambda element: _to_warehouse_type(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        return struct(
            *(
                _to_warehouse_type(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    if isinstance(data_type, DateType):
        return exact_day(value)
    if isinstance(data_type, DoubleType):
        return value.cast("double")
    return replace(value, lit("'"), lit(" "))


def rejected_documents(projected: DataFrame) -> DataFrame:
    """Return the IDs and rejection reasons of the projected documents that fail warehouse validation."""
    return projected.filter(col("reason").isNotNull()).select(
        "mongo_id", "row.id", "reason"
    )


def merge_documents(warehouse: DataFrame, projected: DataFrame) -> DataFrame:
    """Upsert the valid documents into the warehouse table by ``id``.

    Documents that share an ``id`` are deduplicated to the greatest ``mongo_id``. ``projected`` must be materialized.
    Superseded documents and retained warehouse rows are identified from IDs alone, so no nested rows are shuffled as
    long as both sets are small enough to broadcast.
    """
    accepted = projected.filter(col("reason").isNull())
    ids = accepted.select("row.id", "mongo_id")
    latest_ids = ids.groupBy("id").agg(F.max("mongo_id").alias("mongo_id"))
    duplicate_ids = ids.join(latest_ids, "mongo_id", "left_anti").select("mongo_id")
    unmatched_ids = saved(
        union_by_name(
            duplicate_ids, warehouse.select("id").join(latest_ids, "id", "left_anti")
        )
    )
    superseded_ids, retained_ids = (
        broadcast_if_small(unmatched_ids.select(key).dropna())
        for key in ("mongo_id", "id")
    )
    exported = accepted.join(superseded_ids, "mongo_id", "left_anti").select("row.*")
    return union_by_name(exported, warehouse.join(retained_ids, "id", "left_semi"))


def select_export_rows(projected: DataFrame) -> DataFrame:
    """Return the rows that ``merge_documents`` would upsert from the projected documents, one per ``id``."""
    accepted = projected.filter(col("reason").isNull())
    return (
        accepted.groupBy("row.id")
        .agg(max_by("row", "mongo_id").alias("row"))
        .select("row.*")
    )


def warehouse_drift(documents: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconcile the warehouse with the documents, labelling each ID ``current``, ``stale``, ``missing`` or ``orphan``."""

    def comparison_struct(date_col: Column) -> Column:
        return struct(
            date_col.alias("date"),
            *(col(column).cast("double").alias(column) for column in _NUMERIC_COLUMNS),
        )

    source_rows = (
        documents.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            max_by(comparison_struct(exact_day(col("date"))), "mongo_id").alias(
                "source"
            )
        )
    )
    target_rows = warehouse.select("id", comparison_struct(col("date")).alias("copy"))
    source, target = col("source"), col("copy")
    state = (
        when(target.isNull(), "missing")
        .when(source.isNull(), "orphan")
        .when(source == target, "current")
        .otherwise("stale")
    )
    return source_rows.join(target_rows, "id", "full").select(
        "id",
        state.alias("state"),
        source["date"].alias("document_date"),
        target["date"].alias("warehouse_date"),
        datediff(source["date"], target["date"]).alias("days_behind"),
    )


def monthly_sales(warehouse: DataFrame) -> DataFrame:
    """Aggregate ordered units and revenue by month, using the price recorded for the same product and day."""

    def is_finite(column: str) -> Column:
        return F.abs(column) < float("inf")

    is_sale = (col("sold_in_date") > 0) & is_finite("sold_in_date")
    sales = warehouse.select("id", inline("sales_history")).filter(is_sale)
    prices = warehouse.select("id", posexplode("price_history")).select(
        "id", "pos", "col.date", "col.price"
    )
    daily_sales = (
        union_by_name(sales, prices)
        .filter(col("date").isNotNull())
        .repartition("id")
        .groupBy("id", "date")
        .agg(
            F.sum("sold_in_date").alias("units"), max_by("price", "pos").alias("price")
        )
        .filter(col("units").isNotNull())
    )
    units = col("units")
    price = when(is_finite("price"), col("price"))
    # Each ID comes from a single stored row, so its entries fit in one task. Both aggregations by ID share one shuffle.
    per_product = daily_sales.groupBy(
        "id", period_label("date", "month").alias("month")
    ).agg(
        total(units).alias("units"),
        total(units * price).alias("revenue"),
        total(when(price.isNull(), units)).alias("unpriced_units"),
    )
    sums = [
        F.sum(column).alias(column) for column in ("units", "revenue", "unpriced_units")
    ]
    return per_product.groupBy("month").agg(count("*").alias("products"), *sums)
