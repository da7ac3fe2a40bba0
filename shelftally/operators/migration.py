"""Clean and flatten a JSON Lines export of hand-edited documents into tables.

Cleaning and unnesting need no shuffle. Only the product rows are grouped, to merge duplicate documents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    shiftleft,
    struct,
    substring,
    to_json,
    when,
)

from shelftally.functions.cleaning import clean_number, clean_timestamp
from shelftally.functions.export_rules import (
    PRODUCT_FIELDS,
    MAX_TEXT_LENGTH,
    product_columns,
    whole_values,
)
from shelftally.functions.json_values import (
    as_text,
    is_empty,
    is_missing,
    allow_duplicate_keys,
    parse_json_as,
    as_text_or_default,
)
from shelftally.functions.measures import EXACT_DECIMAL_TYPE
from shelftally.operators.frames import with_row_number, with_column_computed_once

HISTORIES = ("stock_history", "price_history")

_PRODUCT_ID_COLUMNS = ("mongo_id", "original_id")
_PRODUCT_VALUE_COLUMNS = (
    "category",
    "name",
    "price",
    "promotion",
    "date",
    "original_price",
    "stock_quantity",
    "total_sold",
)
PRODUCT_COLUMNS = ("product_id", *_PRODUCT_ID_COLUMNS, *_PRODUCT_VALUE_COLUMNS)

# Output column names for an entry's ``first`` and ``second`` amounts in each history.
_AMOUNT_COLUMNS = {
    "stock_history": ("stock_increased", "stock_decreased"),
    "price_history": ("price", "original_price"),
}
_ENTRIES_SCHEMA = """array<struct<
    date: variant, note: variant, price: variant, original_price: variant,
    stock_increased: variant, increased: variant, stock_decreased: variant, decreased: variant>>"""


def documents(lines: DataFrame) -> DataFrame:
    """Parse each line containing one valid JSON object into ``PRODUCT_COLUMNS`` and its date format (``form``)."""
    return _parse_export_lines(lines, ()).filter(isnotnull("document")).drop("document")


def _parse_export_lines(lines: DataFrame, histories: Sequence[str]) -> DataFrame:
    allow_duplicate_keys(lines.sparkSession)
    schema_fields = ", ".join(
        f"{key}: variant" for key in (*PRODUCT_FIELDS, *histories)
    )
    parsed = with_column_computed_once(
        lines, "document", parse_json_as(col("doc"), f"struct<{schema_fields}>")
    )
    return parsed.withColumns(whole_values()).select(
        "line_no", "document", *product_columns()
    )


def to_export_lines(stored_documents: DataFrame) -> DataFrame:
    """Serialize stored documents as numbered JSON lines in ``mongo_id`` order, including null fields."""
    fields = struct(
        col("mongo_id").alias("_id"), *stored_documents.drop("mongo_id").columns
    )
    lines = stored_documents.select(
        "mongo_id", to_json(fields, {"ignoreNullFields": "false"}).alias("doc")
    )
    return with_row_number(lines, "line_no", "mongo_id").select("line_no", "doc")


def unnest_export(lines: DataFrame, histories: Sequence[str] = HISTORIES) -> DataFrame:
    """Unnest an export into the cleaned records from which all flat tables are derived.

    Each line produces a record with ``stage`` "document" and a ``product`` struct. Each object in a history
    produces a record with the history name as its ``stage``. Rejected records have a non-null ``reason``.
    """

    def parse_entries(history_name: str) -> Column:
        raw_entries = col("document")[history_name]
        return coalesce(
            raw_entries.try_cast(_ENTRIES_SCHEMA),
            parse_json_as(as_text(raw_entries), _ENTRIES_SCHEMA),
        )

    entries_by_stage = {
        "document": lit(None).cast(_ENTRIES_SCHEMA),
        **{name: parse_entries(name) for name in histories},
    }
    stages = array(
        *(
            struct(lit(name).alias("stage"), entries.alias("entries"))
            for name, entries in entries_by_stage.items()
        )
    )
    # Unnest before cleaning so the cleaning uses codegen, which is faster than a higher-order function.
    records = (
        _parse_export_lines(lines, histories)
        .select("*", isnull("document").alias("is_broken"), inline(stages))
        .select("*", posexplode_outer("entries").alias("entry_pos", "entry"))
        .filter("stage = 'document' OR entry IS NOT NULL")
    )

    entry = col("entry")
    is_document = col("stage") == "document"
    is_price = col("stage") == "price_history"
    uses_document_date = is_price & is_empty(entry["date"])
    is_date_missing = when(uses_document_date, col("form") == "missing").otherwise(
        is_missing(entry["date"])
    )
    date_reject_reason = when(is_date_missing, "missing_date").otherwise("invalid_date")

    def parse_amount(price_key: str, stock_key: str) -> Column:
        movement = coalesce(entry[f"stock_{stock_key}"], entry[stock_key])
        return clean_number(when(is_price, entry[price_key]).otherwise(movement))

    entry_date = coalesce(
        clean_timestamp(entry["date"]), when(uses_document_date, col("date"))
    )
    return with_column_computed_once(records, "entry_date", entry_date).select(
        "line_no",
        "stage",
        "entry_pos",
        when(~col("is_broken"), col("product_id")).alias("product_id"),
        when(col("is_broken"), "not_object")
        .when(~is_document & isnull("entry_date"), date_reject_reason)
        .alias("reason"),
        when(is_document, struct(*_PRODUCT_ID_COLUMNS, *_PRODUCT_VALUE_COLUMNS)).alias(
            "product"
        ),
        col("entry_date").alias("date"),
        parse_amount("price", "increased").alias("first"),
        parse_amount("original_price", "decreased").alias("second"),
        substring(as_text_or_default(entry["note"], ""), 1, MAX_TEXT_LENGTH).alias(
            "note"
        ),
    )


def select_loaded_documents(records: DataFrame) -> DataFrame:
    """Select the valid documents from the unnested records."""
    return records.filter("stage = 'document' AND reason IS NULL").select(
        "line_no", "product_id", "product.*"
    )


def to_product_versions(loaded_documents: DataFrame) -> DataFrame:
    """Convert each document to a product version row for ``merge_product_versions``."""
    return loaded_documents.selectExpr(
        *PRODUCT_COLUMNS, "line_no AS first_line", "line_no AS last_line"
    )


def merge_product_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to one row per product, taking the ids from its first line and all other values from its last.

    The result is itself a versions table, so it can be merged with later versions in any order.
    """
    merged = versions.groupBy("product_id").agg(
        min_by(struct(*_PRODUCT_ID_COLUMNS, "first_line"), "first_line").alias("first"),
        max_by(struct(*_PRODUCT_VALUE_COLUMNS, "last_line"), "last_line").alias("last"),
    )
    return merged.select("product_id", "first.*", "last.*").select(*versions.columns)


def flatten_products(loaded_documents: DataFrame) -> DataFrame:
    """Build the flat, deduplicated product table from the loaded documents."""
    return merge_product_versions(to_product_versions(loaded_documents)).select(
        *PRODUCT_COLUMNS
    )


def flatten_history(records: DataFrame, history_name: str) -> DataFrame:
    """Return one row per entry with a valid date in the given history."""
    first_column, second_column = _AMOUNT_COLUMNS[history_name]
    entries = records.filter((col("stage") == history_name) & isnotnull("date"))
    return entries.selectExpr(
        "line_no",
        "entry_pos",
        "product_id",
        "date",
        f"first AS {first_column}",
        f"second AS {second_column}",
        "note",
    )


def with_record_counts(
    products: DataFrame, stock_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Add ``stock_records`` and ``price_records`` counts to each product."""
    for history, column in (
        (stock_history, "stock_records"),
        (price_history, "price_records"),
    ):
        counts = history.groupBy("product_id").agg(count("*").alias(column))
        products = products.join(counts, "product_id", "left").fillna(0, column)
    return products


def select_rejects(records: DataFrame) -> DataFrame:
    """Select the rejected lines and history entries, with their ``stage`` and rejection ``reason``."""
    return records.filter(isnotnull("reason")).select(
        "line_no", "stage", "entry_pos", "product_id", "reason"
    )


def category_sales(records: DataFrame) -> DataFrame:
    """Compute all-time sales per category. Products and sales share one aggregation to avoid parsing the export twice.

    Cleaned values can reach the BIGINT limit, so the sums use decimals to avoid overflow.
    """
    is_sale = "stage = 'stock_history' AND second > 0 AND date IS NOT NULL"
    version = when(
        col("stage") == "document",
        struct("line_no", "product.category", "product.price"),
    )
    product_sales = (
        records.filter(
            f"(stage = 'document' AND product_id IS NOT NULL) OR ({is_sale})"
        )
        .groupBy("product_id")
        .agg(F.max(version).alias("now"), *_sales_aggregates("second"))
    )
    return _aggregate_sales_by_category(product_sales)


def migrated_category_sales(products: DataFrame, stock_history: DataFrame) -> DataFrame:
    """Compute ``category_sales`` from the flat tables written by a migration."""
    sales = (
        stock_history.filter(col("stock_decreased") > 0)
        .groupBy("product_id")
        .agg(*_sales_aggregates("stock_decreased"))
    )
    current_products = products.select(
        "product_id", struct("category", "price").alias("now")
    )
    return _aggregate_sales_by_category(
        current_products.join(sales, "product_id", "left").fillna(
            0, ["sale_rows", "units"]
        )
    )


def _sales_aggregates(units_column: str) -> list[Column]:
    return [
        count("date").alias("sale_rows"),
        F.sum(col(units_column).cast(EXACT_DECIMAL_TYPE)).alias("units"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
    ]


def _aggregate_sales_by_category(product_sales: DataFrame) -> DataFrame:
    return (
        product_sales.filter(isnotnull("now.category"))
        .groupBy("now.category")
        .agg(
            count("*").alias("products"),
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("units").cast(EXACT_DECIMAL_TYPE).alias("total_sold"),
            F.sum(col("units") * col("now.price"))
            .cast(EXACT_DECIMAL_TYPE)
            .alias("total_revenue"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
    )


def to_stored_history(rows: DataFrame) -> DataFrame:
    """Add a surrogate ``id`` to flat history rows. It preserves export order and is used as a sort key in reports."""
    # Lines are limited to 128 MiB, so each holds fewer than 2^24 dated entries.
    row_id = shiftleft("line_no", 24).bitwiseOR(col("entry_pos"))
    return rows.select(row_id.alias("id"), "*")


def build_run_log(
    spark: SparkSession,
    line_count: int,
    documents_read: int,
    rows_written: Mapping[str, int],
) -> DataFrame:
    """Build a migration's log row from the source counts and the number of rows written to each table.

    ``lines_not_stored`` reconciles the two by counting malformed lines and duplicate documents.
    """
    counts = {
        "total_processed": line_count,
        "products_migrated": documents_read,
        "products_stored": rows_written["products"],
        "stock_records": rows_written["stock_history"],
        "price_records": rows_written["price_history"],
        "errors": rows_written["migration_rejects"],
        "skipped_duplicates": 0,
    }
    log_row = spark.range(1, numPartitions=1).select(
        *(lit(n).cast("bigint").alias(name) for name, n in counts.items())
    )
    return log_row.withColumns(
        {
            "status": when(col("errors") == 0, "SUCCESS").otherwise("PARTIAL"),
            "notes": format_string(
                "Migration completed with %d errors and 0 duplicates skipped", "errors"
            ),
            "lines_not_stored": col("total_processed") - col("products_stored"),
        }
    )
