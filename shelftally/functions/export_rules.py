"""Rules for mapping an exported document to a product row.

The expressions expect the raw export line in ``doc`` and its parsed form in ``document``. They are cached because
they are large and streaming jobs need them for every micro-batch.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    md5,
    regexp_replace,
    substring,
    transform,
    try_variant_get,
    when,
)

from shelftally.functions.cleaning import (
    clean_number,
    clean_timestamp,
    classify_date_format,
)
from shelftally.functions.json_values import (
    as_text,
    is_empty,
    is_json_string,
    extract_raw_text,
)

NUMERIC_FIELDS = ("price", "original_price", "stock_quantity", "total_sold")
PRODUCT_FIELDS = (
    "_id",
    "id",
    "product_id",
    "category",
    "name",
    "promotion",
    "date",
    *NUMERIC_FIELDS,
)

# Maximum lengths of the flat tables' string columns, in characters.
MAX_KEY_LENGTH = 255
MAX_TEXT_LENGTH = 1000
MAX_ID_BASE_LENGTH = 200


def mongo_id() -> Column:
    """Extract the document's ``_id`` from a string or ``{"$oid": string}``; return an empty string otherwise."""
    raw_id = col("document._id")
    unwrapped = coalesce(try_variant_get(raw_id, "$['$oid']", "variant"), raw_id)
    return when(is_json_string(unwrapped), as_text(unwrapped)).otherwise("")


@cache
def whole_values() -> dict[str, Column]:
    """Return the untruncated intermediate columns that ``product_columns`` depends on."""
    document = col("document")

    def extract_field(key: str, default: str = "") -> Column:
        return when(document[key].isNull(), default).otherwise(
            extract_raw_text(col("doc"), key, document[key])
        )

    return {
        "mongo_id": mongo_id(),
        "source_id": coalesce(
            *(
                when(~is_empty(document[key]), extract_field(key))
                for key in ("id", "product_id")
            )
        ),
        "category": extract_field("category"),
        "name": extract_field("name"),
        "promotion": extract_field("promotion"),
        "raw_price": extract_field("price", default="0"),
        "date": clean_timestamp(document["date"]),
        # Inlining clean_number four times would make Spark's generated method too large for the JVM to compile.
        "numbers": transform(
            array(*(document[field] for field in NUMERIC_FIELDS)), clean_number
        ),
    }


@cache
def product_columns() -> tuple[Column | str, ...]:
    """Return the columns of the flat product table, plus the source date format as ``form``."""
    document = col("document")
    return (
        _build_product_id().alias("product_id"),
        "mongo_id",
        substring("source_id", 1, MAX_KEY_LENGTH).alias("original_id"),
        substring("category", 1, MAX_KEY_LENGTH).alias("category"),
        substring("name", 1, MAX_TEXT_LENGTH).alias("name"),
        substring("promotion", 1, MAX_TEXT_LENGTH).alias("promotion"),
        "date",
        classify_date_format(document["date"], col("date")).alias("form"),
        *(
            col("numbers")[index].alias(field)
            for index, field in enumerate(NUMERIC_FIELDS)
        ),
    )


def _build_product_id() -> Column:
    """Concatenate the sanitized source id (or a content hash if it is null, blank or a placeholder) and ``mongo_id``."""
    source_id = col("source_id")
    is_invalid_id = source_id.isNull() | source_id.rlike(
        r"\A(?:(?U:\s*)|(?i:none|null))\z"
    )
    content = concat(
        *(coalesce(column, lit("None")) for column in ("name", "category", "raw_price"))
    )
    fallback_id = concat(lit("product_"), substring(md5(content), 1, 8))
    sanitized_id = substring(
        regexp_replace(source_id, r"[^\p{L}\p{N}_.-]", "_"), 1, MAX_ID_BASE_LENGTH
    )
    return substring(
        concat(
            when(is_invalid_id, fallback_id).otherwise(sanitized_id),
            lit("_"),
            "mongo_id",
        ),
        1,
        MAX_KEY_LENGTH,
    )
