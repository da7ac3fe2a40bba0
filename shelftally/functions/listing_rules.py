"""Rules for parsing and validating products from the listing API.

The snapshot loader is lenient: it coerces values where possible and fills missing ones with defaults.
The document loader is strict: it never modifies values and rejects any that fail validation. Each reader converts
a ``LISTED_PRODUCT_SCHEMA`` value to a struct with one ``variants`` entry per input element. An entry's ``reason``
is null if the variant is valid.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    exists,
    greatest,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from shelftally.functions.json_values import (
    as_python_str,
    as_text,
    bind,
    is_empty,
    is_integer,
    is_missing,
    as_text_or_default,
)
from shelftally.functions.labels import (
    MISSING_NAME_PLACEHOLDER,
    BLANK_NAME_PLACEHOLDER,
    NO_PROMOTION,
    DEFAULT_PROMOTION_NAME,
)
from shelftally.functions.measures import zero_if_null

LISTED_PRODUCT_SCHEMA = """struct<
    descriptionJson: struct<introduction: variant>,
    giftItems: array<struct<promotionInfo: map<string, variant>>>,
    variants: array<variant>>"""

_VARIANT_SCHEMA = """struct<
    id: variant, name: variant, discountPrice: variant, originalPrice: variant, orderedCounter: variant,
    stockItem: variant>"""
_STOCK_ITEM_SCHEMA = "struct<quantity: variant>"


def last_promotion(product: Column) -> Column:
    """Return the promotion summary of the last gift item, even if it is null or empty."""
    info = try_element_at(product["giftItems"], lit(-1))["promotionInfo"]
    return as_text_or_default(info["promotionSummary"], NO_PROMOTION)


def concat_promotions(product: Column) -> Column:
    """Concatenate the summaries of all gift items that have promotion info, in order."""
    infos = F.filter(product["giftItems"]["promotionInfo"], lambda info: size(info) > 0)
    joined = array_join(
        transform(
            infos,
            lambda info: as_text_or_default(
                info["promotionSummary"], DEFAULT_PROMOTION_NAME
            ),
        ),
        ", ",
    )
    return _default_if_blank(joined, NO_PROMOTION)


def description(product: Column) -> Column:
    """Return the product's introduction, or an empty string if it is missing."""
    return as_text_or_default(product["descriptionJson"]["introduction"], "")


def read_overview(product: Column) -> Column:
    """Return a struct of the last promotion, the concatenated promotions, the description and the variant count."""
    return struct(
        last_promotion(product).alias("promotion_last"),
        concat_promotions(product).alias("promotion_joined"),
        description(product).alias("description"),
        zero_if_null(array_size(product["variants"])).alias("variant_count"),
    )


def read_leniently(product: Column) -> Column:
    """Parse a listed product using the snapshot loader's lenient rules."""
    return struct(
        concat_promotions(product).alias("promotion"),
        _parse_variants(product, _parse_variant_lenient).alias("variants"),
    )


def read_strictly(product: Column) -> Column:
    """Parse a listed product using the document loader's strict rules."""
    return struct(
        last_promotion(product).alias("promotion"),
        description(product).alias("description"),
        _parse_variants(product, _parse_variant_strict).alias("variants"),
    )


def _parse_variants(
    product: Column, parse_variant: Callable[[Column], Column]
) -> Column:
    def parse_element(element: Column) -> Column:
        return bind(
            bind(element.try_cast(_VARIANT_SCHEMA), parse_variant),
            lambda row: row.withField(
                "raw", when(row["reason"].isNotNull(), to_json(element))
            ),
        )

    return transform(product["variants"], parse_element)


def _parse_variant_lenient(variant: Column) -> Column:
    """Parse a variant, accepting floats and numeric strings. Negative, null and missing numbers become 0."""

    def is_number(value: Column) -> Column:
        # The cast alone would also accept booleans and whitespace-padded strings.
        is_coercible = (
            as_text(value).rlike(r"\A[-+.0-9E]+\z")
            & value.try_cast("bigint").isNotNull()
        )
        return is_integer(value) | is_coercible

    def to_non_negative(value: Column) -> Column:
        return greatest(value.try_cast("bigint"), lit(0))

    def is_invalid_number(value: Column) -> Column:
        return ~(is_missing(value) | is_number(value))

    price = variant["discountPrice"]
    list_price = variant["originalPrice"]
    total_sold = variant["orderedCounter"]
    stock_item = variant["stockItem"].try_cast(_STOCK_ITEM_SCHEMA)
    quantity = stock_item["quantity"]
    product_id = _parse_product_id(variant["id"])
    rejection_reason = (
        when(variant.isNull(), "not_object")
        .when(product_id.isNull(), "bad_id")
        .when(variant["stockItem"].isNotNull() & stock_item.isNull(), "bad_stock")
        .when(quantity.isNotNull() & ~is_number(quantity), "bad_stock")
        .when(
            exists(array(price, list_price, total_sold), is_invalid_number),
            "bad_number",
        )
    )
    return struct(
        product_id.alias("product_id"),
        _parse_name_lenient(variant["name"]).alias("name"),
        to_non_negative(coalesce(price, list_price)).alias("price"),
        to_non_negative(list_price).alias("original_price"),
        to_non_negative(quantity).alias("stock_quantity"),
        to_non_negative(total_sold).alias("total_sold"),
        rejection_reason.alias("reason"),
    )


def _parse_name_lenient(value: Column) -> Column:
    return (
        when(value.isNull(), MISSING_NAME_PLACEHOLDER)
        .when(is_empty(value), BLANK_NAME_PLACEHOLDER)
        .otherwise(as_python_str(value))
    )


def _parse_variant_strict(variant: Column) -> Column:
    """Parse a variant, requiring every key except ``orderedCounter``. Values must be of the expected type or null."""

    def is_invalid_field(value: Column, expected_type: str) -> Column:
        return value.isNull() | ~schema_of_variant(value).isin(expected_type, "VOID")

    price = variant["discountPrice"]
    list_price = variant["originalPrice"]
    total_sold = coalesce(variant["orderedCounter"], lit(0).cast("variant"))
    quantity = variant["stockItem"].try_cast(_STOCK_ITEM_SCHEMA)["quantity"]
    product_id = _parse_product_id(variant["id"])
    rejection_reason = (
        when(variant.isNull(), "not_object")
        .when(product_id.isNull(), "bad_id")
        .when(is_invalid_field(quantity, "BIGINT"), "bad_stock")
        .when(
            exists(
                array(price, list_price, total_sold),
                lambda value: is_invalid_field(value, "BIGINT"),
            ),
            "bad_number",
        )
        .when(is_invalid_field(variant["name"], "STRING"), "bad_name")
    )
    return struct(
        product_id.alias("product_id"),
        as_text(variant["name"]).alias("name"),
        price.try_cast("bigint").alias("price"),
        list_price.try_cast("bigint").alias("original_price"),
        quantity.try_cast("bigint").alias("stock_quantity"),
        total_sold.try_cast("bigint").alias("total_sold"),
        rejection_reason.alias("reason"),
    )


def _parse_product_id(value: Column) -> Column:
    """Cast a string or integer id to string. Integers outside the BIGINT range are parsed as high-precision decimals."""
    return when(
        schema_of_variant(value).rlike(
            r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))"
        ),
        as_text(value),
    )


def _default_if_blank(text: Column, default: str) -> Column:
    return bind(text, lambda value: when(value != "", value).otherwise(default))
