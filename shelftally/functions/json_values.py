"""Helpers for parsing JSON with inconsistent types.

Leaf values are kept as VARIANT because the loaders distinguish between a missing key (SQL null), a JSON null, a number
and a quoted number, which a typed ``from_json`` would conflate.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    format_string,
    from_json,
    get_json_object,
    greatest,
    initcap,
    is_variant_null,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per process so that input data cannot spoof it.
_END_SENTINEL = uuid4().hex

# Spark's fast parser rejects strings over 20 million characters and numbers over 1,000 digits.
# These options lift both limits for the fallback parser.
_UNLIMITED_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MAX_VARIANT_BYTES = 128 << 20

# All of Spark's parsers limit nesting to 1,000 levels and keys to 50,000 characters.
_MAX_NESTING_DEPTH = 990
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING_PATTERN = r'"(?:[^"\\]|\\.){0,20000}+"'
_LONG_KEY_PATTERN = rf'(?s)\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'
_BRACKET_SEGMENT_PATTERN = rf'(?s)[\[\]{{}}](?:[^\[\]{{}}"]++|{_STRING_PATTERN}?)*+'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it.

    Spark doesn't apply subexpression elimination inside lambdas or conditional branches.
    """
    return transform(array(value), func)[0]


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse a JSON string as the Spark type ``schema``; return null unless it is exactly one valid JSON value.

    A nested value that doesn't match the schema becomes null without affecting its siblings. Duplicate keys require
    ``allow_duplicate_keys``. Nesting depth and key length never affect validity, but values nested deeper than 990
    levels may be read as null, and keys over 20,000 characters as "long key". Input that exceeds the 128 MiB VARIANT
    limit raises an error, since it isn't necessarily malformed.
    """
    # Spark's parser ignores trailing content after the first value. Append a sentinel, which the parser
    # only reaches if there is no trailing content.
    unclosed_array = concat(lit("["), text, lit(f',"{_END_SENTINEL}"'))
    wrapped, sanitized = (
        concat(prefix, lit("]"))
        for prefix in (
            unclosed_array,
            _flatten_deep_nesting(_shorten_long_keys(unclosed_array)),
        )
    )
    size_error = when(
        octet_length(text) > _MAX_VARIANT_BYTES,
        raise_error("a JSON text exceeds 128 MiB"),
    )
    fallbacks = (
        from_json(candidate, "variant", _UNLIMITED_PARSER_OPTIONS)
        for candidate in (wrapped, sanitized)
    )
    parsed = coalesce(try_parse_json(wrapped), *fallbacks, size_error)
    return bind(
        parsed,
        lambda value: when(
            try_variant_get(value, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(value, "$[0]", schema),
        ),
    )


def _shorten_long_keys(text: Column) -> Column:
    """Replace each oversized key with a placeholder, keeping the original as a value so the parser still validates it."""
    return regexp_replace(text, _LONG_KEY_PATTERN, '$1"long key":$2,"long key"')


def _flatten_deep_nesting(unclosed_array: Column) -> Column:
    """Move containers deeper than ``_MAX_NESTING_DEPTH`` to the end of an unclosed JSON array, leaving nulls in place.

    The text is split before each bracket and the segments are sorted by depth, so valid JSON stays valid and malformed
    JSON stays malformed. The depth after a bracket is derived from its overall position and its rank among the opening
    or closing brackets.
    """

    def is_opening(segment: Column) -> Column:
        return substring(segment["text"], 1, 1).isin("[", "{")

    def build_fragment(depth: Column, segment: Column, text: Column) -> Column:
        return struct(
            greatest(depth, lit(_MAX_NESTING_DEPTH)).alias("level"),
            segment["place"],
            text.alias("text"),
        )

    def rewrite_opening(segment: Column, rank: Column) -> Column:
        depth = 2 * rank + 1 - segment["place"]
        relocated = build_fragment(depth - 1, segment, lit(" null ")), build_fragment(
            depth, segment, concat(lit(","), segment["text"])
        )
        return when(depth > _MAX_NESTING_DEPTH, array(*relocated)).otherwise(
            array(build_fragment(depth, segment, segment["text"]))
        )

    def rewrite_closing(segment: Column, rank: Column) -> Column:
        depth = segment["place"] - 2 * rank - 1
        text = segment["text"]
        relocated = build_fragment(
            depth + 1, segment, substring(text, 1, 1)
        ), build_fragment(depth, segment, substr(text, lit(2)))
        return when(depth >= _MAX_NESTING_DEPTH, array(*relocated)).otherwise(
            array(build_fragment(depth, segment, text))
        )

    def reassemble(segments: Column) -> Column:
        opening_segments = F.filter(segments, is_opening)
        closing_segments = F.filter(segments, lambda segment: ~is_opening(segment))
        fragments = flatten(
            concat(
                transform(opening_segments, rewrite_opening),
                transform(closing_segments, rewrite_closing),
            )
        )
        return array_join(sort_array(fragments)["text"], "")

    segment_texts = regexp_extract_all(unclosed_array, lit(_BRACKET_SEGMENT_PATTERN), 0)
    return bind(
        transform(
            segment_texts,
            lambda text, position: struct(position.alias("place"), text.alias("text")),
        ),
        reassemble,
    )


def as_text(value: Column) -> Column:
    """Cast to string: strings are unchanged, missing or null values become null, and others become JSON text."""
    return value.try_cast("string")


def as_python_str(value: Column) -> Column:
    """Like ``as_text``, but format booleans and floats as Python does: ``True``, ``100.0``, ``1.5``, ``1e+16``."""
    data_type = schema_of_variant(value)
    number = value.try_cast("double")
    fixed_point = regexp_replace(
        number.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+\z", ""
    )
    scientific = regexp_replace(format_string("%.17e", number), r"\.?0*e", "e")
    float_text = when(
        (number == 0) | (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16), fixed_point
    ).otherwise(scientific)
    # Integers outside the BIGINT range are parsed as high-precision decimals.
    is_float = data_type.rlike(r"\A(?:DOUBLE|DECIMAL(?!\((?:19|[23]\d),0\)))")
    return (
        when(data_type == "BOOLEAN", initcap(as_text(value)))
        .when(is_float, float_text)
        .otherwise(as_text(value))
    )


def as_text_or_default(value: Column, default: str) -> Column:
    """Like ``as_text``, but return ``default`` for a missing key. A JSON null stays null."""
    return when(value.isNull(), default).otherwise(as_text(value))


def is_json_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def is_integer(value: Column) -> Column:
    """Check whether the value is a JSON number in the BIGINT range with no fractional part or exponent."""
    return schema_of_variant(value).eqNullSafe("BIGINT")


def is_missing(value: Column) -> Column:
    """Check whether the key is missing or its value is a JSON null."""
    return value.isNull() | is_variant_null(value)


def is_empty(value: Column) -> Column:
    """Check whether the value is missing, null, false, zero, or an empty string, array or object."""
    return value.isNull() | to_json(value).rlike(
        r'\A(?:null|false|-?0(?:\.0)?|""|\[\]|\{\})\z'
    )


def extract_raw_text(raw_json: Column, key: str, value: Column) -> Column:
    """Return ``as_text`` of the top-level ``key`` in ``raw_json``, preserving the original number formatting.

    Parsing normalizes ``100.0`` to ``100``, which would change any id derived from it. Only decimals and doubles are
    re-extracted from the raw JSON, by quoting them first.
    """
    quoted_json = regexp_replace(
        raw_json, rf'("{key}"\s*:\s*)(-?[0-9][-+.0-9eE]*)', '$1"$2"'
    )
    is_decimal_or_double = schema_of_variant(value).rlike(r"\A(?:DECIMAL|DOUBLE)")
    return when(
        is_decimal_or_double, get_json_object(quoted_json, f"$.{key}")
    ).otherwise(as_text(value))
