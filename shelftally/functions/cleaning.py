"""Normalization of numbers and dates in hand-edited documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    translate,
    try_variant_get,
    when,
)

from shelftally.functions.json_values import (
    as_text,
    is_integer,
    is_missing,
    is_json_string,
)

MAX_BIGINT = 2**63 - 1

# Currency code letters and symbols that appear in price strings.
CURRENCY_CHARACTERS = "VNDUS$€¥₫"

# Accepted date formats. Year 0000 is rejected because the calendar has no year 0.
_YEAR_PATTERN = r"\A(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_DATE_OPTIONAL_TIME_PATTERN = (
    _YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"
)
_ISO_INSTANT_PATTERN = (
    _ISO_DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?=Z\z)"
)


def clean_number(value: Column) -> Column:
    """Parse a JSON value as an integer, rounded half to even and clamped to [0, MAX_BIGINT]; 0 if unparseable.

    In strings, a comma or dot is always a decimal separator, so ``25.000₫`` is 25 and ``1 250 000`` is 1250000.
    """
    stripped = regexp_replace(
        translate(as_text(value), "," + CURRENCY_CHARACTERS, "."), r"(?U)\s", ""
    )
    first_number = regexp_extract(stripped, r"-?[0-9]+(?:\.[0-9]+)?", 0)
    double_value = when(
        is_json_string(value), first_number.try_cast("double")
    ).otherwise(value.try_cast("double"))
    clamped = least(
        greatest(rint(double_value), lit(0.0)), lit(float(MAX_BIGINT))
    ).cast("bigint")
    return when(is_integer(value), greatest(value.cast("bigint"), lit(0))).otherwise(
        clamped
    )


def clean_timestamp(value: Column) -> Column:
    """Parse a JSON date as a TIMESTAMP_NTZ, or return null if it is invalid.

    Accepts ``Y-M-D``, ``Y-M-D H:M:S`` and the document store's native ``{"$date": "<ISO 8601>Z"}`` format.
    """
    # At most one of the two patterns matches.
    plain_match = regexp_extract(as_text(value), _DATE_OPTIONAL_TIME_PATTERN, 0)
    native_match = regexp_extract(
        try_variant_get(value, "$['$date']", "string"), _ISO_INSTANT_PATTERN, 0
    )
    return concat_ws("", plain_match, native_match).try_cast("timestamp_ntz")


def classify_date_format(value: Column, parsed: Column) -> Column:
    """Classify the format of a JSON date, given its ``clean_timestamp`` result."""
    return (
        when(is_missing(value), "missing")
        .when(parsed.isNull(), "invalid")
        .when(~is_json_string(value), "native")
        .when(as_text(value).contains(":"), "datetime")
        .otherwise("date")
    )


def exact_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))
