"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using Spark's much faster ``lower`` where it gives the same result."""
    can_use_lower = (octet_length(text) == length(text)) | (lower(text) == text)
    return when(can_use_lower, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key() -> Column:
    """Build a key for joining back to an input row, even if its id is null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Build a single literal of SQL type ``data_type`` from a long list. ``lit`` creates one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def deterministic_uniform(seed: int | str, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and columns, so task retries reproduce it."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def value_key(value: Column) -> Column:
    """Hash a value's string form to a fixed 16-byte grouping or join key. Null also maps to a non-null key."""
    return coalesce(unhex(md5(value.cast("string"))), lit(bytes(16)))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the given helper columns, to avoid column name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def index_in_list(value: Column, values: Sequence[str | None]) -> Column:
    """Return the index of a string in ``values``, which may contain null, or ``len(values)`` if it is not found."""
    default_index = len(values)
    match_index = (
        nullif(
            array_position(array_literal(list(values), "array<string>"), value), lit(0)
        )
        - 1
    )
    null_index = list(values).index(None) if None in values else default_index
    return when(value.isNull(), null_index).otherwise(
        coalesce(match_index, lit(default_index))
    )
