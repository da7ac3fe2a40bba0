"""Arithmetic helpers shared by the history tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

EXACT_DECIMAL_TYPE = "decimal(38,0)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def increase_amount(before: Column, after: Column) -> Column:
    """Return the increase from ``before`` to ``after``; 0 if there is none or either value is null."""
    return greatest(after - before, lit(0))


def decrease_amount(before: Column, after: Column) -> Column:
    """Return the decrease from ``before`` to ``after`` as a positive number; 0 if there is none or either is null."""
    return increase_amount(after, before)
