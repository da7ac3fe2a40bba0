"""Calendar period expressions for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    datediff,
    dayofweek,
    dayofyear,
    floor,
    hour,
    inline,
    lit,
    lpad,
    minute,
    struct,
    substring_index,
)

GRAINS = ("day", "week", "month", "year")

# The column that exposes the partition value when reading a day-partitioned history table.
STORED_DAY = "stored_day"

# Number of leading ``yyyy-MM-dd`` components in each grain's label.
_DATE_PART_COUNTS = {"day": 3, "week": 1, "month": 2, "year": 1}


def to_calendar_day(timestamp: Column | str) -> Column:
    """Cast a TIMESTAMP_NTZ to a date, independent of the session time zone."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def period_label(timestamp: Column | str, grain: str) -> Column:
    """Format as ``yyyy-MM-dd``, ``yyyy-Www``, ``yyyy-MM`` or ``yyyy``. Labels of the same grain sort chronologically.

    Weeks start on Sunday and never cross a year boundary: days before the year's first Sunday are in week 00.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {', '.join(GRAINS)}")
    day = to_calendar_day(timestamp)
    # Date formatting is slow. Taking substrings of a single cast lets a row's labels share that work.
    label = substring_index(day.cast("string"), "-", _DATE_PART_COUNTS[grain])
    if grain != "week":
        return label
    week = floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
    return concat(label, lit("-W"), lpad(week.cast("string"), 2, "0"))


def explode_periods(timestamp: Column | str, grains: Sequence[str]) -> Column:
    """Explode a timestamp into one ``(grain, period)`` row per grain."""
    labels = [
        struct(
            lit(grain).alias("grain"), period_label(timestamp, grain).alias("period")
        )
        for grain in grains
    ]
    return inline(array(*labels))


def minute_ordinal(timestamp: str) -> Column:
    """Return the 1-based minute number since 0001-01-01. It is monotonically non-decreasing in any time zone."""
    days = datediff(to_calendar_day(timestamp), lit("0001-01-01").cast("date")).cast(
        "bigint"
    )
    return days * 1440 + hour(timestamp) * 60 + minute(timestamp) + 1
