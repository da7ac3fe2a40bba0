"""Date, page and product filters for reports and loads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelftally.functions.labels import ALL_CATEGORY_ALIASES, PRICE_BANDS, price_band
from shelftally.functions.periods import STORED_DAY, to_calendar_day
from shelftally.functions.text import contains_normalized, equals_normalized


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar days from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def holds(self, date_column: Column | str = "date") -> Column:
        """Return a predicate that checks whether a date or timestamp is in range. Supports Parquet predicate pushdown."""
        in_range = lit(True)
        if self.start:
            in_range &= to_calendar_day(date_column) >= to_calendar_day(
                lit(self.start.isoformat())
            )
        if self.end:
            in_range &= to_calendar_day(date_column) <= to_calendar_day(
                lit(self.end.isoformat())
            )
        return in_range

    def within(self, history: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is in range, using partition pruning if the data is partitioned by day."""
        return history.filter(
            self.holds(STORED_DAY if STORED_DAY in history.columns else "date")
        )

    def includes(self, day: str) -> bool:
        """Return whether a ``yyyy-MM-dd`` date string is in range."""
        return str(self.start or day) <= day <= str(self.end or day)

    def require_ends(self) -> None:
        """Raise ``ValueError`` unless both ``start`` and ``end`` are set."""
        if self.start is None or self.end is None:
            raise ValueError("this needs a date range with both a start and an end")


@dataclass(frozen=True)
class PageRange:
    """An inclusive range of listing pages. Without ``last``, pagination continues until an empty page."""

    first: int = 1
    last: int | None = None

    def holds(self) -> Column:
        """Return a predicate that checks whether the ``page`` column is in range."""
        page = col("page")
        return (
            page >= self.first
            if self.last is None
            else page.between(self.first, self.last)
        )


ALL_TIME = DateRange()

# Pages read per category in full and quick crawls.
FULL_CRAWL = PageRange(1, 5)
QUICK_CRAWL = PageRange(1, 3)


def is_specific_category(category: str | None) -> bool:
    """Return whether a filter value selects a single category rather than all categories."""
    return category is not None and category not in ALL_CATEGORY_ALIASES


def filter_products(
    products: DataFrame, category: str | None = None, keyword: str | None = None
) -> DataFrame:
    """Filter products by category and name keyword. Both filters are optional and ignore case and accents."""
    if is_specific_category(category):
        products = products.filter(equals_normalized(col("category"), category))
    if keyword:
        products = products.filter(contains_normalized(col("name"), keyword))
    return products


def in_price_band(band: str | None) -> Column:
    """Return a predicate that checks whether ``price`` is in a fixed band. ``None`` or an unknown band matches all rows."""
    return price_band(col("price")) == band if band in PRICE_BANDS else lit(True)
