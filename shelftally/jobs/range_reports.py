"""Ad hoc reports over the stored flat tables."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.histories import summarize_range
from shelftally.operators.migration import HISTORIES
from shelftally.sources.tables import TableFolder


def report_range(
    spark: SparkSession, tables: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Summarize each product's stock and price records, units and revenue over a possibly open-ended date range.

    For date-partitioned histories, partitions outside the range are neither listed nor read.
    """
    folder = TableFolder(spark, tables)
    return summarize_range(
        folder.read("products"),
        *(folder.read_within(name, dates) for name in HISTORIES)
    )
