"""Example dates and table access helpers shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators.filters import DateRange
from shelftally.sources.files import scratch_folder
from shelftally.sources.tables import TableFolder

AS_OF = date(2026, 1, 15)
RUN_TIME = datetime(2026, 1, 16)
REPORT_DATES = DateRange(date(2025, 9, 5), AS_OF)
CRAWLED_DATES = DateRange(REPORT_DATES.start, date(2026, 1, 25))
BACKFILL_DATES = DateRange(date(2025, 9, 5), date(2025, 9, 8))
PROFILED_DATES = DateRange(date(2025, 3, 1), date(2025, 3, 31))


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from one consistent snapshot of the table folder."""
    folder = TableFolder(spark, data_dir)
    return [folder.read(name) for name in table_names]


def copy_tables_to_scratch(
    spark: SparkSession, data_dir: str, *table_names: str
) -> str:
    """Copy the named tables, if any, to a new scratch directory and return its path."""
    path = scratch_folder(spark, "tables")
    if table_names:
        TableFolder(spark, data_dir).copy_to(path, table_names)
    return path


def publish_and_read_back(
    name: str, df: DataFrame, **other_tables: DataFrame
) -> DataFrame:
    """Publish ``df`` as table ``name`` in a new scratch directory, along with ``other_tables``, and read it back."""
    folder = TableFolder(df.sparkSession, scratch_folder(df.sparkSession, "tables"))
    folder.publish({name: df, **other_tables})
    return folder.read(name)
