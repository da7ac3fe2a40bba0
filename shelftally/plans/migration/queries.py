"""Queries for the document export migration, both end to end and per stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftally.functions.export_rules import NUMERIC_FIELDS
from shelftally.jobs.document_migration import (
    REJECTS_TABLE,
    open_flat_tables,
    migrate_documents,
)
from shelftally.jobs.range_reports import report_range
from shelftally.operators import migration
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import union_by_name
from shelftally.plans.workspace import (
    PROFILED_DATES,
    REPORT_DATES,
    publish_and_read_back,
    copy_tables_to_scratch,
)
from shelftally.sources.feeds import read_feed

_REPORT_RANGES = {
    "week": DateRange(date(2025, 12, 1), date(2025, 12, 7)),
    "month": PROFILED_DATES,
    "open": DateRange(REPORT_DATES.start),
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.documents(read_feed(spark, data_dir, "document_export"))


def _read_records(spark: SparkSession, data_dir: str, *history_names: str) -> DataFrame:
    return migration.unnest_export(
        read_feed(spark, data_dir, "document_export"), history_names
    )


def document_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three flat tables from the export and return the counts and status from the run log."""
    log_df = migrate_documents(spark, data_dir, copy_tables_to_scratch(spark, data_dir))
    return log_df.drop("run_no", "migration_date", "lines_not_stored")


def migration_to_range_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the export once, then report on a week, a month and an open-ended range, each reading only its dates."""
    tables_dir = copy_tables_to_scratch(spark, data_dir)
    migrate_documents(spark, data_dir, tables_dir)
    open_flat_tables(spark, tables_dir)
    reports = {
        name: report_range(spark, tables_dir, dates)
        for name, dates in _REPORT_RANGES.items()
    }
    return union_by_name(
        *(df.select(lit(name).alias("range_name"), "*") for name, df in reports.items())
    )


def document_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable product ID for each exported document."""
    return _read_documents(spark, data_dir).select(
        "line_no", "mongo_id", "original_id", "product_id"
    )


def clean_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's prices and quantities as non-negative integers."""
    return _read_documents(spark, data_dir).select("line_no", *NUMERIC_FIELDS)


def parse_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's parsed date and its source format."""
    return _read_documents(spark, data_dir).select("line_no", "date", "form")


def product_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, flattened product table."""
    return migration.flatten_products(_read_documents(spark, data_dir))


def stock_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's stock history into stock movement rows."""
    return migration.flatten_history(
        _read_records(spark, data_dir, "stock_history"), "stock_history"
    )


def price_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's price history into price rows."""
    return migration.flatten_history(
        _read_records(spark, data_dir, "price_history"), "price_history"
    )


def migration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines and history entries that the migration can't load, with rejection reasons."""
    return publish_and_read_back(
        REJECTS_TABLE,
        migration.select_rejects(_read_records(spark, data_dir, *migration.HISTORIES)),
    )


def export_to_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time sales per category directly from the raw export."""
    return migration.category_sales(_read_records(spark, data_dir, "stock_history"))
