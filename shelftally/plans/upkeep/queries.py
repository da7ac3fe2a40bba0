"""Validate, repair and copy the stored tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.jobs import maintenance, monitoring, snapshot_load
from shelftally.operators import snapshots
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import union_by_name
from shelftally.plans.workspace import (
    AS_OF,
    BACKFILL_DATES,
    PROFILED_DATES,
    RUN_TIME,
    read,
    copy_tables_to_scratch,
)
from shelftally.session import create_count_pushdown_session
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import TableFolder


def snapshot_maintenance(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = BACKFILL_DATES,
    run_time: datetime = RUN_TIME,
    as_of: date = AS_OF,
) -> DataFrame:
    """Repair audit timestamps, backfill a date range, check recent stock and return each product's status."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, *snapshot_load.TABLES)
    return maintenance.maintain_snapshots(
        spark, data_dir, tables_dir, dates, run_time, as_of
    )


def repair_audit_nulls(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fill null audit timestamps in the product and snapshot tables and return each column's prior null count."""
    return maintenance.repair_audit_times(
        spark, copy_tables_to_scratch(spark, data_dir, *snapshot_load.TABLES), run_time
    )


def database_health_check(
    spark: SparkSession, data_dir: str, dates: DateRange = PROFILED_DATES
) -> DataFrame:
    """Return the sizes of the report tables and a profile of one month of price history."""
    return monitoring.check_health(
        spark, data_dir, copy_tables_to_scratch(spark, data_dir), dates
    )


def stock_consistency(
    spark: SparkSession, data_dir: str, product_ids: Sequence[str] | None = None
) -> DataFrame:
    """Check whether each product's current stock matches its latest snapshot, optionally only for ``product_ids``."""
    return snapshots.check_stock_consistency(
        *read(spark, data_dir, "products", "stock_snapshots"), product_ids
    )


def change_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run change detection three times: initially, with no new data, and after loading the observations."""
    tables_dir = copy_tables_to_scratch(spark, data_dir, "products", "stock_history")
    checks = [
        monitoring.check_for_change(spark, tables_dir, state=tables_dir)
        for _ in range(2)
    ]
    snapshot_load.merge_products(spark, data_dir, tables_dir)
    return union_by_name(
        *checks, monitoring.check_for_change(spark, tables_dir, state=tables_dir)
    )
