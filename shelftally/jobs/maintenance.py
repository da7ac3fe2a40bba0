"""Table maintenance jobs."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelftally.functions.periods import STORED_DAY
from shelftally.jobs.snapshot_load import backfill
from shelftally.operators import quality, snapshots
from shelftally.operators.filters import QUICK_CRAWL, DateRange, PageRange
from shelftally.operators.frames import union_by_name
from shelftally.sources.buckets import choose_bucket_layout, read_buckets_for_keys
from shelftally.sources.layouts import range_partition_by_day
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import (
    Change,
    ReplacePartitions,
    ReplaceTable,
    TableFolder,
    collect_distinct_dates,
)

AUDIT_COLUMNS = {
    "products": ("created_at", "updated_at"),
    "stock_snapshots": ("created_at",),
    "price_snapshots": ("created_at",),
}

KEYED_TABLES = (
    "products",
    "product_documents",
    "warehouse_products",
    "latest_days",
    "latest_stock",
    "crawl_index",
)
DATE_PARTITIONED_TABLES = (
    "stock_history",
    "price_history",
    "stock_snapshots",
    "price_snapshots",
    "closed_days",
)

# An unpartitioned snapshot table with nulls on more days than this is repaired with a full rewrite.
_MAX_PATCHED_DAYS = 31


def partition_tables(
    spark: SparkSession, tables: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Rebucket keyed tables to fit their current size and partition dated tables by day, without changing any rows.

    Use this on tables imported as unpartitioned Parquet; loads add buckets automatically as a table grows. Processes all
    supported tables in the folder unless ``only`` is given. Returns each table's partition count.
    """
    folder = TableFolder(spark, tables)
    supported_tables = (*KEYED_TABLES, *DATE_PARTITIONED_TABLES)
    if unsupported_tables := set(only or ()).difference(supported_tables):
        raise ValueError(
            f"can't partition {', '.join(sorted(unsupported_tables))}; choose among {', '.join(supported_tables)}"
        )

    def repartition_table(name: str) -> ReplaceTable:
        rows = folder.read(name).drop(STORED_DAY)
        if name in KEYED_TABLES:
            return ReplaceTable(rows, choose_bucket_layout(name, rows.count()))
        return ReplaceTable(range_partition_by_day(rows, rows.count()), deal=False)

    table_names = only or [name for name in supported_tables if folder.has(name)]
    for name in SCHEMAS.keys() & table_names:
        folder.ensure(name)
    folder.publish({name: partial(repartition_table, name) for name in table_names})
    partition_counts = [(name, len(folder.partitions(name))) for name in table_names]
    return spark.createDataFrame(partition_counts, "table_name string, partitions int")


def repair_audit_times(
    spark: SparkSession, tables: str, run_time: datetime
) -> DataFrame:
    """Fill null audit timestamps with ``run_time``, atomically across all three tables.

    Returns one row per audit column with the ``nulls_fixed`` count and a profile of the repaired column.
    """
    folder = TableFolder(spark, tables)
    for name in AUDIT_COLUMNS:
        folder.ensure(name)
    null_counts = _profile_audit_columns(folder).selectExpr(
        "table_name", "column_name", "nulls AS nulls_fixed"
    )
    repairs = {
        name: partial(_backfill_audit_columns, folder, name, run_time)
        for name in AUDIT_COLUMNS
    }
    folder.publish({**repairs, "audit_repairs": null_counts})
    repaired_profile = _profile_audit_columns(folder).withColumnRenamed(
        "nulls", "nulls_left"
    )
    return folder.read("audit_repairs").join(
        repaired_profile, ["table_name", "column_name"]
    )


def _profile_audit_columns(folder: TableFolder) -> DataFrame:
    table_columns = [
        (name, column) for name, columns in AUDIT_COLUMNS.items() for column in columns
    ]
    return union_by_name(
        *(
            quality.column_profile(folder.read(name), name, column)
            for name, column in table_columns
        )
    )


def _backfill_audit_columns(
    folder: TableFolder, name: str, run_time: datetime
) -> Change:
    """Build the smallest rewrite that fills all of a table's null audit timestamps."""
    run_timestamp = lit(run_time.isoformat()).cast("timestamp_ntz")
    filled_columns = {
        column: coalesce(column, run_timestamp) for column in AUDIT_COLUMNS[name]
    }
    rows = folder.read(name)
    rows_with_nulls = rows.filter(
        " OR ".join(f"{column} IS NULL" for column in filled_columns)
    )
    if name == "products":
        buckets = read_buckets_for_keys(
            folder, name, rows_with_nulls.select("product_id")
        )
        return buckets.replaced_by(buckets.rows.withColumns(filled_columns))
    affected_days = collect_distinct_dates(rows_with_nulls)
    if len(affected_days) > _MAX_PATCHED_DAYS and not folder.layout(name):
        return rows.withColumns(filled_columns)
    return (
        ReplacePartitions(folder.read(name, affected_days).withColumns(filled_columns))
        if affected_days
        else None
    )


def maintain_snapshots(
    spark: SparkSession,
    landing: str,
    tables: str,
    dates: DateRange,
    run_time: datetime,
    as_of: date,
    slug: str | None = None,
    pages: PageRange = QUICK_CRAWL,
) -> DataFrame:
    """Repair audit timestamps, backfill ``dates``, then publish recent stock changes and inconsistent products.

    Each stage publishes independently and is idempotent, so the job can be restarted between stages.
    Returns one row per product with its snapshot coverage, recent net stock change and consistency flag.
    """
    repair_audit_times(spark, tables, run_time)
    backfill(spark, landing, tables, dates, slug, pages)

    folder = TableFolder(spark, tables)
    levels = folder.read("stock_snapshots")
    recent_levels = folder.read_since(
        "stock_snapshots", snapshots.get_lookback_start(as_of)
    )
    consistency_results = snapshots.check_stock_consistency(
        folder.read("products"), levels
    )
    folder.publish(
        {
            "stock_changes": snapshots.recent_level_changes(recent_levels, as_of),
            "inconsistent_products": consistency_results.filter(~col("consistent")),
        }
    )
    net_changes = (
        folder.read("stock_changes")
        .groupBy("product_id")
        .agg(F.sum("stock_change").alias("net_change"))
    )
    coverage_columns = ["stock_days", "price_days", "stock_total"]
    return (
        consistency_results.join(
            snapshots.snapshot_coverage(folder.read("price_snapshots"), levels),
            "product_id",
            "left",
        )
        .join(net_changes, "product_id", "left")
        .fillna(0, coverage_columns)
        .select(
            "product_id", "current_stock", *coverage_columns, "net_change", "consistent"
        )
    )
