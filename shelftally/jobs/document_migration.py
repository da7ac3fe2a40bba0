"""Fully reload the flat tables from the document export.

Both histories are partitioned by day so that date-range reports can prune partitions. Products are bucketed by key.
"""

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from shelftally.functions.periods import STORED_DAY
from shelftally.operators import migration
from shelftally.operators.frames import union_by_name
from shelftally.operators.migration import HISTORIES
from shelftally.operators.upserts import with_audit_times
from shelftally.sources.buckets import choose_bucket_layout
from shelftally.sources.feeds import read_feed, spread
from shelftally.sources.files import discarding_saved, staged
from shelftally.sources.layouts import DAY_PARTITION_LAYOUT, range_partition_by_day
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import (
    Append,
    Change,
    ReplaceUnpartitionedRows,
    ReplaceTable,
    TableFolder,
)

FLAT_TABLES = ("products", *HISTORIES)
MIGRATION_LOG_TABLE = "migration_log"
REJECTS_TABLE = "migration_rejects"
LAST_EXPORT_LINE_TABLE = "last_export_line"

# Maximum number of unpartitioned rows per history table. Every date-range report has to scan them.
MOST_LOOSE_ROWS = 2_000_000


def migrate_documents(
    spark: SparkSession, landing: str, tables: str, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite the product, stock history, price history and reject tables, and return the run's log row.

    New and changed rows get ``run_time`` (default: now) as their audit timestamp; other rows keep theirs.
    The tables and the log row are published atomically. An empty export is treated as a failed export: nothing
    is changed and the result is empty.
    """
    return migrate_lines(
        TableFolder(spark, tables),
        read_feed(spark, landing, "document_export"),
        run_time,
    )


def migrate_store(
    spark: SparkSession, store: str, tables: str, run_time: datetime | None = None
) -> DataFrame:
    """Migrate the live document store as if it had been exported, and return the run's log row."""
    with discarding_saved(spark):
        export_lines = migration.to_export_lines(
            TableFolder(spark, store).read("product_documents")
        )
        return migrate_lines(TableFolder(spark, tables), spread(export_lines), run_time)


def migrate_lines(
    folder: TableFolder, export_lines: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Migrate numbered export lines from any source. See ``migrate_documents``."""
    run_no = folder.progress.get(MIGRATION_LOG_TABLE, 0) + 1
    run_timestamp = resolve_run_timestamp(folder.spark, run_time)
    input_observation = Observation()
    is_document_line = col("stage") == "document"
    unnested = migration.unnest_export(export_lines).observe(
        input_observation,
        count_if(is_document_line).alias("lines"),
        count_if(is_document_line & isnotnull("product_id")).alias("documents"),
        count_if(~is_document_line).alias("entries"),
        F.max("line_no").alias("last_line"),
    )
    # Each output table filters on stage and reason, so partitioning by them lets it scan only its own records.
    with staged(unnested, apart_by=["stage", "reason"]) as records:
        input_metrics = Counter(input_observation.get)
        if not input_metrics["lines"]:
            return _with_run_metadata(
                migration.build_run_log(folder.spark, 0, 0, Counter()),
                run_no,
                run_timestamp,
            ).limit(0)
        output_counts = _replace_tables(
            folder,
            records,
            input_metrics["documents"],
            input_metrics["entries"],
            run_timestamp,
        )
    run_log = migration.build_run_log(
        folder.spark, input_metrics["lines"], input_metrics["documents"], output_counts
    )
    folder.progress |= {
        MIGRATION_LOG_TABLE: run_no,
        LAST_EXPORT_LINE_TABLE: input_metrics["last_line"],
    }
    folder.publish(
        {
            MIGRATION_LOG_TABLE: Append(
                _with_run_metadata(run_log, run_no, run_timestamp)
            )
        }
    )
    return folder.read(MIGRATION_LOG_TABLE).filter(col("run_no") == run_no)


def _replace_tables(
    folder: TableFolder,
    records: DataFrame,
    documents: int,
    entry_count: int,
    run_timestamp: Column,
) -> Counter:
    """Write the flat tables and rejects. Returns row counts observed during the write, after the last shuffle."""
    products = migration.merge_product_versions(
        migration.to_product_versions(migration.select_loaded_documents(records))
    )
    outputs = {"products": products, **history_outputs(records)}
    bucket_layout = choose_bucket_layout("products", documents)
    write_observations = {name: Observation() for name in outputs}

    def observe_row_count(name: str, rows: DataFrame) -> DataFrame:
        return rows.observe(write_observations[name], count("*").alias(name))

    def build_overwrite(name: str) -> ReplaceTable:
        rows = with_audit_columns(folder, name, outputs[name], run_timestamp)
        layout, repartitioned = (
            (DAY_PARTITION_LAYOUT, range_partition_by_day(rows, entry_count))
            if name in HISTORIES
            else (bucket_layout, bucket_layout.dealt(rows))
        )
        return ReplaceTable(observe_row_count(name, repartitioned), layout, deal=False)

    folder.write(
        {
            REJECTS_TABLE: observe_row_count(REJECTS_TABLE, outputs[REJECTS_TABLE]),
            **{name: build_overwrite(name) for name in FLAT_TABLES},
        }
    )
    return sum(
        (Counter(observation.get) for observation in write_observations.values()),
        Counter(),
    )


def open_flat_tables(spark: SparkSession, tables: str) -> TableFolder:
    """Open the folder of migrated tables, creating any missing table as empty."""
    folder = TableFolder(spark, tables)
    if missing := [name for name in FLAT_TABLES if not folder.has(name)]:
        for name in missing:
            folder.ensure(name)
        folder.publish()
    return folder


def history_outputs(records: DataFrame) -> dict[str, DataFrame]:
    """Split unnested records into rows for the two history tables and the rejects table."""
    histories = {
        name: migration.to_stored_history(migration.flatten_history(records, name))
        for name in HISTORIES
    }
    return {**histories, REJECTS_TABLE: migration.select_rejects(records)}


def added_history(folder: TableFolder, name: str, rows: DataFrame) -> Change:
    """Build a change that appends rows for any dates to a history table without rewriting existing partitions.

    To avoid a small file in every partition, small batches are buffered in unpartitioned files sorted by date. Once they
    exceed ``MOST_LOOSE_ROWS``, they are compacted into daily partitions. No row is written more than twice.
    """
    unpartitioned_rows = (
        union_by_name(rows, folder.read_loose(name).drop(STORED_DAY))
        if folder.has(name)
        else rows
    )
    if (row_count := unpartitioned_rows.count()) <= MOST_LOOSE_ROWS:
        return Append(rows.sortWithinPartitions("date"))
    return ReplaceUnpartitionedRows(
        range_partition_by_day(unpartitioned_rows, row_count), deal=False
    )


def with_audit_columns(
    folder: TableFolder, name: str, rows: DataFrame, run_timestamp: Column
) -> DataFrame:
    """Add audit timestamps to a flat table's new contents, preserving those of unchanged rows."""
    columns = SCHEMAS[name].names
    if not folder.has(name):
        return rows.withColumns(
            {column: run_timestamp for column in columns if column not in rows.columns}
        )
    folder.ensure(name)
    key, *value_columns = (column for column in columns if column in rows.columns)
    return with_audit_times(rows, folder.read(name), key, value_columns, run_timestamp)


def resolve_run_timestamp(spark: SparkSession, run_time: datetime | None) -> Column:
    """Return ``run_time``, or the session's current local time, as a literal shared by all writes in a run."""
    timestamp = run_time or spark.sql("SELECT localtimestamp()").first()[0]
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _with_run_metadata(
    run_log: DataFrame, run_no: int, run_timestamp: Column
) -> DataFrame:
    return run_log.select(
        lit(run_no).alias("run_no"), run_timestamp.alias("migration_date"), "*"
    )
