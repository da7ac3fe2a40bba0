"""Streaming versions of the batch load jobs. Each monitors a feed directory for new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from shelftally.jobs import snapshot_load
from shelftally.jobs.document_load import DOCUMENTS_TABLE, polled_documents
from shelftally.jobs.document_migration import (
    LAST_EXPORT_LINE_TABLE,
    REJECTS_TABLE,
    added_history,
    resolve_run_timestamp,
    history_outputs,
)
from shelftally.operators import migration
from shelftally.operators.filters import FULL_CRAWL, PageRange
from shelftally.operators.frames import filter_by_keys, union_by_name
from shelftally.operators.upserts import CREATED_BY_STREAM, with_audit_times
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.feeds import (
    add_line_numbers,
    read_feed_stream,
    read_line_stream,
    spread,
)
from shelftally.sources.files import staged
from shelftally.sources.schemas import INT, LONG, SCHEMAS, record
from shelftally.sources.tables import Append, TableFolder
from shelftally.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_micro_batch_stream,
)


def _schema_with_position(table_name: str, position_schema: StructType) -> StructType:
    """Extend a table's schema with the source poll or line position, used to order rows across micro-batches."""
    return StructType(SCHEMAS[table_name].fields + position_schema.fields)


def stream_snapshots(
    spark: SparkSession,
    feed: str,
    landing: str,
    tables: str,
    pages: PageRange = FULL_CRAWL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update products and snapshots from listing responses for the categories listed in ``landing``.

    Crawls may arrive out of order, but each must arrive complete, because its first empty page marks its end.
    """
    position_schema = record(response_id=LONG, product_pos=INT, variant_pos=INT)

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        for table_name in snapshot_load.TABLES:
            folder.ensure(
                table_name, _schema_with_position(table_name, position_schema)
            )
        folder.ensure("products", record(**{CREATED_BY_STREAM: BooleanType()}))
        with snapshot_load.listed_responses(
            spread(batch_df), landing, pages
        ) as responses_df:
            folder.write(
                snapshot_load.build_snapshot_changes(
                    folder, responses_df, streaming=True
                )
            )

    stream_df = read_feed_stream(spark, feed, "listing_pages", pace.max_files)
    return start_micro_batch_stream(stream_df, tables, "snapshots", write_batch, pace)


def stream_documents(
    spark: SparkSession, feed: str, store: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update product documents from observations that arrive in ``seq`` order.

    Late observations are ignored until the next rebuild. Each micro-batch reads and rewrites only the buckets
    that contain its products.
    """

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        folder.ensure(
            DOCUMENTS_TABLE,
            _schema_with_position(DOCUMENTS_TABLE, record(last_seq=LONG)),
        )
        folder.write(
            {
                DOCUMENTS_TABLE: partial(
                    polled_documents, folder, batch_df, skip_late=True
                )
            }
        )

    stream_df = read_feed_stream(spark, feed, "observations", pace.max_files)
    return start_micro_batch_stream(stream_df, store, "documents", write_batch, pace)


def stream_migration(
    spark: SparkSession,
    feed: str,
    tables: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    json_lines: bool = False,
) -> StreamingQuery:
    """Migrate numbered export lines, arriving in any order, into new flat tables or those of a full migration.

    With ``json_lines``, the feed is raw JSON Lines files and line numbers are assigned on arrival. History rows are
    compacted into day partitions once enough accumulate, so date-range reports stay cheap as the tables grow.
    """

    def write_batch(batch_df: DataFrame, folder: TableFolder) -> None:
        run_timestamp = resolve_run_timestamp(batch_df.sparkSession, None)
        last_line = folder.progress.get(LAST_EXPORT_LINE_TABLE, 0)
        if json_lines:
            folder.progress[LAST_EXPORT_LINE_TABLE] = last_line + batch_df.count()
            batch_df = add_line_numbers(batch_df, "doc", after=last_line)
        with staged(migration.unnest_export(spread(batch_df))) as records_df:
            versions_df = migration.to_product_versions(
                migration.select_loaded_documents(records_df)
            )
            folder.ensure(
                "products",
                _schema_with_position(
                    "products", record(first_line=LONG, last_line=LONG)
                ),
            )
            affected_buckets = read_buckets_for_keys(
                folder, "products", versions_df.select("product_id")
            )
            existing_df = filter_by_keys(
                affected_buckets.rows, versions_df.select("product_id")
            )
            merged_df = migration.merge_product_versions(
                union_by_name(versions_df, existing_df.select(*versions_df.columns))
            )
            products_df = with_audit_times(
                merged_df,
                existing_df,
                "product_id",
                migration.PRODUCT_COLUMNS,
                run_timestamp,
            )
            new_rows_by_table = history_outputs(records_df)
            changes = {
                "products": affected_buckets.with_rows(products_df, "product_id"),
                REJECTS_TABLE: Append(new_rows_by_table[REJECTS_TABLE]),
            }
            for table_name in migration.HISTORIES:
                changes[table_name] = partial(
                    added_history,
                    folder,
                    table_name,
                    new_rows_by_table[table_name].withColumn(
                        "created_at", run_timestamp
                    ),
                )
            folder.write(changes)

    if json_lines:
        stream_df = read_line_stream(spark, feed, pace.max_files)
    else:
        stream_df = read_feed_stream(spark, feed, "document_export", pace.max_files)
    return start_micro_batch_stream(stream_df, tables, "migration", write_batch, pace)
