"""Incrementally apply a batch of polls to the products, documents and warehouse tables.

Each table is diffed first, and only buckets containing changed rows are rewritten. A folder's ``change_log`` is
published atomically with its tables. If the job fails between two folders, a retry therefore is a no-op for the first
and completes the second under the same run number.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from shelftally.jobs.document_load import DOCUMENTS_TABLE
from shelftally.jobs.warehouse_export import WAREHOUSE_TABLE, write_export
from shelftally.operators.daily import (
    FEED_ORDER,
    get_closing_polls,
    build_feed_timelines,
    usable,
)
from shelftally.operators.documents import (
    PreparedPolls,
    compute_document_updates,
    get_updated_documents,
)
from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import (
    broadcast_if_small,
    filter_by_keys,
    union_by_name,
)
from shelftally.operators.upserts import with_snapshot_date, diff_rows, upsert_products
from shelftally.operators.warehouse import select_export_rows
from shelftally.session import run_concurrently
from shelftally.sources.buckets import BucketSubset, read_buckets_for_keys
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import qualify_path, discarding_saved, saved
from shelftally.sources.schemas import DOUBLE, INT, TEXT, record
from shelftally.sources.tables import Append, Change, TableFolder

CHANGE_LOG_TABLE = "change_log"

# Table name -> (unique key column, product ID column).
_TABLE_KEYS = {
    "products": ("product_id", "product_id"),
    DOCUMENTS_TABLE: ("mongo_id", "id"),
    WAREHOUSE_TABLE: ("id", "id"),
}
_LOG_SCHEMA = record(
    run_no=INT,
    table_name=TEXT,
    row_key=TEXT,
    action=TEXT,
    changed_columns=ArrayType(TEXT),
    price=DOUBLE,
    stock_quantity=DOUBLE,
)


def update_changed_rows(
    spark: SparkSession,
    landing: str,
    tables: str,
    store: str | None = None,
    warehouse: str | None = None,
    dates: DateRange = ALL_TIME,
) -> DataFrame:
    """Apply the observation feed to products, documents and warehouse, and return this run's change log rows."""
    return apply_polls(
        read_feed(spark, landing, "observations", dates), tables, store, warehouse
    )


def apply_polls(
    polls: DataFrame,
    tables: str,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Apply a batch of polls as a single run. ``store`` and ``warehouse`` default to the ``tables`` folder.

    Missing tables are created. The resulting warehouse table matches a full export of the documents.
    """
    spark = polls.sparkSession
    folders = _open_table_folders(spark, tables, store, warehouse)
    for name, folder in folders.items():
        folder.ensure(name, exact=name == WAREHOUSE_TABLE)
    run_no = folders[WAREHOUSE_TABLE].progress.get(CHANGE_LOG_TABLE, 0) + 1
    changes = {}

    def build_upsert(name: str, after: DataFrame, before: DataFrame) -> Change:
        key, product_id_column = _TABLE_KEYS[name]
        changed_rows = saved(diff_rows(after, before, key))
        buckets = read_buckets_for_keys(
            folders[name], name, changed_rows.select(f"row.{product_id_column}")
        )
        if buckets.count:
            changes[name] = changed_rows
        return buckets.with_rows(changed_rows.select("row.*"), key)

    def update_products() -> None:
        buckets = read_buckets_for_keys(
            folders["products"], "products", closing_polls.select("product_id")
        )
        before = filter_by_keys(buckets.rows, closing_polls.select("product_id"))
        # A new product's creation time comes from its first poll; only that poll's timestamp is needed.
        first_polls = closing_polls.filter("first_seen < observed_at").withColumn(
            "observed_at", col("first_seen")
        )
        after = upsert_products(
            before,
            with_snapshot_date(union_by_name(first_polls, closing_polls)),
            FEED_ORDER,
        )
        folders["products"].write({"products": build_upsert("products", after, before)})

    def build_warehouse_upsert(buckets: BucketSubset, projected: DataFrame) -> Change:
        return build_upsert(
            WAREHOUSE_TABLE, select_export_rows(projected), buckets.rows
        )

    def update_documents_and_warehouse() -> None:
        buckets = read_buckets_for_keys(
            folders[DOCUMENTS_TABLE],
            DOCUMENTS_TABLE,
            usable(closing_polls).select("product_id"),
        )
        updates = saved(
            compute_document_updates(
                buckets.rows,
                PreparedPolls(build_feed_timelines(polls), usable(closing_polls)),
            )
        )
        before = buckets.rows.join(
            broadcast_if_small(updates.select("mongo_id")), "mongo_id", "left_semi"
        )
        folders[DOCUMENTS_TABLE].write(
            {
                DOCUMENTS_TABLE: build_upsert(
                    DOCUMENTS_TABLE, get_updated_documents(before, updates), before
                )
            }
        )
        write_export(
            folders[DOCUMENTS_TABLE], folders[WAREHOUSE_TABLE], build_warehouse_upsert
        )

    with discarding_saved(spark):
        # Only the daily histories need every poll. All other steps reuse this materialized result.
        closing_polls = saved(get_closing_polls(polls))
        run_concurrently(
            spark, {"flat": update_products, "nested": update_documents_and_warehouse}
        )
        # Publish the warehouse folder last because it holds the run counter.
        for folder in reversed(dict.fromkeys(reversed(folders.values()))):
            _publish_with_change_log(
                folder,
                {
                    name: rows
                    for name, rows in changes.items()
                    if folders[name] is folder
                },
                run_no,
            )
    return read_change_log(spark, tables, store, warehouse).filter(
        col("run_no") == run_no
    )


def read_change_log(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one entry per row inserted or updated by each run, with its changed columns, price and stock."""
    return union_by_name(
        *(
            folder.read(CHANGE_LOG_TABLE)
            for folder in dict.fromkeys(
                _open_table_folders(spark, tables, store, warehouse).values()
            )
        )
    )


def _open_table_folders(
    spark: SparkSession, tables: str, store: str | None, warehouse: str | None
) -> dict[str, TableFolder]:
    """Map each table to its folder. Tables at the same path share one instance so they are published atomically."""
    paths = [
        qualify_path(spark, str(path or tables)) for path in (tables, store, warehouse)
    ]
    folders_by_path = {path: TableFolder(spark, path) for path in set(paths)}
    for folder in folders_by_path.values():
        folder.ensure(CHANGE_LOG_TABLE, _LOG_SCHEMA)
    return {name: folders_by_path[path] for name, path in zip(_TABLE_KEYS, paths)}


def _publish_with_change_log(
    folder: TableFolder, changes: Mapping[str, DataFrame], run_no: int
) -> None:
    def build_log_entries(name: str) -> DataFrame:
        metadata_columns = (
            lit(run_no),
            lit(name),
            f"row.{_TABLE_KEYS[name][0]}",
            "action",
            "changed_columns",
        )
        value_columns = (
            col("row")[column].cast("double") for column in ("price", "stock_quantity")
        )
        return (
            changes[name]
            .select(*metadata_columns, *value_columns)
            .toDF(*_LOG_SCHEMA.names)
        )

    folder.progress[CHANGE_LOG_TABLE] = run_no
    folder.publish(
        {
            CHANGE_LOG_TABLE: (
                Append(union_by_name(*map(build_log_entries, changes)))
                if changes
                else None
            )
        }
    )
