"""Upserts of observations into the product table and the daily snapshots.

Conflicts are resolved by observation time, not write time. Loads are therefore idempotent and can run out of order,
and a backfill never overwrites a newer row.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    least,
    lit,
    md5,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from shelftally.functions.periods import to_calendar_day
from shelftally.operators.daily import PRODUCT_DAY
from shelftally.operators.frames import latest

CREATED_BY_STREAM = "created_by_stream"

_PRODUCT_VALUE_COLUMNS = (
    "category",
    "name",
    "price",
    "promotion",
    "original_price",
    "stock_quantity",
    "total_sold",
)
_SNAPSHOT_VALUE_COLUMNS = ("price", "original_price", "stock_quantity")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    merge_rules: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into ``target``, preserving the target's columns.

    A source row with a new key is inserted. Otherwise it overwrites the columns it has, including with nulls, unless
    the target row is newer by ``version_cols``; null sorts before any value. Version columns missing from the target
    are ignored. For existing rows, a column in ``merge_rules`` is instead set by applying its rule to the source value.
    """
    merge_rules = merge_rules or {}
    update_cols = [
        column
        for column in target.columns
        if column in source.columns and column not in keys
    ]
    compare_cols = [column for column in version_cols if column in target.columns]
    old = target.withColumn("_version", struct(*compare_cols))
    new = source.select(
        *keys,
        struct(*update_cols, struct(*compare_cols).alias("_version")).alias("_new"),
    )

    is_insert = isnull("_version")
    should_write = is_insert | (col("_new._version") >= col("_version"))

    def merge_column(name: str) -> Column:
        value = col(f"_new.{name}")
        if name in merge_rules:
            return when(is_insert, value).otherwise(merge_rules[name](value))
        return when(should_write, value).otherwise(col(name))

    joined = old.join(new, list(keys), "full")
    return joined.select(
        *(
            merge_column(name).alias(name) if name in update_cols else name
            for name in target.columns
        )
    )


def replace_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the source rows, replacing target rows with the same key regardless of version. Key matching is null-safe."""
    source_keys = source.select(struct(*keys).alias("_key"))
    return target.join(
        source_keys, struct(*keys) == col("_key"), "left_anti"
    ).unionByName(source)


def with_snapshot_date(
    observations: DataFrame, target_date: date | None = None
) -> DataFrame:
    """Add the snapshot ``date`` column: ``target_date`` if given, otherwise the day of the observation."""
    return observations.withColumn(
        "date",
        to_calendar_day(lit(target_date.isoformat()) if target_date else "observed_at"),
    )


def upsert_snapshots(
    snapshots: DataFrame, observations: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest observation per product and snapshot date into a price or stock snapshot table."""
    value_cols = [
        column for column in _SNAPSHOT_VALUE_COLUMNS if column in snapshots.columns
    ]
    latest_per_day = latest(
        observations.select(*PRODUCT_DAY, *value_cols, *order_cols),
        PRODUCT_DAY,
        order_cols,
    )
    source = latest_per_day.withColumnRenamed("observed_at", "created_at")
    return upsert(snapshots, source, PRODUCT_DAY, ["created_at", *order_cols[1:]])


def upsert_products(
    products: DataFrame,
    observations: DataFrame,
    order_cols: Sequence[str],
    streaming: bool = False,
    align_buckets: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert each product's latest dated observation. A new product's ``created_at`` is its earliest observation time.

    Micro-batches can arrive out of order, so when ``streaming``, new products are flagged in ``CREATED_BY_STREAM``.
    Only flagged products have ``created_at`` backdated when an earlier observation arrives. ``align_buckets``
    partitions the source rows to match the target's buckets, if it is bucketed.
    """
    rows = observations.selectExpr(
        "product_id",
        *_PRODUCT_VALUE_COLUMNS,
        *order_cols,
        "CAST(date AS TIMESTAMP_NTZ) AS date",
    )
    latest_per_product = latest(
        rows, ["product_id"], order_cols, created_at=F.min("observed_at")
    )
    source = latest_per_product.withColumnRenamed("observed_at", "updated_at")
    merge_rules = {"created_at": lambda _: col("created_at")}
    if streaming:
        source = source.withColumn(CREATED_BY_STREAM, lit(True))
        merge_rules = {
            "created_at": lambda first_seen: least(
                "created_at", when(col(CREATED_BY_STREAM), first_seen)
            ),
            CREATED_BY_STREAM: lambda _: col(CREATED_BY_STREAM),
        }
    return upsert(
        products,
        align_buckets(source),
        ["product_id"],
        ["updated_at", *order_cols[1:]],
        merge_rules,
    )


def with_audit_times(
    source: DataFrame,
    target: DataFrame,
    key: str,
    value_cols: Sequence[str],
    run_time: Column,
) -> DataFrame:
    """Add ``created_at`` and, if the target table has it, ``updated_at`` to reloaded rows.

    Existing rows keep their timestamps from the target, except that the last audit column is set to ``run_time`` if
    any of ``value_cols`` changed. New rows get ``run_time`` in both.
    """
    audit_cols = [
        name for name in ("created_at", "updated_at") if name in target.columns
    ]
    content_hash = unhex(
        md5(
            to_json(
                struct(*value_cols),
                {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
            )
        )
    )
    joined = source.join(
        target.select(key, content_hash.alias("_content"), *audit_cols), key, "left"
    )
    timestamps = {
        name: when(isnull("_content"), run_time).otherwise(col(name))
        for name in audit_cols
    }
    timestamps[audit_cols[-1]] = when(
        col("_content") == content_hash, col(audit_cols[-1])
    ).otherwise(run_time)
    return joined.withColumns(timestamps).drop("_content")


def with_merge_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column that marks each row of a merged table as inserted, updated or unchanged."""
    values = struct(*(column for column in after.columns if column not in keys))
    joined = after.join(before.select(*keys, values.alias("old")), list(keys), "left")
    old = col("old")
    action = (
        when(old.isNull(), "inserted")
        .when(old == values, "unchanged")
        .otherwise("updated")
    )
    return joined.select(*after.columns, action.alias("action"))


def diff_rows(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Return each inserted or updated ``row`` with its ``action`` and its ``changed_columns``, sorted by name.

    Comparison is null-safe, nested values are compared as a whole, and inserted rows have no changed columns.
    """
    row = col("row")
    old = col("old")
    is_new = isnull(col("old")[key])
    # Join ``before`` unmodified so that an ``after`` derived from it can reuse its scan and shuffle.
    joined = after.alias("after").join(
        before.alias("before"), col(f"after.{key}") == col(f"before.{key}"), "left"
    )
    pairs = joined.select(
        struct("after.*").alias("row"), struct("before.*").alias("old")
    )
    changed_names = (
        when(~is_new & ~row[name].eqNullSafe(old[name]), name)
        for name in sorted(after.columns)
    )
    changes = pairs.withColumn("changed_columns", array_compact(array(*changed_names)))
    action = when(is_new, "inserted").otherwise("updated").alias("action")
    return changes.filter(is_new | (size("changed_columns") > 0)).select(
        "row", action, "changed_columns"
    )
