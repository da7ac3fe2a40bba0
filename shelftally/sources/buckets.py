"""Update a keyed table by rewriting only the hash buckets that contain the changed keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, coalesce, collect_set, struct

from shelftally.operators.frames import union_by_name
from shelftally.sources import files
from shelftally.sources.layouts import HashBucketLayout
from shelftally.sources.tables import (
    Change,
    ReplacePartitions,
    ReplaceTable,
    TableFolder,
)

MIN_BUCKETS = 16
FLAT_ROWS_PER_BUCKET = 500_000
NESTED_ROWS_PER_BUCKET = 20_000

# Rebucket once a table or an incoming load needs this multiple of the bucket count, so growth rarely rewrites rows.
_REBUCKET_GROWTH_FACTOR = 4

# Documents are looked up by product ID, which may be null or duplicated.
_NESTED_TABLE_KEYS = {
    "product_documents": ["id", "mongo_id"],
    "warehouse_products": ["id"],
}
_NON_UNIQUE_TABLE_KEYS = {"crawl_index": ["run_id"]}


def choose_bucket_layout(name: str, rows: int) -> HashBucketLayout:
    """Choose a bucket layout for the given row count. Tables not listed above have one row per product."""
    min_required = rows // (
        NESTED_ROWS_PER_BUCKET if name in _NESTED_TABLE_KEYS else FLAT_ROWS_PER_BUCKET
    )
    keys = (_NESTED_TABLE_KEYS | _NON_UNIQUE_TABLE_KEYS).get(name)
    # With power-of-two bucket counts, each bucket maps to a set of whole buckets in any larger table.
    return HashBucketLayout(
        keys or ["product_id"],
        max(1 << min_required.bit_length(), MIN_BUCKETS),
        joinable=keys is None,
    )


@dataclass(frozen=True)
class BucketSubset:
    """The existing ``rows`` in a subset of buckets. If ``in_place``, joining on the bucket key doesn't shuffle them."""

    rows: DataFrame
    layout: HashBucketLayout
    count: int
    in_place: bool = False

    def aligned(self, incoming_df: DataFrame) -> DataFrame:
        """Co-partition incoming rows (one per key) with the existing rows, which Spark might otherwise shuffle."""
        return self.layout.dealt(incoming_df) if self.in_place else incoming_df

    def replaced_by(self, rows: DataFrame) -> Change:
        """Return a change that overwrites these buckets with ``rows``, all of which must belong to them."""
        change_cls = (
            ReplaceTable if self.count == self.layout.buckets else ReplacePartitions
        )
        return (
            change_cls(rows, self.layout, deal=not self.in_place)
            if self.count
            else None
        )

    def with_rows(self, rows: DataFrame, key: str) -> Change:
        """Return a change that upserts ``rows`` on the unique ``key``."""
        rows = union_by_name(self.rows.limit(0), rows).select(*self.rows.columns)
        if not self.in_place:
            return self.replaced_by(
                union_by_name(rows, self.rows.join(rows.select(key), key, "left_anti"))
            )
        old_df = self.rows.select(key, struct("*").alias("old"))
        new_df = rows.select(key, struct("*").alias("new"))
        merged_df = old_df.join(self.aligned(new_df), key, "full").select(
            coalesce("new", "old").alias("row")
        )
        return self.replaced_by(merged_df.select("row.*"))


def read_buckets_for_keys(
    folder: TableFolder, name: str, keys_df: DataFrame
) -> BucketSubset:
    """Read an existing table's buckets for the keys in ``keys_df``, a single column that may contain duplicates.

    Files in other buckets are never listed or opened. An unbucketed table is converted incrementally as each bucket is
    replaced. A table is read in full only when it has outgrown its layout, so that the resulting change rebuckets it.
    """
    layout = folder.layout(name) or choose_bucket_layout(
        name, folder.read(name).count()
    )
    key_col = keys_df[0]
    # The collected set is bounded by the table's bucket count.
    incoming_count, bucket_ids = (
        keys_df.dropna()
        .agg(approx_count_distinct(key_col), collect_set(layout.bucket_of(key_col)))
        .first()
    )
    if _needs_rebucketing(
        name,
        layout,
        key_count := max(
            incoming_count, _estimate_key_count(folder, name, layout, bucket_ids)
        ),
    ):
        new_layout = choose_bucket_layout(name, key_count)
        return BucketSubset(folder.read(name), new_layout, new_layout.buckets)
    df = folder.read(name, bucket_ids, layout)
    bucketed_df = None
    if folder.is_partitioned(name):
        partitions = folder.partitions(name)
        bucket_paths = [
            path for bucket in bucket_ids for path in partitions.get(str(bucket), [])
        ]
        bucketed_df = layout.bucketed_scan(folder.spark, df.schema, bucket_paths)
    return BucketSubset(
        df if bucketed_df is None else bucketed_df,
        layout,
        len(bucket_ids),
        in_place=bucketed_df is not None,
    )


def _needs_rebucketing(name: str, layout: HashBucketLayout, key_count: int) -> bool:
    return (
        choose_bucket_layout(name, key_count).buckets
        >= _REBUCKET_GROWTH_FACTOR * layout.buckets
    )


def _estimate_key_count(
    folder: TableFolder, name: str, layout: HashBucketLayout, bucket_ids: list[int]
) -> int:
    """Estimate a table's distinct key count from one affected bucket, or return 0 if it is too small to rebucket.

    Hashing distributes distinct keys evenly across buckets, regardless of how often any key is duplicated.
    """
    partitions = folder.partitions(name)
    paths = next(
        filter(None, (partitions.get(str(bucket)) for bucket in sorted(bucket_ids))), []
    )
    # Each distinct key takes at least one byte, so file size is an upper bound that lets small tables skip the count.
    if not _needs_rebucketing(
        name,
        layout,
        sum(files.size(folder.spark, path) for path in paths) * layout.buckets,
    ):
        return 0
    keys_per_bucket = (
        folder.spark.read.parquet(*paths)
        .agg(approx_count_distinct(coalesce(*layout.keys)))
        .first()[0]
    )
    return keys_per_bucket * layout.buckets
