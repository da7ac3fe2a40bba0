"""Skew-resistant ordered operations on each product's rows.

A window partitioned by ``product_id`` alone would sort all rows of a hot product in one task. Instead, a hot
product's timeline is split into one-minute buckets (the ``piece`` column). Windows run within a bucket, and state
is carried across buckets through a summary with one row per bucket. Every other product has a single bucket.

Results do not depend on the bucket boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelftally.functions.periods import minute_ordinal
from shelftally.operators import skew
from shelftally.operators.frames import held, with_column_computed_once

BUCKET_KEY = ("product_id", "piece")
UNSPLIT_BUCKET = 0

# If the hot key list is full and even its last product has millions of rows, all products are split.
_HUGE_IN_SAMPLE = 4_000

# A burst is a minute that would fill a shuffle partition by itself. It is split further at sampled rows, into at
# most 2 ** _BURST_BITS buckets.
_SPLITS_PER_PARTITION = 16
_MAX_SPLITS = 50_000
_BURST_BITS = 10


@dataclass(frozen=True)
class Timelines:
    """Rows with a bucket number, ``piece``, that is non-decreasing within a product when sorted by ``order``.

    ``order`` lists a timestamp column followed by its tie-breakers. ``cut_pieces`` holds the bucket keys of the hot
    products, or ``None`` if there are none. ``busy`` lists the hot product IDs, and is empty if all products are split.
    """

    rows: DataFrame
    order: Sequence[str]
    cut_pieces: DataFrame | None
    busy: Sequence[str] = ()

    def filter(self, condition: Column) -> "Timelines":
        """Keep only the rows that match the condition."""
        return replace(self, rows=self.rows.filter(condition))

    def attach(self, lookup_df: DataFrame) -> "Timelines":
        """Left-join a table with one row per product, salted by bucket so the join is partitioned like the windows."""
        if self.cut_pieces is None:
            return replace(self, rows=self.rows.join(lookup_df, "product_id", "left"))
        if self.busy:
            # Broadcast the lookup rows of the few hot products to avoid the scan needed to list their buckets.
            attributes = lookup_df.select(
                "product_id",
                struct(*lookup_df.drop("product_id").columns).alias("_facts"),
            )
            hot_attributes = attributes.filter(col("product_id").isin(self.busy)).toDF(
                "product_id", "_busy_facts"
            )
            # Emitting the bucket from a generator keeps it a join key; otherwise it would become a filter on one side.
            rows = self.rows.join(
                with_column_computed_once(
                    attributes, "piece", lit(UNSPLIT_BUCKET).cast("bigint")
                ),
                list(BUCKET_KEY),
                "left",
            )
            rows = rows.join(broadcast(hot_attributes), "product_id", "left")
            enriched = rows.withColumn("_facts", coalesce("_facts", "_busy_facts"))
            return replace(self, rows=enriched.select(*self.rows.columns, "_facts.*"))
        salted = lookup_df.join(self.cut_pieces, "product_id", "left").fillna(
            {"piece": UNSPLIT_BUCKET}
        )
        return replace(self, rows=self.rows.join(salted, list(BUCKET_KEY), "left"))

    def with_running_max(
        self, name: str, value: Column, backwards: bool = False
    ) -> "Timelines":
        """Add the maximum ``value`` over the product's preceding rows (following rows if ``backwards``), or null if none.

        If ``value`` is a struct that starts with the order columns, this gives the nearest preceding non-null value.
        """
        direction = desc if backwards else asc

        def preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            return (
                Window.partitionBy(*partition_cols)
                .orderBy(*map(direction, order_cols))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        if self.cut_pieces is None:
            return replace(
                self,
                rows=self.rows.withColumn(
                    name,
                    F.max(value).over(preceding_window(["product_id"], self.order)),
                ),
            )
        # Filtering on the hot product IDs lets this second scan skip row groups that don't contain them.
        is_split = col("product_id").isin(self.busy) if self.busy else lit(True)
        bucket_max = (
            self.rows.filter(is_split)
            .groupBy(*BUCKET_KEY)
            .agg(F.max(value).alias("peak"))
        )
        prior_bucket_max = bucket_max.select(
            *BUCKET_KEY,
            F.max("peak")
            .over(preceding_window(["product_id"], ["piece"]))
            .alias("_carried"),
        )
        running_max = greatest(
            F.max(value).over(preceding_window(BUCKET_KEY, self.order)), "_carried"
        )
        rows = (
            self.rows.join(prior_bucket_max, list(BUCKET_KEY), "left")
            .withColumn(name, running_max)
            .drop("_carried")
        )
        return replace(self, rows=rows)


def split_timelines(
    rows: DataFrame, order_cols: Sequence[str], drawn: DataFrame | None = None
) -> Timelines:
    """Split the timelines of hot products into buckets. Triggers a small Spark job to detect the hot keys.

    Rows of a product that tie on ``order_cols`` must be exact duplicates; some duplicates may be dropped.
    If ``drawn`` is a stored summary that retains the rows sampled by ``skew.with_sample_id``, the job reads only that.
    """
    minute = minute_ordinal(order_cols[0])
    rows = rows.withColumn("piece", minute)
    sample = skew.sample_rows(
        rows if drawn is None else drawn.withColumn("piece", minute)
    ).select(*BUCKET_KEY, *order_cols)
    minute_counts = sample.groupBy(*BUCKET_KEY).agg(count("*").alias("seen"))
    product_counts = minute_counts.groupBy("product_id").agg(
        F.sum("seen").alias("seen"), F.max("seen").alias("densest")
    )
    hot_products = skew.collect_hot_keys(product_counts)
    if not hot_products:
        # Repartition once so that all downstream windows, joins and aggregations reuse this shuffle.
        return Timelines(
            rows.repartition("product_id").withColumn("piece", lit(UNSPLIT_BUCKET)),
            order_cols,
            None,
        )

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    burst_threshold = max(
        skew.HOT_KEY_MIN_SAMPLES,
        sum(product.seen for product in hot_products) / num_partitions,
    )
    has_duplicates = False
    if any(product.densest >= burst_threshold for product in hot_products):
        burst_sample = sample.join(
            minute_counts.filter(col("seen") >= burst_threshold),
            list(BUCKET_KEY),
            "left_semi",
        )
        has_duplicates = (
            not burst_sample.groupBy(*BUCKET_KEY, *order_cols)
            .count()
            .filter(col("count") >= skew.HOT_KEY_MIN_SAMPLES)
            .isEmpty()
        )
        rows = _split_bursts(
            rows,
            burst_sample,
            order_cols,
            min(num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLITS),
        )
    hot_product_ids = []
    if len(hot_products) < skew.MOST_NAMED or hot_products[-1].seen < _HUGE_IN_SAMPLE:
        hot_product_ids = [product.product_id for product in hot_products]
        rows = rows.withColumn(
            "piece",
            when(col("product_id").isin(hot_product_ids), col("piece")).otherwise(
                UNSPLIT_BUCKET
            ),
        )
    # Duplicates of a row always land in the same bucket, so deduplicate them map-side before any shuffle.
    deduplicated = (
        rows.dropDuplicates([*BUCKET_KEY, *order_cols]) if has_duplicates else rows
    )
    return Timelines(
        deduplicated,
        order_cols,
        rows.filter(col("piece") != UNSPLIT_BUCKET).select(*BUCKET_KEY).distinct(),
        hot_product_ids,
    )


def _split_bursts(
    rows: DataFrame, burst_sample: DataFrame, order_cols: Sequence[str], max_splits: int
) -> DataFrame:
    """Subdivide the buckets present in ``burst_sample``, using a random subset of its rows as split points."""
    sort_key = struct(*order_cols)
    sampled_by_bucket = (
        burst_sample.orderBy(xxhash64(*order_cols))
        .limit(max_splits)
        .groupBy(*BUCKET_KEY)
    )
    split_points = sampled_by_bucket.agg(
        sort_array(F.slice(collect_list(sort_key), 1, 2**_BURST_BITS - 1)).alias(
            "_cuts"
        )
    )
    # The limit bounds the number of split points. Inlining them in the plan keeps them stable across evaluations.
    with_split_points = rows.join(
        broadcast(held(split_points)), list(BUCKET_KEY), "left"
    )
    sub_bucket = when(isnull("_cuts"), 0).otherwise(
        _count_splits_before(col("_cuts"), sort_key)
    )
    rebucketed = with_column_computed_once(
        with_split_points, "_finer", col("piece") * 2**_BURST_BITS + sub_bucket
    )
    return rebucketed.withColumn("piece", col("_finer")).drop("_cuts", "_finer")


def _count_splits_before(split_points: Column, sort_key: Column) -> Column:
    """Count the sorted split points that are less than ``sort_key``, using binary search."""
    strides = lit([2**bit for bit in reversed(range(_BURST_BITS))])

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(split_points, offset + stride - 1) < sort_key, offset + stride
        ).otherwise(offset)

    return aggregate(strides, lit(0), advance)
