"""Hot key detection and skew-aware joins on ``product_id``.

A pinned product is listed in every category, so it can account for a third of all polls and movements. Such hot keys
are detected by sampling. The sample affects only how work is distributed: every row is processed either way.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    rand,
    when,
)

# A product is a hot key from about BUSY_ROWS rows, which corresponds to HOT_KEY_MIN_SAMPLES sampled rows. Below
# that, sorting its rows in a single task is faster than starting an extra stage.
BUSY_ROWS = 25_000
HOT_KEY_MIN_SAMPLES = 20

# Maximum number of hot keys to collect. Any key beyond this limit holds at most 0.1% of the rows.
MOST_NAMED = 1_000

SAMPLE_ID = "_draw"


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample so that a hot key has at least ``HOT_KEY_MIN_SAMPLES`` rows, reusing the ``SAMPLE_ID`` column if present."""
    if SAMPLE_ID in rows.columns:
        return rows.filter(isnotnull(SAMPLE_ID))
    return rows.sample(_sample_fraction(), seed=0)


def with_sample_id(rows: DataFrame) -> DataFrame:
    """Add a ``SAMPLE_ID`` column that is unique for sampled rows and null for all others.

    An aggregation that also groups by this column preserves each sampled row, so sampling needs no separate scan.
    """
    return rows.withColumn(
        SAMPLE_ID,
        when(rand(seed=0) < _sample_fraction(), monotonically_increasing_id()),
    )


def _sample_fraction() -> float:
    return min(HOT_KEY_MIN_SAMPLES / BUSY_ROWS, 1.0)


def collect_hot_keys(products: DataFrame) -> list[Row]:
    """Collect the products whose sample count (``seen``) reaches the hot key threshold, most frequent first."""
    return (
        products.filter(col("seen") >= HOT_KEY_MIN_SAMPLES)
        .orderBy(desc("seen"))
        .limit(MOST_NAMED)
        .collect()
    )


def join_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join rows that can't be pre-aggregated to a table with one row per product.

    If that table is small enough for Spark to broadcast, skew is harmless. Otherwise only the hot keys are
    broadcast, so that their rows avoid the shuffle join used for the rest.
    """
    if not is_broadcastable(products):
        sample_counts = (
            sample_rows(rows.select("product_id"))
            .groupBy("product_id")
            .agg(count("*").alias("seen"))
        )
        if hot_keys := collect_hot_keys(sample_counts.dropna()):
            is_hot_key = col("product_id").isin(
                [product.product_id for product in hot_keys]
            )
            hot_joined = rows.filter(is_hot_key).join(
                broadcast(products.filter(is_hot_key)), "product_id"
            )
            return (
                rows.filter(~is_hot_key)
                .join(products, "product_id")
                .unionByName(hot_joined)
            )
    return rows.join(products, "product_id")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's auto-broadcast join threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_in_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
