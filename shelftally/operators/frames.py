"""General DataFrame helpers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from shelftally.sources.files import saved

MOST_BROADCAST_ROWS = 100_000
_SALT_BUCKETS = 64


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk for a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def held(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver and return it as a local relation. Use only when it is known to be small."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def with_column_computed_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter on it, but doesn't inline generator output.
    """
    return rows.select("*", explode(array(expression)).alias(name))


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    """Return the latest full row for each key, plus any extra aggregates.

    Partial aggregation shuffles one row per key from each task, so hot keys don't cause skew.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    aggregates = [
        expression.alias(name) for name, expression in extra_aggregates.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *aggregates)
        .select(*keys, "_last.*", *extra_aggregates)
    )


def top(rows: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``. Only those rows are moved to a single partition."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def top_n_per_key(
    rows: DataFrame, key: str, limit: int, *order: Column | str
) -> DataFrame:
    """Return the top ``limit`` rows for each key with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so a hot key's rows aren't all sent to one task.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.select(rank.alias("rank"), "*").filter(col("rank") <= limit)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    rows = union_by_name(*dfs)
    return rows.agg(*(F.max(column).alias(column) for column in rows.columns))


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup or cube produces a grand total even for empty input."""
    return union_by_name(rows, rows.sparkSession.range(1, numPartitions=1).select())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough."""
    return broadcast(keys) if keys.count() <= MOST_BROADCAST_ROWS else keys


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a narrow table of keys, which may contain duplicates.

    Small key sets are broadcast to avoid shuffling ``rows``.
    """
    collected_keys = keys.distinct().limit(MOST_BROADCAST_ROWS + 1).toArrow()
    can_broadcast = len(collected_keys) <= MOST_BROADCAST_ROWS
    distinct_keys = (
        broadcast(rows.sparkSession.createDataFrame(collected_keys, keys.schema))
        if can_broadcast
        else keys.distinct()
    )
    return rows.join(distinct_keys, keys.columns, "left_semi")


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Inner-join potentially skewed ``rows`` to a narrow, materialized lookup table with one row per key.

    The lookup table is counted and broadcast if it is small. Otherwise the join is salted on the ``salt_by`` columns.
    """
    if lookup.count() <= MOST_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys))
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"]).drop("_salt")


def number_rows_by_block(rows: DataFrame, block_column: str, name: str) -> DataFrame:
    """Add 1-based row numbers in block order and drop ``block_column``. Triggers a job to compute the block sizes.

    Each block's rows must be contiguous within one partition and in a deterministic order, as in a file split.
    Only the block sizes are moved to a single partition.
    """
    indexed = rows.withColumn("_place", monotonically_increasing_id())
    return indexed.join(
        saved(_compute_block_offsets(indexed, block_column)), block_column
    ).select(*rows.drop(block_column).columns, _global_row_number(name))


def with_row_number(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add 1-based row numbers in the given order without moving all rows to one partition. Triggers a sort job."""
    # Materialize the sorted rows, because recomputing them could assign different positions.
    position_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = saved(rows.orderBy(*order).withColumns(position_columns))
    # Materialize the offsets so Spark knows they are small and can join them without reshuffling the rows.
    offsets = saved(_compute_block_offsets(indexed, "_part"))
    return indexed.join(offsets, "_part").select(
        *rows.columns, _global_row_number(name)
    )


def _compute_block_offsets(indexed: DataFrame, block_column: str) -> DataFrame:
    """Compute the offset that converts each block's consecutive ``_place`` values to global row numbers."""
    block_sizes = indexed.groupBy(block_column).agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    return block_sizes.select(
        block_column,
        (F.sum("size").over(Window.orderBy(block_column)) - col("last")).alias(
            "_shift"
        ),
    )


def _global_row_number(name: str) -> Column:
    return (col("_place") + col("_shift")).alias(name)
