"""Skew-tolerant joins against lookup tables that have one row per join key."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelftally.llm.bloom import BloomFilter
from shelftally.llm.columns import wrap_rows, row_key
from shelftally.operators import frames, skew
from shelftally.sources.files import saved, staged

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder. Its tables are deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def attach(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a materialized lookup table of fixed-width rows, broadcasting it if its row count is small."""
    return (
        df.join(broadcast(lookup_df), key, how)
        if _is_broadcastable(lookup_df)
        else salted_join(df, lookup_df, key, how)
    )


def bloom_filtered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``attach``, for wide rows that are mostly unmatched. A Bloom filter keeps those out of the shuffle."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = BloomFilter.of_keys(lookup_df, key).split(df, key)
    joined_df = _join_with_salting(
        _find_skewed_keys(df, key), candidates_df, lookup_df, key, how
    )
    return (
        joined_df if how == "inner" else frames.union_by_name(joined_df, unmatched_df)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a lookup table, salting hot keys (found by sampling) to spread them over all partitions."""
    return _join_with_salting(_find_skewed_keys(df, key), df, lookup_df, key, how)


def filter_survivors(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` in ``decisions_df``, which holds each row's ``doc`` key and its ``keeper``'s key.

    A keeper may be marked as dropped in favour of a duplicate with the same key, in which case one copy is retained.
    Almost none of the other retained rows are shuffled.
    """
    is_self_duplicate = (col("doc") == col("keeper")).alias("is_twin")
    dropped_df = saved(
        decisions_df.filter(~col("kept")).select("doc", is_self_duplicate).distinct()
    )
    joined_df = bloom_filtered_join(
        wrap_rows(docs, doc=row_key()), dropped_df, "doc", "left"
    )
    retained_df = joined_df.filter(col("is_twin").isNull())
    if not dropped_df.filter("is_twin").isEmpty():
        retained_df = retained_df.union(
            joined_df.filter("is_twin")
            .dropDuplicates(["doc"])
            .select(*retained_df.columns)
        )
    return retained_df.select("row.*")


def salt_count(df: DataFrame) -> int:
    """Return the number of salts per hot key: enough for hashing to spread them evenly over the shuffle partitions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_keys(df: DataFrame, key: str) -> list[int]:
    key_counts_df = (
        skew.sample_rows(df.select(key))
        .groupBy(xxhash64(key).alias("hash"))
        .agg(count("*").alias("seen"))
    )
    return [row.hash for row in skew.collect_hot_keys(key_counts_df)]


def _join_with_salting(
    hot_key_hashes: list[int], df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    if not hot_key_hashes:
        return df.join(lookup_df, key, how)
    num_salts = when(xxhash64(key).isin(hot_key_hashes), salt_count(df)).otherwise(1)
    # Salt by row content and partition ID, which, unlike row position, are stable across task retries.
    row_content = when(num_salts > 1, struct("*").cast("string"))
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(row_content, spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _is_broadcastable(lookup_df: DataFrame) -> bool:
    return lookup_df.count() <= frames.MOST_BROADCAST_ROWS
