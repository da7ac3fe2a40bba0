"""Replay a stored feed through a streaming job to backfill its tables or test checkpoint recovery."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelftally.session import run_concurrently
from shelftally.sources.files import rename, short_lived_folder

NUM_REPLAY_BATCHES = 3


def split_by_range(
    df: DataFrame, column_name: str, num_splits: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive ranges of roughly equal size on a numeric column, which must not contain nulls."""
    (boundaries,) = df.agg(
        percentile_approx(
            column_name, [i / num_splits for i in range(1, num_splits)], 100
        )
    ).first()
    if not boundaries:
        return [df]
    split_col = col(column_name)
    inner_ranges = [
        (split_col >= start) & (split_col < end) for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            split_col < boundaries[0],
            *inner_ranges,
            split_col >= boundaries[-1],
        )
    ]


def split_by_key(
    df: DataFrame, keys: Sequence[str], num_splits: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows by key hash, so that rows with the same key stay together."""
    return [
        df.filter(pmod(xxhash64(*keys), lit(num_splits)) == i)
        for i in range(num_splits)
    ]


def replay(
    batches: Sequence[DataFrame], start_query: Callable[[str], StreamingQuery]
) -> None:
    """Add batches to a temporary feed directory one at a time, running ``start_query(feed)`` after each.

    Each run resumes from the query's checkpoint and finishes before the next batch is added.
    """
    spark = batches[0].sparkSession
    pending_batches = {f"delivery-{i}": df for i, df in enumerate(batches)}
    with short_lived_folder(spark, "replay") as temp_dir:
        run_concurrently(
            spark,
            {
                name: partial(df.write.parquet, f"{temp_dir}/{name}")
                for name, df in pending_batches.items()
            },
        )
        for name in pending_batches:
            rename(spark, f"{temp_dir}/{name}", f"{temp_dir}/feed/{name}")
            start_query(f"{temp_dir}/feed").awaitTermination()
