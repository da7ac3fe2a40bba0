"""A blocked Bloom filter that is built and probed using only built-in Spark functions.

The filter is a table of bitmap pages. All bits for a key are on the same page, so a lookup is a single broadcast join.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    explode_outer,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    substring,
    transform,
    xxhash64,
)

from shelftally.sources.files import saved

# Pages are broadcast, so cap their total size at 256 MiB. Beyond that, more keys raise the false positive rate.
MOST_PAGES = 1 << 16

_PAGE_BITS = 1 << 15
_NUM_PROBES = 3
_BITS_PER_SET_BIT = 16
_COUNTERS_PER_ROW = 4096
_MAX_COUNTERS = 1 << 62


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but never false negatives."""

    pages: DataFrame
    page_count: int
    counters: int = _MAX_COUNTERS

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from all keys in a materialized DataFrame."""
        return cls._of_counters(
            rows.select(_counter_index(key, _MAX_COUNTERS)), _MAX_COUNTERS
        )

    @classmethod
    def of_repeated_keys(cls, rows: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the keys that occur more than once in a materialized DataFrame.

        Each task builds a local counting filter whose counters saturate at two. It is too large to store densely, so it
        is shuffled as one list of counter indices per shard. The shards are merged, and counters seen at least twice
        set the filter's bits. A hot key contributes at most two rows per task to the merge.
        """
        num_counters = _COUNTERS_PER_ROW * max(rows.count(), 1)
        shard = col("counter") % (
            4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        task_counters = rows.select(
            _counter_index(key, num_counters), spark_partition_id().alias("task")
        ).withColumn("shard", shard)
        counter_lists = task_counters.groupBy("task", "shard").agg(
            sort_array(collect_list("counter")).alias("seen")
        )
        capped_counters = F.filter(
            "seen", lambda counter, index: ~counter.eqNullSafe(get("seen", index - 2))
        )
        shuffled = counter_lists.select(
            "shard", capped_counters.alias("seen")
        ).repartition("shard")
        counts = (
            shuffled.select("shard", explode_outer("seen").alias("counter"))
            .groupBy("shard", "counter")
            .count()
        )
        return cls._of_counters(
            saved(counts.filter(col("count") > 1).select("counter")), num_counters
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those whose key is not, without a shuffle."""
        flagged = self.marked(rows, key, "_found")
        return flagged.filter(col("_found")).drop("_found"), flagged.filter(
            ~col("_found")
        ).drop("_found")

    def marked(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key may be in the filter, without a shuffle."""
        counter = _counter_index(key, self.counters)
        joined = rows.join(
            broadcast(self.pages),
            _page(counter, self.page_count) == col("_page"),
            "left",
        )
        might_contain = coalesce(
            reduce(and_, map(_is_bit_set, _probe_bit_positions(counter))), lit(False)
        )
        return joined.select(*rows.columns, might_contain.alias(name))

    @classmethod
    def _of_counters(
        cls, counter_indices: DataFrame, num_counters: int
    ) -> "BloomFilter":
        page_count = min(
            counter_indices.count() * _NUM_PROBES * _BITS_PER_SET_BIT // _PAGE_BITS + 1,
            MOST_PAGES,
        )
        counter = col("counter")
        bits = counter_indices.select(
            _page(counter, page_count).alias("_page"),
            explode(array(*_probe_bit_positions(counter))).alias("bit"),
        )
        bitmaps = bits.groupBy("_page").agg(bitmap_construct_agg("bit").alias("bitmap"))
        return cls(
            saved(
                bitmaps.select("_page", _bitmap_to_words(col("bitmap")).alias("_words"))
            ),
            page_count,
            num_counters,
        )


def _counter_index(key: str, num_counters: int) -> Column:
    """Hash a key to a counter index, which determines its page and bit positions."""
    return pmod(xxhash64(key), lit(num_counters)).alias("counter")


def _page(counter: Column, page_count: int) -> Column:
    return pmod(xxhash64(counter), lit(page_count))


def _probe_bit_positions(counter: Column) -> list[Column]:
    return [
        pmod(xxhash64(counter, lit(probe)), lit(_PAGE_BITS))
        for probe in range(_NUM_PROBES)
    ]


def _bitmap_to_words(bitmap: Column) -> Column:
    """Convert a bitmap to big-endian 64-bit words. Spark reads arrays in place but copies binary values on each use."""
    byte_positions = sequence(lit(1), lit(_PAGE_BITS // 8), lit(8))
    return transform(
        byte_positions,
        lambda start: conv(F.hex(substring(bitmap, start, lit(8))), 16, -10).cast(
            "long"
        ),
    )


def _is_bit_set(bit: Column) -> Column:
    bit_offset = (bit % 64).bitwiseXOR(56).cast("int")
    return getbit(col("_words")[shiftright(bit, 6)], bit_offset) == 1
