"""Exact deduplication with two passes and a Bloom filter, in built-in functions only.

The first pass builds a filter of the hashes that may be repeated. In the second, rows that the filter doesn't
know pass straight through, and only the others are shuffled and compared by their whole SHA-256.

Texts are equal if they are identical without their ASCII white space, so null, empty and blank texts are all
equal. Of equal texts the longest original stays; then the smallest ``doc_id``, null last; then any one row.
Extra columns play no part, and an empty table gives no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from shelftally.llm.bloom import BloomFilter
from shelftally.llm.columns import row_key, text_or_empty
from shelftally.llm.joins import attach, filter_survivors
from shelftally.sources.files import saved


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Reads the texts once.

    Exactly one row of a group is ``kept``, even if that row is repeated.
    """
    suspects, singles = _select_survivors(docs)
    keep_id = col("keeper.doc_id").alias("keep_id")
    digest = lower(F.hex("hash")).alias("text_sha256")
    return suspects.unionByName(singles).select(
        "doc.doc_id", keep_id, "group_size", "kept", digest
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The one row that stays of each text. Each text is normalised and digested once."""
    suspects, _ = _select_survivors(docs)
    return filter_survivors(docs, suspects)


def _select_survivors(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may be repeated and those that aren't, each with its ``keeper``, ``group_size`` and ``kept``."""
    hashed = docs.select(
        row_key().alias("doc"),
        length(text_or_empty()).alias("length"),
        _text_hash().alias("hash"),
    )
    rows = saved(hashed.withColumn("row_id", monotonically_increasing_id()))
    suspects, singles = BloomFilter.of_repeated_keys(rows, "hash").split(rows, "hash")

    claim = struct(-col("length"), col("doc.doc_id").isNull(), "doc", "row_id")
    groups = saved(
        suspects.groupBy("hash").agg(
            F.min(claim).alias("best"), count("*").alias("group_size")
        )
    )
    grouped = attach(suspects, groups, "hash")
    alone = singles.withColumns({"best": claim, "group_size": lit(1)})
    verdict = {"keeper": col("best.doc"), "kept": col("best.row_id") == col("row_id")}
    return grouped.withColumns(verdict), alone.withColumns(verdict)


def _text_hash() -> Column:
    return unhex(sha2(regexp_replace(text_or_empty(), r"\s+", ""), 256))
