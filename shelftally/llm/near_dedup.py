"""Cluster near-duplicate documents using Order MinHash candidates verified by banded alignment.

A cluster (``class`` in column names) is a connected component of similar texts, as defined by ``OrderMinHash``. Texts
with identical words, including all empty texts, are deduplicated first. The rest are bucketed by sketch key:

1. Every text is aligned with the most central text of each of its buckets. This resolves most buckets with one
   alignment per member.
2. A bucket whose other members still span several clusters may contain undiscovered edges. Similar texts must share
   one of their rarest shingles (prefix filtering), so only texts from different clusters that share such a shingle
   are aligned, a few candidates at a time.

Each pair is aligned at most once, and only after a finer sketch has shown that its passages are in roughly the same
order. Buckets are never truncated, collected into a single task or expanded into all pairs. The number of sketch
comparisons is quadratic only when many texts share their rarest shingles without being similar to each other.

The row with the smallest ``doc_id`` in each cluster is kept, nulls last. If it has duplicates, only one copy is kept.
Extra columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shelftally.llm.columns import row_key, text_or_empty
from shelftally.llm.components import connected_components
from shelftally.llm.joins import (
    Materializer,
    attach,
    bloom_filtered_join,
    salted_join,
    scratch_tables,
    filter_survivors,
)
from shelftally.llm.order_minhash import (
    OrderMinHash,
    hash_word_sequences,
    tokenize_with_hashes,
)
from shelftally.llm.tasks import slice_batches, map_batches, map_texts
from shelftally.sources.files import saved

# Each rare shingle's posting list is hash-partitioned. A text first probes FIRST_REACH partitions, and that limit
# is multiplied by REACH_GROWTH_FACTOR for each round the text remains outside the list's largest cluster.
HOLDERS_PER_PART = 32
FIRST_REACH = 8
REACH_GROWTH_FACTOR = 32

_WORD_HASH_DTYPE = np.dtype("<u4")


def near_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the surviving row's id), ``class_size`` and ``kept`` for every row."""
    doc_id = col("doc.doc_id").alias("doc_id")
    class_id = col("keeper.doc_id").alias("class_id")
    return _select_survivors(docs, method).select(
        doc_id, class_id, "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Very few of the surviving texts are shuffled."""
    return filter_survivors(docs, _select_survivors(docs, method))


def _select_survivors(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's ``doc`` key, its cluster's survivor (``keeper``), ``class_size`` and ``kept`` flag."""
    docs = docs.select(row_key().alias("doc"), text_or_empty().alias("text"))
    rows = saved(
        _compute_sketches(docs, method).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc", "row_id")
    with scratch_tables() as store:
        representative = F.min(struct(sort_key.alias("claim"), "size", "keys")).alias(
            "first"
        )
        deduplicated = rows.groupBy("fingerprint").agg(
            representative, count("*").alias("copies")
        )
        texts = store(
            deduplicated.select(
                "fingerprint",
                "copies",
                "first.*",
                col("first.claim.row_id").alias("node"),
            )
        )
        clusters = _cluster_texts(docs, texts, method, store)

        clustered = _with_cluster_id(texts, clusters, "node", "class").select(
            "fingerprint", "class", "claim", "copies"
        )
        cluster_stats = clustered.groupBy("class").agg(
            F.min("claim").alias("best"), F.sum("copies").alias("class_size")
        )
        duplicates = attach(
            clustered, store(cluster_stats.filter(col("class_size") > 1)), "class"
        )
        duplicates = saved(duplicates.select("fingerprint", "best", "class_size"))
    return attach(
        rows.select("doc", "row_id", "fingerprint"), duplicates, "fingerprint", "left"
    ).select(
        "doc",
        coalesce("best.doc", "doc").alias("keeper"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(col("best.row_id") == col("row_id"), lit(True)).alias("kept"),
    )


def _cluster_texts(
    docs: DataFrame, texts: DataFrame, method: OrderMinHash, store: Materializer
) -> DataFrame:
    """Compute the connected components of the distinct texts over all verified edges."""
    star_edges = store(_build_bucket_star_edges(texts, store))
    candidate_nodes = star_edges.select(
        explode(array("node", "centre.node")).alias("node")
    ).distinct()
    candidate_docs = store(
        texts.join(candidate_nodes, "node").select("claim.doc", "node")
    )
    words = store(
        _words(
            bloom_filtered_join(docs, candidate_docs, "doc").select("node", "text"),
            method,
        ).dropDuplicates(["node"])
    )

    size_filter = method.is_enough(
        least("size", "centre.size"), col("size"), col("centre.size")
    )
    checked_pairs = _prefilter_pairs(
        star_edges.filter(size_filter)
        .select(*_canonical_pair("centre.node"))
        .distinct(),
        words,
        method,
        store,
    )
    clusters = connected_components(_verified(checked_pairs, words, method), store)

    bucket_members = _with_cluster_id(
        star_edges.select("bucket", "node"), clusters, "node", "class"
    )
    mixed_buckets = store(
        bucket_members.groupBy("bucket")
        .agg(_has_multiple_clusters())
        .filter("is_mixed")
        .select("bucket")
    )
    unresolved_nodes = store(
        attach(bucket_members, mixed_buckets, "bucket")
        .select("node", "class")
        .distinct()
    )
    postings = store(
        _build_rare_shingle_postings(
            attach(words.drop("screen"), unresolved_nodes, "node"), method, store
        )
    )
    probe_start, probe_end = 0, FIRST_REACH
    while not (
        probes := _postings_outside_anchor_cluster(
            postings.filter(col("parts") > probe_start), clusters
        )
    ).isEmpty():
        targets = _with_cluster_id(
            postings.filter(col("parts") > probe_start), clusters, "node", "class"
        )
        new_pairs = _generate_candidate_pairs(
            probes, targets, probe_start, probe_end, method
        ).join(checked_pairs, ["node", "other"], "left_anti")
        pairs = _prefilter_pairs(new_pairs, words, method, store)
        edges = store(_verified(pairs, words, method))
        checked_pairs = checked_pairs.union(pairs)
        if not edges.isEmpty():
            clusters = connected_components(clusters.union(edges), store)
        probe_start = probe_end
        probe_end = probe_end * REACH_GROWTH_FACTOR
    return clusters


def _build_bucket_star_edges(texts: DataFrame, store: Materializer) -> DataFrame:
    """Pair each bucket member with the bucket's ``centre``, the member with the largest total bucket size."""
    entries = texts.select(
        "node", "size", "claim.doc.text_hash", explode("keys").alias("bucket")
    )
    shared_buckets = store(entries.groupBy("bucket").count().filter(col("count") > 1))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        bloom_filtered_join(entries, shared_buckets, "bucket").withColumn(
            "company", total_bucket_size
        )
    )
    centre = F.max(struct("company", "text_hash", "node", "size")).alias("centre")
    star_edges = attach(
        members.select("bucket", "node", "size"),
        store(members.groupBy("bucket").agg(centre)),
        "bucket",
    )
    return star_edges.filter(col("node") != col("centre.node"))


def _build_rare_shingle_postings(
    words: DataFrame, method: OrderMinHash, store: Materializer
) -> DataFrame:
    """Index each text by the shingles that could be the rarest it shares with a similar text in another cluster.

    ``at_most`` is the upper bound on a text's overlap if that shingle is the rarest one shared. A shingle's
    ``anchor`` is a text from the most frequent cluster in its posting list.
    """
    shingles = store(_compute_shingles(words, method)).select(
        "node", "class", "size", explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("texts"), _has_multiple_clusters()
    )
    cross_cluster = attach(
        shingles,
        store(doc_frequencies.filter("is_mixed").select("shingle", "texts")),
        "shingle",
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("texts"), "shingle")
    ranked = cross_cluster.withColumn("at_most", row_number().over(by_frequency_desc))
    postings = store(
        ranked.filter(method.is_enough(col("at_most"), col("size"), col("at_most")))
    )

    anchor = F.max(struct("count", "class"))["class"].alias("anchor")
    num_partitions = ceil(F.sum("count") / HOLDERS_PER_PART).alias("parts")
    shingle_stats = (
        postings.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(anchor, num_partitions, _has_multiple_clusters())
    )
    shingle_stats = store(shingle_stats.filter("is_mixed").drop("is_mixed"))
    return attach(
        postings.select("shingle", "node", "size", "at_most"), shingle_stats, "shingle"
    )


def _postings_outside_anchor_cluster(
    postings: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the postings outside their shingle's anchor cluster. Every undiscovered edge has one as an endpoint."""
    clustered = _with_cluster_id(
        _with_cluster_id(postings, clusters, "node", "class"),
        clusters,
        "anchor",
        "anchor_class",
    )
    return clustered.filter(col("class") != col("anchor_class"))


def _generate_candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    probe_start: int,
    probe_end: int,
    method: OrderMinHash,
) -> DataFrame:
    """Generate candidate pairs by probing posting list partitions at offsets in ``[probe_start, probe_end)``."""
    partition_id = pmod(xxhash64("node"), col("parts"))
    offsets = sequence(
        lit(probe_start).cast("long"), least(lit(probe_end), col("parts")) - 1
    )
    exploded_probes = probes.withColumn("step", explode(offsets)).withColumn(
        "part", (partition_id + col("step")) % col("parts")
    )
    targets = targets.select(
        "shingle",
        partition_id.alias("part"),
        struct("node", "class", "size", "at_most").alias("host"),
    )
    could_match = method.is_enough(
        least("at_most", "host.at_most"), col("size"), col("host.size")
    )
    pairs = exploded_probes.join(targets, ["shingle", "part"]).filter(
        (col("class") != col("host.class")) & could_match
    )
    return pairs.select(*_canonical_pair("host.node")).distinct()


def _canonical_pair(other_column: str) -> tuple[Column, Column]:
    """Order ``node`` and ``other_column`` so that both directions of a pair produce the same key."""
    return least("node", other_column).alias("node"), greatest(
        "node", other_column
    ).alias("other")


def _prefilter_pairs(
    pairs: DataFrame, words: DataFrame, method: OrderMinHash, store: Materializer
) -> DataFrame:
    """Materialize the pairs that pass the finer sketch comparison. A pair also passes if either sketch is null."""
    num_shared_keys = array_size(array_intersect("screen", "other_screen"))
    with_sketches = _join_pair_values(store(pairs), words, "screen")
    return store(
        with_sketches.filter(
            coalesce(num_shared_keys >= method.least_screen_keys, lit(True))
        ).select("node", "other")
    )


def _join_pair_values(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    values = texts.select("node", column)
    return salted_join(
        salted_join(pairs, values, "node"),
        values.toDF("other", f"other_{column}"),
        "other",
    )


def _with_cluster_id(
    rows: DataFrame, clusters: DataFrame, node_column: str, name: str
) -> DataFrame:
    return attach(
        rows, clusters.toDF(node_column, name), node_column, "left"
    ).withColumn(name, coalesce(name, node_column))


def _has_multiple_clusters() -> Column:
    return (F.min("class") != F.max("class")).alias("is_mixed")


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: list[str]) -> list[list]:
        rows = []
        for words, normalized_text in tokenize_with_hashes(texts):
            shingles = method.labelled_shingles(words.astype(_WORD_HASH_DTYPE))
            # A text shorter than one shingle can only match exact duplicates, which the fingerprint already covers.
            keys = method.keys(shingles) if len(words) >= method.shingle_words else []
            rows.append(
                (blake2b(normalized_text, digest_size=16).digest(), len(shingles), keys)
            )
        return list(map(list, zip(*rows)))

    return map_texts(
        docs, sketch_batch, "fingerprint binary, size long, keys array<long>"
    )


def _words(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def encode_batch(texts: list[str]) -> list[list]:
        sequences = [
            words.astype(_WORD_HASH_DTYPE) for words in hash_word_sequences(texts)
        ]
        return [
            [words.tobytes() for words in sequences],
            list(map(method.screen_keys, sequences)),
        ]

    return map_texts(docs, encode_batch, "words binary, screen array<int>")


def _compute_shingles(words: DataFrame, method: OrderMinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "words"):
            shingles = [
                method.labelled_shingles(words).view(np.int64)
                for words in _decode_word_hashes(batch["words"])
            ]
            yield [batch["node"], batch["class"], list(map(len, shingles)), shingles]

    return map_batches(
        words, shingle_batches, "node long, class long, size long, shingles array<long>"
    )


def _verified(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose texts pass the alignment check."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            is_similar = map(
                method.are_similar,
                _decode_word_hashes(batch["words"]),
                _decode_word_hashes(batch["other_words"]),
            )
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            ).columns

    return map_batches(
        _join_pair_values(pairs, words, "words"),
        verify_batches,
        "node long, other long",
    )


def _decode_word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), _WORD_HASH_DTYPE) for value in column)
