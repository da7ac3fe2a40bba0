"""Coarse topic clustering for an unlabelled corpus, using k-means on hashed bag-of-words vectors.

Each vector is first adjusted by subtracting its language's shift (the language mean minus the global mean); otherwise
the clusters would only separate languages. Hashed word counts are materialized once per document, and every mean is
then computed as a Spark aggregation over all documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shelftally.llm.columns import array_literal, text_or_empty
from shelftally.llm.joins import Materializer, attach, salted_join, scratch_tables
from shelftally.llm.tasks import slice_batches, map_batches, map_texts, make_text_udf
from shelftally.llm.tokens import encoder
from shelftally.llm.words import DIGIT, LETTER, Words
from shelftally.sources.files import saved

# Shifts for this many of the most frequent languages are shipped with every task. The rest are joined to the rows.
MOST_SENT_SHIFTS = 256

_DIMENSION_BITS = 9
_DIMENSIONS = 1 << _DIMENSION_BITS
_MIN_WORD_LENGTH = 5
_MAX_ITERATIONS = 20
_BLOCK_BYTES = 1 << 17
_SUM_BATCH_SIZE = 1024
_TEXT_STATS_SCHEMA = "struct<nearness: array<float>, words: long, tokens: long>"

# K-means stops once the mean squared centroid displacement falls below this. Text vectors have unit norm.
_CONVERGENCE_TOLERANCE = 1e-4

# Vectors are summed in fixed point at this scale so that the sums don't depend on row order.
_FIXED_POINT_SCALE = 1 << 24

Vectorizer = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids in the hashed feature space, and each language's bias towards them (``leanings``)."""

    centres: np.ndarray
    leanings: DataFrame

    def assign(self, rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
        """Add the nearest ``topic`` (lowest index on ties) and a ``words`` count to rows with ``text`` and ``lang``.

        Also adds ``tokens``: the packed token count including EOS, or the word count if no ``tokenizer`` is given.
        """
        centres = self.centres

        def compute_text_stats(texts: list[str]) -> pa.StructArray:
            words = Words(texts, LETTER | DIGIT)
            similarity = _to_list_array(
                _compute_similarity(
                    _counts_to_vectors(_count_hashed_words(words)), centres
                )
            )
            token_counts = (
                words.counts if tokenizer is None else encoder(tokenizer).count(texts)
            )
            return pa.StructArray.from_arrays(
                [similarity, words.counts, token_counts],
                ["nearness", "words", "tokens"],
            )

        text_stats = make_text_udf(
            rows.sparkSession, compute_text_stats, _TEXT_STATS_SCHEMA
        )(text_or_empty())
        keyed_df = rows.withColumns({"_about": text_stats, "_lang": xxhash64("lang")})
        similarity = coalesce(
            zip_with("_about.nearness", "_leaning", lambda score, bias: score - bias),
            "_about.nearness",
        )
        topic = (array_position(similarity, array_max(similarity)) - 1).cast("int")
        joined_df = attach(
            keyed_df, self.leanings.toDF("_lang", "_leaning"), "_lang", "left"
        )
        count_columns = {name: col("_about")[name] for name in ("words", "tokens")}
        return joined_df.withColumns({"topic": topic, **count_columns}).drop(
            "_about", "_lang", "_leaning"
        )


def fit_topic_model(
    docs: DataFrame, count: int = 8, sample_size: int = 4_000
) -> TopicModel:
    """Cluster all documents, seeding the centroids from the ``sample_size`` distinct texts with the lowest hashes."""
    text = text_or_empty().alias("text")
    lang = xxhash64("lang").alias("lang")
    texts_df = docs.select(xxhash64(text, lang).alias("place"), lang, text)
    with scratch_tables() as store:
        counts_df = store(map_texts(texts_df, _pack_counts, "counts binary"))
        hash_cutoff = (
            counts_df.select("place")
            .distinct()
            .orderBy("place")
            .limit(sample_size)
            .agg(F.max("place"))
            .first()[0]
        )
        if hash_cutoff is None:
            empty_df = docs.sparkSession.createDataFrame(
                [], "lang long, leaning array<float>"
            )
            return TopicModel(np.zeros((1, _DIMENSIONS), np.float32), empty_df)

        shifts_df = store(_compute_language_shifts(counts_df, store))
        counts_df, vectorize = _attach_shifts(counts_df, shifts_df, store)
        sample = (
            counts_df.filter(col("place") <= hash_cutoff)
            .distinct()
            .toArrow()
            .sort_by("place")
        )
        centres = _init_centroids(
            np.concatenate(list(map(vectorize, sample.to_batches()))), count
        )
        for _ in range(_MAX_ITERATIONS):
            prev_centres, centres = centres, _compute_cluster_means(
                counts_df, vectorize, centres
            )
            if (
                prev_centres.shape == centres.shape
                and ((prev_centres - centres) ** 2).sum(axis=1).mean()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return TopicModel(centres, saved(_compute_language_biases(shifts_df, centres)))


def _compute_language_shifts(rows: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``lang`` with its row count (``texts``) and its mean vector minus the global mean (``shift``)."""
    sums_df = store(
        _sum_vectors_by_group(
            rows,
            lambda batch: _unpack_vectors(batch["counts"]),
            lambda batch, _: batch["lang"].to_numpy(),
        )
    )
    (global_mean,) = _collect_group_means(
        sums_df.groupBy(lit(0).alias("group"), "entry").agg(
            F.sum("total").alias("total")
        )
    )
    totals_df = sums_df.groupBy("group").agg(
        sort_array(collect_list(struct("entry", "total")))["total"].alias("totals")
    )
    text_count = col("totals")[_DIMENSIONS]
    global_mean_col = array_literal(global_mean.tolist(), "array<double>")
    shift = zip_with(
        F.slice("totals", 1, _DIMENSIONS),
        global_mean_col,
        lambda total, mean: total / text_count / _FIXED_POINT_SCALE - mean,
    )
    return totals_df.select("group", text_count, shift.cast("array<float>")).toDF(
        "lang", "texts", "shift"
    )


def _attach_shifts(
    rows: DataFrame, shifts_df: DataFrame, store: Materializer
) -> tuple[DataFrame, Vectorizer]:
    """Return the rows, joined to any rare languages' shifts, and a function mapping a batch to shifted vectors."""
    top_shifts = (
        shifts_df.orderBy(desc("texts"), "lang").limit(MOST_SENT_SHIFTS).toArrow()
    )
    top_languages = top_shifts["lang"].combine_chunks()
    shift_matrix = _to_matrix(top_shifts["shift"].combine_chunks())
    if len(top_shifts) == MOST_SENT_SHIFTS:
        rare_shifts_df = shifts_df.filter(
            ~col("lang").isin(top_languages.to_pylist())
        ).drop("texts")
        rows = store(salted_join(rows, rare_shifts_df, "lang", "left"))

    def vectorize(batch: pa.RecordBatch) -> np.ndarray:
        lang_indices = (
            pc.index_in(batch["lang"], top_languages).fill_null(-1).to_numpy()
        )
        row_shifts = shift_matrix[lang_indices]
        if (lang_indices < 0).any():
            row_shifts[lang_indices < 0] = _to_matrix(batch["shift"])
        return _unpack_vectors(batch["counts"]) - row_shifts

    return rows, vectorize


def _compute_language_biases(shifts_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Compute how much each language's shift alone contributes to its texts' similarity to each centroid."""

    def project_shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["lang"],
                _to_list_array(
                    np.einsum("ld,cd->lc", _to_matrix(batch["shift"]), centres)
                ),
            ]

    return map_batches(shifts_df, project_shifts, "lang long, leaning array<float>")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, _DIMENSIONS)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _init_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    assignments = np.arange(len(vectors)) % count
    for _ in range(_MAX_ITERATIONS):
        centres = np.array(
            [
                vectors[assignments == topic].mean(axis=0)
                for topic in np.unique(assignments)
            ]
        )
        assignments = _assign_clusters(vectors, centres)
    return centres


def _compute_cluster_means(
    rows: DataFrame, vectorize: Vectorizer, centres: np.ndarray
) -> np.ndarray:
    return _collect_group_means(
        _sum_vectors_by_group(
            rows.drop("place"),
            vectorize,
            lambda _, vectors: _assign_clusters(vectors, centres),
        )
    )


def _sum_vectors_by_group(
    rows: DataFrame, vectorize: Vectorizer, assign_groups: Callable[..., np.ndarray]
) -> DataFrame:
    """Return the fixed-point ``total`` per ``group`` and dimension (``entry``). An extra entry holds the row count."""

    def flush_totals(totals: dict[int, np.ndarray]) -> Iterator[list]:
        while totals:
            group, total = totals.popitem()
            yield [np.full(len(total), group), np.arange(len(total)), total]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = {}
        for batch in slice_batches(batches, "counts", _BLOCK_BYTES):
            vectors = vectorize(batch)
            groups = assign_groups(batch, vectors)
            quantized = (vectors * _FIXED_POINT_SCALE).astype(np.int32)
            for group in np.unique(groups).tolist():
                group_vectors = quantized[groups == group]
                totals[group] = totals.get(group, 0) + np.append(
                    group_vectors.sum(axis=0, dtype=np.int64), len(group_vectors)
                )
            if len(totals) > _SUM_BATCH_SIZE:
                yield from flush_totals(totals)
        yield from flush_totals(totals)

    partial_sums_df = map_batches(
        rows, aggregate_partition, "group long, entry long, total long"
    )
    return partial_sums_df.groupBy("group", "entry").agg(F.sum("total").alias("total"))


def _collect_group_means(sums_df: DataFrame) -> np.ndarray:
    """Collect each group's mean vector to the driver, ordered by group. Intended for a small number of groups."""
    table = sums_df.toArrow().sort_by([("group", "ascending"), ("entry", "ascending")])
    totals = table["total"].to_numpy().reshape(-1, _DIMENSIONS + 1)
    return (totals[:, :-1] / totals[:, -1:] / _FIXED_POINT_SCALE).astype(np.float32)


def _assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _compute_similarity(vectors, centres).argmax(axis=1)


def _compute_similarity(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score vectors against centroids row by row, so that rounding (and hence the topic) is independent of batching."""
    return np.einsum("td,cd->tc", vectors, centres) - (centres**2).sum(axis=1) / 2


def _pack_counts(texts: list[str]) -> list[list[bytes]]:
    """Serialize each text's hashed word counts as int8 if they all fit, otherwise as int32."""
    counts = _count_hashed_words(Words(texts, LETTER | DIGIT)).astype("<i4")
    int8_counts = counts.astype("<i1")
    fits_int8 = (int8_counts == counts).all(axis=1)
    return [
        [
            (int8_counts if fits else counts)[row].tobytes()
            for row, fits in enumerate(fits_int8)
        ]
    ]


def _unpack_vectors(packed: pa.Array) -> np.ndarray:
    widths = pc.binary_length(packed).to_numpy() // _DIMENSIONS
    counts = np.empty((len(packed), _DIMENSIONS), np.float32)
    for width in np.unique(widths):
        buffer = b"".join(packed.filter(widths == width).to_numpy(zero_copy_only=False))
        counts[widths == width] = np.frombuffer(buffer, f"<i{width}").reshape(
            -1, _DIMENSIONS
        )
    return _counts_to_vectors(counts)


def _count_hashed_words(words: Words) -> np.ndarray:
    """Count each text's words of length ``_MIN_WORD_LENGTH`` or more using signed feature hashing."""
    is_long = words.lengths >= _MIN_WORD_LENGTH
    hashes = words.hashes()[is_long].view(np.int64)
    flat_indices = (
        words.texts[is_long] << _DIMENSION_BITS | hashes & (1 << _DIMENSION_BITS) - 1
    )
    counts = np.bincount(
        flat_indices, np.sign(hashes), len(words.counts) << _DIMENSION_BITS
    ).astype(np.float32)
    return counts.reshape(len(words.counts), -1)


def _counts_to_vectors(counts: np.ndarray) -> np.ndarray:
    """Apply a signed square root to the counts and L2-normalize each row."""
    return _l2_normalize(np.copysign(np.sqrt(np.abs(counts)), counts))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
