"""Pack documents into training sequences that each contain the sources in target proportions.

Each source is a queue of tokens in input order, and deficit round-robin fills the sequences from these queues. Texts
are tokenized once and materialized. Only per-partition token counts are then shuffled, to compute each document's
offset in its queue. Partitioning the same rows differently therefore produces a different, equally valid layout.

Every token belongs to exactly one piece, and only the last sequence is padded. A null or empty text is encoded as just
the end token, a null source is treated as a separate source, and duplicate rows are packed once per occurrence.
Extra columns are ignored, and empty input produces empty output.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelftally.llm.columns import (
    array_literal,
    index_in_list,
    value_key,
    text_or_empty,
)
from shelftally.llm.joins import attach, scratch_tables
from shelftally.llm.round_robin import RoundRobin, Schedule, SharedQueue
from shelftally.llm.tasks import (
    to_binary_array,
    slice_batches,
    sizes_to_offsets,
    map_batches,
    to_strings,
)
from shelftally.llm.tokens import encoder
from shelftally.sources.files import saved

# Broadcast the start offsets for up to this many (partition, source) pairs, which avoids shuffling the tokens.
MOST_BROADCAST_STARTS = 1 << 21

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 3 << 20
_NUM_BUCKETS = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    least_piece: int = 64,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, returning one row per document piece.

    The columns are ``doc_id``, ``source``, ``start`` and ``length`` in the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.

    ``weights`` are the target proportions. When a source is exhausted, its share is redistributed to the others, and
    sources without a weight are packed last. By default each source's target is its share of all tokens; a source
    whose quota is then below ``least_piece`` tokens per window is deferred until its deficit reaches that size.
    Regardless of the number of sources, the piece count is at most the document count plus about
    ``window / least_piece`` per sequence.
    """
    if least_piece < 1:
        raise ValueError("a piece has at least one token")
    if weights is not None and (
        len(weights) > window or any(not weight >= 0 for weight in weights.values())
    ):
        raise ValueError(
            "weights must not be negative, and a window needs a token for each of them"
        )
    texts = docs.select(
        "doc_id", col("source").cast("string"), text_or_empty().alias("text")
    )
    tokenized = saved(
        _tokenize_with_offsets(
            texts.withColumn("key", value_key(col("source"))), tokenizer, end_id
        )
    )
    with scratch_tables() as store:
        partition_totals = store(
            tokenized.groupBy("part", "key", "source").agg(
                F.sum("doc_tokens").alias("tokens")
            )
        )
        sources = store(
            partition_totals.groupBy("key", "source").agg(
                F.sum("tokens").alias("tokens")
            )
        )
        dedicated_sources = (
            _find_large_sources(sources, least_piece / window)
            if weights is None
            else list(weights)
        )
        sources = sources.select(
            "key",
            "tokens",
            index_in_list(col("source"), dedicated_sources).alias("queue"),
        )
        queue_totals = dict(sources.groupBy("queue").agg(F.sum("tokens")).collect())
        start_offsets = saved(
            attach(
                _compute_partition_offsets(partition_totals),
                store(_assign_source_queues(sources, len(dedicated_sources))),
                "key",
            )
        )
    if start_offsets.count() <= MOST_BROADCAST_STARTS:
        start_offsets = broadcast(start_offsets)

    queue_sizes = [
        queue_totals.get(queue, 0) for queue in range(len(dedicated_sources) + 1)
    ]
    schedule = RoundRobin.plan(
        queue_sizes, queue_sizes if weights is None else [*weights.values(), 0], window
    )
    positioned_docs = tokenized.join(start_offsets, ["part", "key"]).withColumn(
        "position", col("earlier") + col("before")
    )
    return _split_into_pieces(
        positioned_docs,
        SharedQueue(schedule, len(dedicated_sources), queue_sizes[-1], least_piece),
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = call_function(
        "rpad",
        concatenated,
        lit(window * _TOKEN_ID_DTYPE.itemsize),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenize_with_offsets(texts: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize each text, adding its partition id (``part``) and its per-source token offset there (``before``)."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        token_encoder = encoder(tokenizer)
        running_totals = Counter()
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            ids = token_encoder.encode(to_strings(batch["text"]), end_id)
            token_counts = (
                pc.binary_length(ids).to_numpy() // token_encoder.id_type.itemsize
            )
            offsets = []
            for key, count in zip(batch["key"].to_pylist(), token_counts.tolist()):
                offsets.append(running_totals[key])
                running_totals[key] += count
            yield [*batch.drop_columns("text").columns, token_counts, offsets, ids]

    schema = StructType(
        [
            *texts.drop("text").schema,
            *StructType.fromDDL("doc_tokens long, before long, ids binary"),
        ]
    )
    return map_batches(texts, tokenize_batches, schema).withColumn(
        "part", spark_partition_id()
    )


def _find_large_sources(sources: DataFrame, min_share: float) -> list[str | None]:
    """Return the sources with at least ``min_share`` of all tokens, which bounds their count. The rest share a queue."""
    total_tokens = sources.agg(F.sum("tokens")).first()[0] or 0
    large_sources = sources.filter(col("tokens") >= total_tokens * min_share).collect()
    return [
        row.source
        for row in sorted(large_sources, key=lambda row: (-row.tokens, row.key))
    ]


def _compute_partition_offsets(partition_totals: DataFrame) -> DataFrame:
    """For each source and partition, compute the source's token count in preceding partitions (``earlier``)."""
    offset = F.sum("tokens").over(Window.partitionBy("key").orderBy("part")) - col(
        "tokens"
    )
    return partition_totals.select("part", "key", offset.alias("earlier"))


def _assign_source_queues(sources: DataFrame, shared_queue_id: int) -> DataFrame:
    """Return each source's ``queue`` and, for the shared queue, its token range from ``low`` to ``high``.

    The running sum is computed per hash bucket to avoid sorting all sources in a single task.
    """
    shared_tokens = when(col("queue") == shared_queue_id, col("tokens")).otherwise(0)
    bucketed = sources.withColumns(
        {"tokens": shared_tokens, "bucket": pmod(F.hash("key"), lit(_NUM_BUCKETS))}
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").agg(F.sum("tokens")).collect())
    bucket_offsets = array_literal(
        sizes_to_offsets(
            [bucket_sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)]
        ).tolist(),
        "array<long>",
    )
    end_offset = bucket_offsets[col("bucket")] + F.sum("tokens").over(
        Window.partitionBy("bucket").orderBy("key")
    )
    return bucketed.select(
        "key",
        "queue",
        (end_offset - col("tokens")).alias("low"),
        end_offset.alias("high"),
    )


def _split_into_pieces(
    positioned_docs: DataFrame, shared_queue: SharedQueue
) -> DataFrame:
    def split_batch(
        batch: pa.RecordBatch, schedule: Schedule, queues: np.ndarray
    ) -> list:
        token_counts = batch["doc_tokens"].to_numpy()
        pieces = schedule.cut(queues, batch["position"].to_numpy(), token_counts)
        id_bytes = b"".join(batch["ids"].to_pylist())
        ids = np.frombuffer(
            id_bytes, f"<u{len(id_bytes) // token_counts.sum()}"
        ).astype(_TOKEN_ID_DTYPE)
        # Pieces are in token order, so their ids are consecutive slices of a single buffer.
        piece_ids = to_binary_array(ids, pieces.length).cast(pa.binary())
        doc_columns = batch.select(["doc_id", "source"]).take(pieces.span).columns
        return [
            *doc_columns,
            pieces.start,
            pieces.length,
            token_counts[pieces.span],
            pieces.window,
            pieces.offset,
            piece_ids,
        ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            is_shared = batch["queue"].to_numpy() == shared_queue.queue
            if len(dedicated_rows := batch.filter(~is_shared)):
                yield split_batch(
                    dedicated_rows,
                    shared_queue.turns,
                    dedicated_rows["queue"].to_numpy(),
                )
            if len(shared_rows := batch.filter(is_shared)):
                yield split_batch(
                    shared_rows,
                    shared_queue,
                    np.column_stack([shared_rows["low"], shared_rows["high"]]),
                )

    rows = positioned_docs.select(
        "doc_id", "source", "queue", "low", "high", "position", "doc_tokens", "ids"
    )
    piece_ddl = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(
        rows,
        split_batches,
        StructType([*rows.schema[:2], *StructType.fromDDL(piece_ddl)]),
    )
