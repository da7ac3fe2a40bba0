"""Group rare spelling variants in a corpus under the frequent forms that are one edit away.

Two words are neighbours if they differ by one inserted, deleted or substituted code point. Neighbours match outside
the half in which they first differ, so the vocabulary is partitioned into blocks of words that match outside one
segment. Oversized blocks are split recursively, which bounds task size without losing pairs. Each block is sorted and
scanned by ``find_pairs_within_one_edit``, and tasks emit only a per-word summary. Every neighbour pair is found in
exactly one block.

Null and empty texts and words are ignored, words of any length are compared in full, and duplicate rows are counted
each time they occur. Extra columns have no effect, and empty input produces empty output.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    left,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shelftally.llm.bloom import BloomFilter
from shelftally.llm.columns import (
    wrap_rows,
    deterministic_uniform,
    let,
    lower_ascii,
    row_key,
    text_or_empty,
)
from shelftally.llm.joins import Materializer, attach, salted_join, scratch_tables
from shelftally.llm.sorted_scan import find_pairs_within_one_edit
from shelftally.llm.tasks import map_batches
from shelftally.operators.frames import union_by_name
from shelftally.sources.files import saved

# Blocks are split at about CROWDED_WORDS words. Tasks scan whole blocks in batches of about SCANNED_AT_ONCE words.
CROWDED_WORDS = 20_000
SCANNED_AT_ONCE = 50_000

_HOT_KEY_SAMPLE_THRESHOLD = 100
_LATIN_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z."""
    words = regexp_extract_all(
        text_or_empty(), lit(f"{_LATIN_LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, min_ratio: int = 10
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` is the number of its neighbours among those words. The most frequent neighbour, with ties broken by code
    point order, is its ``form`` if that neighbour's count, ``form_n``, is at least ``min_ratio`` times its own.
    Following ``form`` links transitively gives the ``root``, which identifies the group.
    """
    if min(min_length, min_count, min_ratio - 1) < 1:
        raise ValueError(
            "the least length and count must be positive, and the ratio at least 2"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with scratch_tables() as store:
        vocabulary = store(word_counts.filter(col("n") >= min_count))
        block_stats = union_by_name(
            _find_neighbours(_assign_blocks(vocabulary, store), min_ratio),
            vocabulary.withColumn("n_near", lit(0)),
        )
        best_form = F.min(
            when(
                col("form").isNotNull(),
                struct((-col("form_n")).alias("rarity"), "form"),
            )
        )
        word_stats = block_stats.groupBy("word", "n").agg(
            F.sum("n_near").alias("n_near"), best_form.alias("best")
        )
        words = saved(
            word_stats.select(
                "word",
                "best.form",
                "n",
                "n_near",
                (-col("best.rarity")).alias("form_n"),
            )
        )
    max_variant_count = (
        words.agg(F.max(when(col("form").isNotNull(), col("n")))).first()[0] or 0
    )
    return _with_roots(words, min_count, max_variant_count, min_ratio).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def normalize_spellings(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return all rows, replacing each word that ``groups`` maps to a different ``root`` with that root.

    A rare word can be correct even if it has a frequent neighbour, so first filter the output of ``group_spellings`` by
    ``n`` or against a dictionary. Replacements preserve ASCII capitalization (all caps or an initial capital). Nothing
    else changes, null texts stay null, and almost all unchanged texts skip the shuffle.
    """
    words = posexplode(
        regexp_extract_all(text_or_empty(), lit(f"{_LATIN_LETTER_PATTERN}++"), 0)
    )
    occurrences = docs.select(row_key().alias("doc"), words.alias("place", "written"))
    with scratch_tables() as store:
        variants = groups.filter(col("root") != col("word"))
        variants = store(variants.groupBy("word").agg(F.min("root").alias("root")))
        lowercased = occurrences.withColumn("word", lower_ascii(col("written")))
        candidate_words = store(
            BloomFilter.of_keys(variants, "word").split(lowercased, "word")[0]
        )
        edit = struct("place", _match_case(col("written"), col("root")).alias("root"))
        matches_by_doc = salted_join(candidate_words, variants, "word").groupBy("doc")
        edits = saved(matches_by_doc.agg(sort_array(collect_set(edit)).alias("edits")))
    candidate_docs, unchanged_docs = BloomFilter.of_keys(edits, "doc").split(
        wrap_rows(docs, doc=row_key()), "doc"
    )
    text = when(col("edits").isNull(), col("row.text")).otherwise(
        _apply_edits(col("row.text"))
    )
    edited_docs = salted_join(candidate_docs, edits, "doc", "left").select(
        col("row").withField("text", text).alias("row")
    )
    return edited_docs.union(unchanged_docs.select("row")).select("row.*")


def _match_case(original: Column, root: Column) -> Column:
    uppercased = translate(root, ascii_lowercase, ascii_uppercase)
    initial_cased = when(
        original.rlike("^[A-Z]"), overlay(root, left(uppercased, lit(1)), 1, 1)
    ).otherwise(root)
    return when(
        original.rlike("[A-Z]") & ~original.rlike("[a-z]"), uppercased
    ).otherwise(initial_cased)


def _apply_edits(text: Column) -> Column:
    """Apply ``edits`` to the text. With a space prepended, separators and words alternate, so word i is part 2i + 1."""

    def slice_between_edits(parts: Column) -> Column:
        edit_indices = transform("edits.place", lambda word_idx: 2 * word_idx + 1)
        prev_indices = array_prepend(edit_indices, -1)
        next_indices = array_append(edit_indices, size(parts))
        return zip_with(
            prev_indices,
            next_indices,
            lambda prev_idx, next_idx: F.slice(
                parts, prev_idx + 2, next_idx - prev_idx - 1
            ),
        )

    word_or_separator = lit(f"{_LATIN_LETTER_PATTERN}++|[^{_LATIN_LETTER_PATTERN}]++")
    unchanged_spans = let(
        regexp_extract_all(concat(lit(" "), text), word_or_separator, 0),
        slice_between_edits,
    )
    pieces = zip_with(
        unchanged_spans,
        col("edits.root"),
        lambda parts, root: concat_ws("", parts, root),
    )
    return substr(array_join(pieces, ""), lit(2))


def _with_roots(
    words: DataFrame, min_count: int, max_count: int, min_ratio: int
) -> DataFrame:
    """Add the ``root`` column. Counts grow by at least ``min_ratio`` per hop, so it takes only a few shrinking joins."""
    if min_count * min_ratio > max_count:
        return words.withColumn("root", coalesce("form", "word"))
    forms = words.filter((col("n") >= min_count * min_ratio) & col("form").isNotNull())
    roots = _with_roots(forms, min_count * min_ratio, max_count, min_ratio).select(
        col("word").alias("form"), "root"
    )
    # Most words have a null form. To avoid skew, use the word itself as their join key, which matches nothing.
    joined = words.withColumn("key", coalesce("form", "word")).join(
        roots.toDF("key", "root"), "key", "left"
    )
    return joined.withColumn("root", coalesce("root", "key")).drop("key")


def _assign_blocks(vocabulary: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per word and block that it belongs to.

    A block pairs words of length ``size`` with each other and with words one character longer, if their first
    difference is at a position in ``[low, high)``. A character appended at the end belongs to the last segment.
    """
    length = F.length("word")
    words_by_size = vocabulary.withColumn("size", explode(array(length, length - 1)))
    final_blocks = []
    members = _split_blocks(
        words_by_size.withColumns({"low": lit(0), "high": col("size")})
    )
    while not (oversized := store(_find_oversized_blocks(members))).isEmpty():
        flagged = attach(
            members.withColumn("key", xxhash64(_blocking_key())),
            oversized,
            "key",
            "left",
        )
        final_blocks.append(
            flagged.filter(col("count").isNull()).select(*members.columns)
        )
        members = store(_split_blocks(flagged.filter(col("count").isNotNull())))
    return union_by_name(*final_blocks, members)


def _split_blocks(members: DataFrame) -> DataFrame:
    middle = shiftright(col("low") + col("high"), 1)
    halves = array(
        struct("low", middle.alias("high")), struct(middle.alias("low"), "high")
    )
    return members.select("word", "n", "size", inline(halves)).filter(
        col("low") < col("high")
    )


def _find_oversized_blocks(members: DataFrame) -> DataFrame:
    """Find each oversized block's ``key`` by sampling. Blocks with one-character segments are bounded by the alphabet."""
    sample_rate = min(_HOT_KEY_SAMPLE_THRESHOLD / CROWDED_WORDS, 1.0)
    sample = members.filter(
        (deterministic_uniform("spelling", "word") < sample_rate)
        & (col("high") - col("low") > 1)
    )
    return (
        sample.groupBy(xxhash64(_blocking_key()).alias("key"))
        .count()
        .filter(col("count") >= CROWDED_WORDS * sample_rate)
    )


def _blocking_key() -> Column:
    """Build the blocking key from the segment's width and start, and the characters outside the segment."""
    prefix_and_suffix = concat(
        left("word", "low"), right("word", col("size") - col("high"))
    )
    return concat_ws(":", col("high") - col("low"), "low", prefix_and_suffix)


def _find_neighbours(members: DataFrame, min_ratio: int) -> DataFrame:
    """For each word with neighbours in a block, return their count and the most frequent one if it meets ``min_ratio``."""
    batch_size = SCANNED_AT_ONCE

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for blocks in _rebatch_by_block(batches, batch_size):
            for width in blocks["width"].unique():
                yield _summarize_neighbours(
                    blocks.filter(pc.equal(blocks["width"], width)), min_ratio
                )

    width = col("high") - col("low")
    extra_length = F.length("word") - col("size")
    partitioned = members.repartition(_blocking_key()).select(
        "word",
        "n",
        _blocking_key().alias("block"),
        width.alias("width"),
        (extra_length > 0).alias("is_longer"),
        (col("high") == col("size")).alias("is_last"),
        substring("word", col("low") + 1, width + extra_length).alias("stretch"),
    )
    sorted_members = partitioned.sortWithinPartitions("block", "stretch")
    return map_batches(
        sorted_members,
        scan_partition,
        "word string, n long, n_near long, form string, form_n long",
    )


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            rows = pa.concat_batches(buffer)
            last_block_start = rows["block"].index(rows["block"][-1]).as_py()
            yield rows[:last_block_start]
            buffer = [rows[last_block_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _summarize_neighbours(rows: pa.RecordBatch, min_ratio: int) -> list:
    left_idx, right_idx = _find_near_pairs(rows)
    word_idx = np.concatenate([left_idx, right_idx])
    neighbour_idx = np.concatenate([right_idx, left_idx])
    unique_idx, inverse_idx, n_near = np.unique(
        word_idx, return_inverse=True, return_counts=True
    )
    matched = rows.select(["word", "n"]).take(unique_idx)
    frequency_order = pc.sort_indices(
        matched, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(unique_idx), len(unique_idx))
    ranks[unique_idx[frequency_order]] = np.arange(len(unique_idx))
    np.minimum.at(best_rank, inverse_idx, ranks[neighbour_idx])
    counts = matched["n"].to_numpy()
    best_idx = frequency_order[best_rank]
    return [
        *matched.columns,
        n_near,
        *matched.take(
            pa.array(best_idx, mask=counts[best_idx] < min_ratio * counts)
        ).columns,
    ]


def _find_near_pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each distinct neighbour pair. ``rows`` must hold sorted blocks of the same width."""
    width = rows["width"][0].as_py()
    block_ids = rows["block"].dictionary_encode().indices.to_numpy()
    is_longer, is_last = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_longer", "is_last")
    )
    short_idx = np.flatnonzero(~is_longer)
    long_idx = np.flatnonzero(is_longer)

    def to_code_points(indices: np.ndarray, length: int) -> np.ndarray:
        joined = "".join(rows["stretch"].take(indices).to_numpy(zero_copy_only=False))
        return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(-1, length)

    short_segments = to_code_points(short_idx, width)
    long_segments = to_code_points(long_idx, width + 1)
    starts, ends = (
        block_ids[short_idx].searchsorted(block_ids, side) for side in ("left", "right")
    )
    subst_left, subst_right = find_pairs_within_one_edit(
        short_segments,
        short_segments,
        np.arange(1, len(short_idx) + 1),
        ends[short_idx],
    )
    insert_long, insert_short = find_pairs_within_one_edit(
        short_segments, long_segments, starts[long_idx], ends[long_idx]
    )
    # If the inserted character could be the one just after the segment, the pair belongs to the next segment.
    in_segment = is_last[long_idx[insert_long]] | (
        long_segments[insert_long, :width] != short_segments[insert_short]
    ).any(axis=1)
    return (
        np.concatenate([short_idx[subst_left], long_idx[insert_long[in_segment]]]),
        short_idx[np.concatenate([subst_right, insert_short[in_segment]])],
    )
