"""Language identification by cross-parsing (Ziv and Merhav).

Each language has a suffix automaton built from a sample of its labelled text. A text is parsed greedily into the
longest phrases an automaton recognises. The phrase count, times the bits needed to point into that reference text,
per byte, estimates the cross-entropy. The language with the lowest value is predicted, with ties broken by name.

Only lower-cased letters and word boundaries are considered. A text without letters is ``und`` with score 0, as is
every text if no language was trained.
Rows are scored independently, regardless of their id or extra columns, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelftally.llm.columns import deterministic_uniform, row_key, text_or_empty
from shelftally.llm.joins import salted_join
from shelftally.llm.suffix_automaton import PADDING, SuffixAutomaton
from shelftally.llm.tasks import (
    slice_batches,
    sizes_to_offsets,
    map_batches,
    map_groups,
    to_strings,
)
from shelftally.llm.words import LETTER, characters, to_code_points
from shelftally.operators.frames import union_by_name
from shelftally.sources.files import saved

UNDETERMINED = "und"

# Each automaton takes a few megabytes, so larger sets of languages are scored in multiple passes.
LANGUAGES_AT_ONCE = 32

_PASSAGE_CHARACTERS = 500
_OVERSAMPLING_FACTOR = 4

# Texts are split into chunks of this many bytes, so that all chunks of all texts can be parsed in lockstep.
_CHUNK_BYTES = 512
_BLOCK_BYTES = 6 << 20

# This many extra bits, roughly the cost of one phrase, halve a language's odds.
_HALVING_BITS = 24


class StoredAutomata(Mapping[str, SuffixAutomaton]):
    """A mapping from language to automaton, loaded lazily from tables in the shared folder."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    def __getitem__(self, lang: str) -> SuffixAutomaton:
        (row,) = self._tables[lang].filter(col("lang") == lang).collect()
        sources = np.frombuffer(row.sources, np.int32)
        targets = np.frombuffer(row.targets, np.int32)
        return SuffixAutomaton(
            row.length, sources, np.frombuffer(row.symbols, np.uint8), targets
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def train_language_automata(
    labelled_df: DataFrame, reference_characters: int = 100_000
) -> StoredAutomata:
    """Build an automaton per ``lang`` from about ``reference_characters`` of distinct passages sampled from all its texts.

    Rows without a language or without letters are ignored.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts_df = texts_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    char_counts = texts_df.groupBy("lang").agg(F.sum(length("text"))).collect()

    tables, sample_rates = {}, {
        lang: _OVERSAMPLING_FACTOR * reference_characters / num_chars
        for lang, num_chars in char_counts
    }
    while sample_rates:
        passages_df = _sample_reference_passages(
            texts_df, sample_rates, reference_characters
        )
        schema = "lang string, drawn long, length long, sources binary, symbols binary, targets binary"
        automata_df = saved(
            map_groups(passages_df, "lang", _build_automaton_row, schema)
        )
        sampled_chars = dict(automata_df.select("lang", "drawn").collect())
        tables |= dict.fromkeys(sampled_chars, automata_df)
        # A heavily duplicated language has fewer distinct passages than its size suggests, so retry at a higher rate.
        undersampled = (
            lang
            for lang, rate in sample_rates.items()
            if rate < 1 and sampled_chars.get(lang, 0) < reference_characters
        )
        sample_rates = {
            lang: sample_rates[lang] * _OVERSAMPLING_FACTOR**2 for lang in undersampled
        }
    return StoredAutomata(tables)


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and the prediction's ``bits_per_byte`` for each row.

    The score is the predicted language's normalised probability, where each extra phrase roughly halves the odds.
    """
    texts_df = docs.select(
        row_key().alias("doc"),
        when(text_or_empty().rlike(r"\p{L}"), text_or_empty()).alias("text"),
    )
    lang_groups = list(batched(sorted(automata), LANGUAGES_AT_ONCE)) or [()]
    predictions_df, *other_dfs = (
        _predict_best_language(texts_df, {lang: automata[lang] for lang in group})
        for group in lang_groups
    )
    if other_dfs:
        predictions_df = salted_join(
            predictions_df.select("doc"),
            saved(_merge_group_predictions(union_by_name(predictions_df, *other_dfs))),
            "doc",
        )
    return predictions_df.select(
        "doc.doc_id",
        "lang_pred",
        "score",
        try_divide("bits", "size").alias("bits_per_byte"),
    )


def _predict_best_language(
    texts_df: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Materialize each text's best language among ``automata``, with its ``bits`` and its ``score`` within that group."""
    broadcast_automata = texts_df.sparkSession.sparkContext.broadcast(automata)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in slice_batches(batches, "text", _BLOCK_BYTES):
            normalized_texts = [
                text
                for batch in slice_batches([block], "text")
                for text in _normalize_letters(to_strings(batch["text"]))
            ]
            yield [
                block["doc"],
                *_identify_batch(normalized_texts, broadcast_automata.value),
            ]

    result_schema = StructType.fromDDL(
        "lang_pred string, score double, bits double, size long"
    )
    predictions_df = saved(
        map_batches(
            texts_df, predict_batches, StructType([texts_df.schema[0], *result_schema])
        )
    )
    broadcast_automata.destroy()
    return predictions_df


def _merge_group_predictions(predictions_df: DataFrame) -> DataFrame:
    """Pick the best per-group prediction for each ``doc`` and renormalise its score over all languages."""
    prediction = struct("bits", "lang_pred", "size", "score")
    ranked_df = predictions_df.groupBy("doc").agg(
        sort_array(collect_set(prediction)).alias("ranked")
    )
    best = col("ranked")[0]

    def add_group_odds(acc: Column, group: Column) -> Column:
        return acc + try_divide(
            2 ** ((best["bits"] - group["bits"]) / _HALVING_BITS), group["score"]
        )

    score = coalesce(1 / aggregate("ranked", lit(0.0), add_group_odds), lit(0.0))
    return ranked_df.select("doc", best.withField("score", score).alias("best")).select(
        "doc", "best.*"
    )


def _sample_reference_passages(
    texts_df: DataFrame, sample_rates: dict[str, float], reference_characters: int
) -> DataFrame:
    """Sample distinct passages at each language's rate, keeping them in hash order until ``reference_characters`` is met."""
    rate = try_element_at(
        create_map(*(lit(value) for entry in sample_rates.items() for value in entry)),
        "lang",
    )
    hashed_df = texts_df.select("*", xxhash64("text").alias("hash"), rate.alias("rate"))
    starts = sequence(lit(1), length("text"), lit(_PASSAGE_CHARACTERS))
    sampled_starts = F.filter(
        starts,
        lambda start: deterministic_uniform("language", "hash", start) < col("rate"),
    )
    passages = transform(
        sampled_starts, lambda start: substring("text", start, lit(_PASSAGE_CHARACTERS))
    )
    distinct_df = hashed_df.select("lang", explode(passages).alias("text")).distinct()
    preceding_chars = F.sum(length("text")).over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    ) - length("text")
    return distinct_df.withColumn("before", preceding_chars).filter(
        col("before") < reference_characters
    )


def _build_automaton_row(passages: pa.Table) -> list[list]:
    text = " ".join(to_strings(passages.sort_by("before")["text"]))
    automaton = SuffixAutomaton.of(_normalize_letters([text])[0])
    edges = (
        values.tobytes()
        for values in (automaton.sources, automaton.symbols, automaton.targets)
    )
    return [
        [value]
        for value in (passages["lang"][0].as_py(), len(text), automaton.length, *edges)
    ]


def _normalize_letters(texts: list[str]) -> list[bytes]:
    """Reduce each text to its runs of letters, as lower-case UTF-8 with a space before and after each run."""
    code_points, offsets = to_code_points(texts)
    is_letter = characters().kinds[code_points] & LETTER != 0
    lowercased = np.where(
        is_letter, characters().lower[code_points], np.uint32(ord(" "))
    )
    lowercased[offsets[1:] - 1] = ord("\n")
    collapsed = lowercased[
        is_letter | np.roll(is_letter, 1) | (lowercased == ord("\n"))
    ]
    lines = (
        collapsed.astype("<u4").tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]
    )
    return [b" " + line.rstrip(b" ") + b" " if line else b"" for line in lines]


def count_phrases(
    texts: list[bytes], automata: Iterable[SuffixAutomaton]
) -> np.ndarray:
    """Count the phrases in a greedy parse of the whole text, for each automaton and text."""
    chunk_counts = [-(-len(text) // _CHUNK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * _CHUNK_BYTES, bytes([PADDING]))
        for text, count in zip(texts, chunk_counts)
    )
    chunk_matrix = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_BYTES).T
    )
    offsets = sizes_to_offsets(chunk_counts)
    continuation_chunks = np.setdiff1d(np.arange(offsets[-1]), offsets)
    return np.array(
        [
            np.diff(
                sizes_to_offsets(
                    automaton.count_phrases(chunk_matrix, continuation_chunks)
                )[offsets]
            )
            for automaton in automata
        ]
    )


def _identify_batch(texts: list[bytes], automata: dict[str, SuffixAutomaton]) -> list:
    sizes = np.array(list(map(len, texts)))
    if not automata:
        return [
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            pa.nulls(len(texts), pa.float64()),
            sizes,
        ]
    # A phrase is encoded as either an offset into the reference text plus a length, or a literal byte.
    phrase_bits = np.log2([automaton.length + 1 for automaton in automata.values()]) + 8
    bits = count_phrases(texts, automata.values()) * phrase_bits[:, None]
    min_bits = bits.min(axis=0)
    scores = 1 / sum(np.exp2((min_bits - bits) / _HALVING_BITS))
    predicted_langs = np.array([*automata, UNDETERMINED], object)[
        np.where(sizes > 0, bits.argmin(axis=0), -1)
    ]
    return [predicted_langs, np.where(sizes > 0, scores, 0.0), min_bits, sizes]
