"""Quality filtering by text statistics and a likelihood ratio, using only built-in Spark functions.

Hashed unigrams and bigrams are counted in a trusted corpus and in the raw corpus. A text's score is the mean
log-likelihood ratio of its n-grams, trusted versus raw (as in Xie et al., "Data selection for language models via
importance resampling"). A text is kept if it passes two base rules and its score meets a fixed threshold.

Null or empty texts get 0 for every count and for the score, and fail the base rules. If the trusted corpus is empty,
all scores are 0 and only the base rules apply.
Each row is evaluated independently of its id and any extra columns. Empty input produces empty output.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelftally.llm.columns import array_literal, let, text_or_empty
from shelftally.operators.frames import with_column_computed_once

# In Java regexes, whitespace means the ASCII space and code points 9 to 13.
_WORD_PATTERN = r"\S+"
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def log_likelihood_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = 1 << 14
) -> list[float]:
    """Return the log ratio of trusted to raw relative frequency for each n-gram hash bucket.

    Trusted frequencies are smoothed toward the raw ones, so a bucket with few observations has a ratio near 1.
    """
    trusted_counts = _count_ngram_buckets(trusted_docs, num_buckets)
    raw_counts = _count_ngram_buckets(raw_docs, num_buckets)
    trusted_total = sum(trusted_counts) + num_buckets
    raw_total = sum(raw_counts) + num_buckets
    scaled_counts = (
        count * raw_total / (raw_count + 1)
        for count, raw_count in zip(trusted_counts, raw_counts)
    )
    return [
        round(math.log((count + num_buckets) / trusted_total), 6)
        for count in scaled_counts
    ]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = -0.25,
    least_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and ``log_ratio`` for every row, without a shuffle.

    The counts are ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by repeated trigrams.

    Most of a raw corpus is good text, so good texts score around 0. The default threshold rejects a text only if it
    is clearly more likely under the raw distribution.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    words = col("words")
    metrics = struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        regexp_count("text", lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _count_duplicate_lines(col("text")).cast("long").alias("n_dup_lines"),
        _words_in_repeated_runs(words).cast("long").alias("n_repeat_words"),
        _mean_log_ratio(col("text"), log_ratios).alias("log_ratio"),
    )
    words_df = texts.withColumn(
        "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    metrics_df = with_column_computed_once(words_df, "measures", metrics).select(
        "doc_id", "measures.*"
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < least_words) | (
        100 * n_repeat_words > max_repeated_percent * n_words
    )
    is_kept = ~base_failed & (col("log_ratio") >= threshold)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio"
    )


def _count_ngram_buckets(docs: DataFrame, num_buckets: int) -> list[int]:
    """Count n-grams per hash bucket. Tokens are exploded first: Spark compiles row expressions but interprets lambdas."""
    tokens = docs.select(_tokens(text_or_empty()).alias("tokens")).select(
        "tokens", posexplode_outer("tokens")
    )
    token_hash = F.hash("col")
    prev_hash = F.hash(get("tokens", col("pos") - 1))
    hashes = array(token_hash, when(col("pos") > 0, F.hash(prev_hash, token_hash)))
    ngrams = tokens.filter(col("pos").isNotNull()).select(explode(hashes).alias("hash"))
    counts = dict(ngrams.groupBy(pmod("hash", lit(num_buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _tokens(text: Column) -> Column:
    """Split a text into words and punctuation runs. Its n-grams are the unigrams and bigrams of these tokens."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = array_literal(list(log_ratios), "array<double>")

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + ratio_lookup[pmod(ngram, lit(len(log_ratios)))]

    def compute_mean(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, size(unigrams))
        bigrams = transform(next_tokens, lambda token, i: F.hash(unigrams[i], token))
        total = aggregate(concat(unigrams, bigrams), lit(0.0), add_log_ratio)
        return total / greatest(2 * size(unigrams) - 1, lit(1))

    return let(transform(_tokens(text), lambda token: F.hash(token)), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _words_in_repeated_runs(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only those
    that share a hash are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    trigram_ends = F.slice(words, 3, size(words))
    packed_trigrams = transform(
        trigram_ends,
        lambda _, start: shiftleft(F.hash(*get_trigram(start)).cast("long"), 32)
        + start,
    )
    candidates = transform(
        _filter_duplicates_by_key(
            packed_trigrams, lambda packed: shiftright(packed, 32)
        ),
        unpack_trigram,
    )
    starts = _filter_duplicates_by_key(candidates, lambda candidate: candidate["run"])[
        "start"
    ]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
