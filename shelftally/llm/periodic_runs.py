"""Detect and collapse repeated word sequences, such as those produced by looping generators and broken templates.

Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least ``min_length``
words and two periods; runs with different periods may overlap. Collapsing removes every word that falls after the
first period of any run, along with its preceding whitespace, and leaves everything else unchanged.

No shuffle is needed, and a text of ``n`` words takes about ``n log n`` comparisons at worst. A null or empty text has
no runs. Rows are processed independently of each other, their ids and extra columns. Empty input produces empty output.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelftally.llm.columns import wrap_rows, text_or_empty
from shelftally.llm.squares import Run, detect_runs
from shelftally.llm.tasks import make_text_udf

MIN_RUN_LENGTH = 12

_SEARCH_RESULT_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_WORD_END_PATTERN = re.compile(rb"(?<=\S)(?=\s)")


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, the ``longest`` run and the ``collapsed`` text for every row.

    Each run has a ``start`` (zero-based word index), a ``length`` and a ``period``. Runs are sorted by start and then
    by period, and ties for the longest run resolve to the first.
    """
    with_runs = _with_periodic_runs(
        docs.select("doc_id", text_or_empty().alias("text")), min_length
    )
    run_lengths = col("found.runs.length")
    return with_runs.select(
        "row.doc_id",
        "found.n_words",
        "found.runs",
        get(
            "found.runs",
            (array_position(run_lengths, array_max(run_lengths)) - 1).cast("int"),
        ).alias("longest"),
        coalesce("found.collapsed", "row.text").alias("collapsed"),
    )


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Collapse the periodic runs in each row's text. Null texts and texts without runs are unchanged."""
    row = col("row").withField("text", coalesce("found.collapsed", "row.text"))
    return (
        _with_periodic_runs(docs, min_length).select(row.alias("row")).select("row.*")
    )


def _with_periodic_runs(docs: DataFrame, min_length: int) -> DataFrame:
    if min_length < 2:
        raise ValueError("a run has at least two words")
    search_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [_search_text(text, min_length) for text in texts],
        _SEARCH_RESULT_SCHEMA,
    )
    return wrap_rows(docs, found=search_udf(text_or_empty()))


def _search_text(text: str, min_length: int) -> tuple[int, list[Run], str | None]:
    """Return the word count, runs and collapsed text, which is None if unchanged to avoid serializing it to the JVM."""
    text_bytes = text.encode()
    words = text_bytes.split()
    runs = sorted(
        detect_runs(words, min_length), key=lambda run: (run.start, run.period)
    )
    return len(words), runs, _collapse_runs(text_bytes, runs) if runs else None


def _collapse_runs(text_bytes: bytes, runs: Sequence[Run]) -> str:
    words_with_whitespace = _WORD_END_PATTERN.split(text_bytes)
    kept_words = []
    cursor = 0
    for drop_start, drop_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept_words += words_with_whitespace[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return b"".join(kept_words + words_with_whitespace[cursor:]).decode()


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Flatten the output of ``find_periodic_runs`` into columns that are cheap to store and compare across corpora.

    ``exponent_milli`` is the longest run's number of periods, in thousandths. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[field] for field in Run._fields)), lit("\n"))

    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(trim(regexp_replace("collapsed", r"\s{2,}|[\t-\r]", " ")), 256).alias(
            "collapsed_sha256"
        ),
    )
