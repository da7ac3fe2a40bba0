"""Small test corpora. All of their text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelftally.llm.queries import load_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names that collide with the operators' own columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "row",
        "score",
        "kept",
        "hash",
        "doc",
        "words",
        "topic",
        "tokens",
        "ids",
        "lot",
        "_salt",
        "_page",
        "a.b",
    ),
    *("cell", "probability", "found", "word", "n", "start", "width", "window"),
)


def generate_text(
    seed: object,
    num_words: int = 120,
    syllables: str = "ta ne ri so lu ka mi do ve pa the an",
) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table as Parquet, with ``COLLIDING_COLUMNS`` appended as extra columns."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, ()))
        for column in COLLIDING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet", row_group_size=10)
    return str(corpus_dir)


def write_edge_case_corpus(corpus_dir: Path) -> str:
    """Write a corpus with nulls in every column, blank and very long texts, ties, duplicate rows and a duplicate id."""
    regular_docs = [
        (doc_id, generate_text(doc_id), "aa", f"source {doc_id % 3}")
        for doc_id in range(100, 130)
    ]
    edge_case_docs = [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \n\t\v\f\r", "bb", "web"),
        (4, "12345 … !!! 🔥", "cc", "web"),
        (5, generate_text("huge", 120_000), None, "books"),
        (6, "x" * 20_000, "aa", "web"),
        (7, "Ωμέγα İ 漢字 e\u0301\xa0nb\0sp\u2028line <|endoftext|>", "aa", None),
        (8, "again and " * 300 + "\nsame line\n\nsame line\n \n ", "aa", "web"),
        (9, generate_text("first"), "aa", None),
        (9, generate_text("second"), "aa", None),
        (None, generate_text("unnamed"), "aa", "web"),
        (None, None, None, None),
        (-(2**63), generate_text(100), "aa", "web"),
        (2**63 - 1, replace_words(generate_text(101), [60]), "aa", "web"),
    ]
    labels = [(doc_id, 1, doc_id % 2) for doc_id in range(100, 120)] + [
        (100, 1, 1),
        (1, None, None),
        (None, 1, 1),
        (999, 0, 1),
    ]
    long_page = f"<p>{generate_text('page', 300)}</p>"
    pages = [
        *(
            (page_id, f"https://site.example/{page_id}", long_page)
            for page_id in (1, 2, 3, 3, None)
        ),
        *((page_id, None, "é" * 499 + "x") for page_id in (4, 5)),
        *((page_id, "", "é" * 500) for page_id in (6, 7)),
        (8, "https://site.example/a b\r\nWARC-Type: revisit", None),
        (-9, "https://site.example/trà", "WARC/1.1\r\n\r\n" * 400_000),
    ]
    benchmark = [
        *((item_id, generate_text(105)[:200].upper()) for item_id in (9, 10, 10)),
        (1, None),
        (2, " ?! "),
        (3, "again, and"),
        (4, "Ωμέγα İ 漢字"),
        (5, "ωμέγα"),
        (6, generate_text("huge", 2_000)),
        (None, generate_text("unnamed")),
    ]
    documents = regular_docs + edge_case_docs + regular_docs[5:7]
    return write_corpus(
        corpus_dir, documents=documents, labels=labels, pages=pages, benchmark=benchmark
    )


def run_reference_sql(corpus_dir: str, query_name: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        cursor = connection.execute(load_sql(query_name))
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
