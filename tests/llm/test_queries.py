"""Tests for every corpus query on the sample, edge-case and empty corpora."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pytest

from shelftally.llm import queries
from tests.llm import plain
from tests.llm.corpus import run_reference_sql, read_table_rows
from tests.llm.test_packing import assert_packed
from tests.support import assert_same_rows

PER_DOCUMENT_QUERIES = (
    "near_duplicates",
    "quality_scores",
    "exact_duplicates",
    "toxicity_scores",
    "license_report",
    "predicted_languages",
    "quality_verdicts",
    "mixture_sample",
    "benchmark_contamination",
)
REFERENCE_SQL_NAMES = {
    "exact_duplicates": "exact_duplicates",
    "archived_pages": "archived_pages",
    "license_report": "base_license_phrases",
    "quality_verdicts": "basic_text_counts",
    "benchmark_contamination": "benchmark_contamination",
}
CORPUS_KINDS = ("sample", "odd", "empty")


@pytest.fixture(scope="module")
def result(spark, corpora):
    """Yield a function that returns a query's rows. Spark overhead dominates small queries, so each runs on all corpora concurrently."""
    futures = {}

    def run_query(name: str, kind: str) -> list:
        return getattr(queries, name)(spark, corpora[kind]).collect()

    def get_rows(name: str, kind: str) -> list:
        if (name, kind) not in futures:
            futures.update(
                {
                    (name, corpus_kind): pool.submit(run_query, name, corpus_kind)
                    for corpus_kind in CORPUS_KINDS
                }
            )
        return futures[name, kind].result()

    with ThreadPoolExecutor(len(CORPUS_KINDS)) as pool:
        yield get_rows


def index_by_doc_id(rows: list) -> dict:
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("kind", CORPUS_KINDS)
@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_document(result, corpora, name, kind):
    rows = result(name, kind)
    docs = read_table_rows(corpora[kind], "documents")
    assert Counter(row.doc_id for row in rows) == Counter(doc["doc_id"] for doc in docs)
    assert all(
        0 <= row.asDict().get("score", 0) <= 1
        and row.asDict().get("kept", True) is not None
        for row in rows
    )


@pytest.mark.parametrize("kind", CORPUS_KINDS)
@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(result, corpora, name, kind):
    expected = run_reference_sql(corpora[kind], REFERENCE_SQL_NAMES[name])
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in result(name, kind)],
        expected,
    )


@pytest.mark.parametrize("kind", CORPUS_KINDS[:2])
@pytest.mark.parametrize(
    "name", ["exact_duplicates", "archived_pages", "license_report", "quality_verdicts"]
)
def test_query_matches_python_reference(result, corpora, name, kind):
    expected = list(
        getattr(plain, name)(
            read_table_rows(corpora[kind], "pages" if "pages" in name else "documents")
        )
    )
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in result(name, kind)],
        expected,
    )


@pytest.mark.parametrize("kind", CORPUS_KINDS)
def test_every_token_is_packed_once(result, corpora, kind):
    assert_packed(
        result("packed_pieces", kind), read_table_rows(corpora[kind], "documents"), 2048
    )


def test_both_quality_filters_agree_with_labels(result, corpora):
    labels = read_table_rows(corpora["sample"], "labels")
    scores = index_by_doc_id(result("quality_scores", "sample"))
    verdicts = index_by_doc_id(result("quality_verdicts", "sample"))
    assert sum(
        scores[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
    eligible_labels = [row for row in labels if not verdicts[row["doc_id"]].base_failed]
    assert all(
        verdicts[row["doc_id"]].kept == row["quality"] for row in eligible_labels
    )
    unlabelled = [
        row
        for doc_id, row in verdicts.items()
        if doc_id not in index_by_doc_id(labels) and not row.base_failed
    ]
    assert sum(row.kept == scores[row.doc_id].kept for row in unlabelled) >= 0.99 * len(
        unlabelled
    )


def test_toxicity_predictions_on_held_out_documents(result, corpora):
    scores = index_by_doc_id(result("toxicity_scores", "sample"))
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in read_table_rows(corpora["sample"], "labels")
        if scores[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]].predicted) for row in labels
    )
    assert (
        confusion_matrix[0, 1] <= 1 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )


def test_held_out_toxicity_recall_is_at_least_90_percent_on_larger_sample(
    spark, data_root
):
    scores = index_by_doc_id(
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    labels = [
        row
        for row in read_table_rows(data_root / "sf0.1", "labels")
        if row["doc_id"] in scores
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]].predicted) for row in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
    )


def test_language_predictions_on_held_out_documents(result, corpora):
    predictions = index_by_doc_id(result("predicted_languages", "sample"))
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    docs = [
        row
        for row in read_table_rows(corpora["sample"], "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in docs
    ) >= 0.98 * len(docs)


def test_texts_without_words_have_defined_results(result):
    for doc_id in (1, 2, 3):
        assert index_by_doc_id(result("quality_scores", "odd"))[doc_id] == (
            doc_id,
            0.0,
            False,
        )
        assert index_by_doc_id(result("near_duplicates", "odd"))[doc_id] == (
            doc_id,
            1,
            4,
            doc_id == 1,
        )
        assert index_by_doc_id(result("license_report", "odd"))[doc_id] == (
            doc_id,
            0,
            0,
            None,
            None,
            "",
            "",
            0.0,
        )
        assert index_by_doc_id(result("quality_verdicts", "odd"))[doc_id] == (
            doc_id,
            0,
            0,
            0,
            0,
            0,
            True,
            False,
            0.0,
        )
    languages = index_by_doc_id(result("predicted_languages", "odd"))
    assert [languages[doc_id].lang_pred for doc_id in range(1, 8)] == ["und"] * 4 + [
        "aa"
    ] * 3
