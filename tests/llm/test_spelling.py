"""Tests for the sorted-word scan and spelling variant grouping against brute-force references."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from shelftally.llm import spelling
from shelftally.llm.sorted_scan import find_pairs_within_one_edit
from shelftally.llm.spelling import (
    group_spellings,
    normalize_spellings,
    extract_word_occurrences,
)
from shelftally.sources.files import saved
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, values


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for first_char in first:
        previous_row, row = row, [row[0] + 1]
        for i, second_char in enumerate(second):
            row.append(
                min(
                    previous_row[i] + (first_char != second_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_groups(
    counts: Counter, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> list[dict]:
    """Group spellings by looking up every single-character deletion and substitution of every word."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in counts}
    letters = {"", *"".join(counts)}
    for word in counts:
        for position, letter in product(range(len(word)), letters):
            if (
                candidate := word[:position] + letter + word[position + 1 :]
            ) != word and candidate in counts:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        {
            "word": word,
            "form": form,
            "root": find_root(word),
            "n": n,
            "n_near": len(neighbours[word]),
            "form_n": counts.get(form),
        }
        for word, n in counts.items()
        for form in [corrections.get(word)]
    ]


def make_occurrences_df(spark, counts: Counter):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


def make_dense_word_counts(prefix: str = "") -> Counter:
    """Generate word counts over a small alphabet, so most words have many one-edit neighbours and counts often tie."""
    rng = random.Random(3)
    words = (
        "".join(rng.choices("ab:é𠮷", [5, 4, 1, 1, 1], k=rng.randint(1, 9)))
        for _ in range(4000)
    )
    return Counter({prefix + word: 3 ** int(rng.expovariate(1.2)) for word in words})


@pytest.mark.parametrize("extra", [0, 1])
def test_sorted_scan_matches_full_edit_distance(extra):
    rng = random.Random(extra)
    vocabulary = sorted({"".join(rng.choices("abc", k=5)) for _ in range(150)})
    queries = ["".join(rng.choices("abc", k=5 + extra)) for _ in range(120)]
    starts, ends = np.sort(
        np.random.default_rng(0).integers(len(vocabulary) + 1, size=(2, len(queries))),
        axis=0,
    )
    code_points = (
        np.array([[*map(ord, word)] for word in words])
        for words in (vocabulary, queries)
    )
    assert sorted(zip(*find_pairs_within_one_edit(*code_points, starts, ends))) == [
        (query_index, word_index)
        for query_index, query in enumerate(queries)
        for word_index in range(starts[query_index], ends[query_index])
        if edit_distance(query, vocabulary[word_index]) <= 1
    ]


def test_groups_match_hand_computed_example(spark):
    counts = {
        "Receive,": 200,
        "Zeceive": 200,
        "receeive": 20,
        "receeeive": 2,
        "xeceive": 21,
        "recieve": 2,
        "receiv": 9,
    }
    docs = make_documents_df(
        spark,
        [
            *(f"{word} " * n for word, n in counts.items()),
            "receivé ÉCLAIRS-Éclairs",
            None,
            "",
        ],
    )
    assert sorted(group_spellings(extract_word_occurrences(docs)).collect()) == [
        ("receeeive", "receeive", "receive", 2, 1, 20),
        ("receeive", "receive", "receive", 20, 2, 200),
        ("receive", None, "receive", 200, 3, None),
        ("recieve", None, "recieve", 2, 0, None),
        ("xeceive", None, "xeceive", 21, 2, None),
        ("zeceive", None, "zeceive", 200, 2, None),
        ("Éclairs", None, "Éclairs", 2, 0, None),
    ]


def test_groups_match_brute_force_when_blocks_span_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(spelling, "SCANNED_AT_ONCE", 120)
    expected = brute_force_groups(make_dense_word_counts(), 1, 1, 3)
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_same_rows(
        group_spellings(
            make_occurrences_df(
                spark, make_dense_word_counts() + Counter({None: 5, "": 5})
            ),
            1,
            1,
            3,
        ),
        expected,
    )


def test_oversized_blocks_are_split_without_losing_pairs(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(spelling, "CROWDED_WORDS", 40)
    counts = make_dense_word_counts(prefix="sharedbyallwords")
    assert_same_rows(
        group_spellings(make_occurrences_df(spark, counts), min_count=1),
        brute_force_groups(counts, min_count=1),
    )
    block_members_df = spelling._assign_blocks(
        spark.createDataFrame(list(counts.items()), "word string, n long"), saved
    )
    assert (
        max(values(block_members_df.groupBy(spelling._blocking_key()).count(), "count"))
        < 40
    )


def test_very_long_words_are_compared_without_truncation(spark):
    word = "ab" * 4000
    counts = Counter({word: 20, word[1:]: 2, word[:-1] + "c": 2, f"c{word[1:-1]}d": 2})
    assert values(
        group_spellings(make_occurrences_df(spark, counts)), "n", "n_near", "form_n"
    ) == [
        (2, 0, None),
        (2, 1, 20),
        (2, 1, 20),
        (20, 2, None),
    ]


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_groups_match_brute_force_on_edge_case_rows(spark, corpora, kind):
    docs = spark.read.parquet(f"{corpora[kind]}/documents.parquet")
    words_df = extract_word_occurrences(docs)
    assert_same_rows(
        group_spellings(words_df),
        brute_force_groups(Counter(words_df.toArrow()["word"].to_pylist())),
    )


def test_normalization_preserves_case_and_separators(spark):
    # The typos are synthetic test data.
    expected_by_input = {
        "receive " * 200: "receive " * 200,
        "receeive " * 17: "receive " * 17,
        "Receeive,\tRECEEIVE\n\n𠮷receeive2": "Receive,\tRECEIVE\n\n𠮷receive2",
        " receeeive receeives receeiveé-receeeive": " receive receeives receeiveé-receive",
        "": "",
        None: None,
    }
    docs = make_documents_df(spark, expected_by_input)
    normalized_df = normalize_spellings(
        docs, group_spellings(extract_word_occurrences(docs))
    )
    assert [text for _, text in values(normalized_df, "doc_id", "text")] == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_normalization_matches_regex_replacement_on_edge_case_rows(
    spark, corpora, as_if_huge, kind
):
    colliding_columns = dict.fromkeys(
        ("row", "doc", "word", "root", "place", "written", "edits"), lit(1)
    )
    docs = spark.read.parquet(f"{corpora[kind]}/documents.parquet").withColumns(
        colliding_columns
    )
    roots = {
        word: f"re{word}"
        for word in values(
            extract_word_occurrences(docs).select("word").distinct(), "word"
        )[::3]
    }

    def replace_with_root(match: re.Match) -> str:
        original = match[0].encode()
        if not (root := roots.get(original.lower().decode(), "").encode()):
            return match[0]
        return (
            root.upper()
            if original.isupper()
            else root.capitalize() if original[:1].isupper() else root
        ).decode()

    rows = [row.asDict() for row in docs.collect()]
    expected = [
        row
        | {
            "text": row["text"]
            and re.sub("[A-Za-zÀ-ÿ]+", replace_with_root, row["text"])
        }
        for row in rows
    ]
    groups_df = spark.createDataFrame(
        [*roots.items()] * 2 + [(None, "a"), ("a", None)], "word string, root string"
    )
    assert expected != rows or kind == "empty"
    assert_same_rows(normalize_spellings(docs, groups_df), expected)
