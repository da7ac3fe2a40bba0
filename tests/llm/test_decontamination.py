"""Tests for the prefix-filtered join of documents and benchmark items, checked against brute force."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.llm import decontamination
from shelftally.llm.decontamination import (
    VERBATIM_RULE,
    ContainmentRule,
    drop_contaminated,
    find_leaks,
    find_leaked_items,
    mask_leaks,
)
from tests.llm.corpus import replace_words, make_df, make_documents_df, generate_text
from tests.support import assert_same_rows, values


def holds(doc_span: list[str], window: list[str], rule: ContainmentRule) -> bool:
    width = min(rule.shingle_words, len(window))
    positions = range(len(window) - width + 1)
    matched_offsets = {
        offset
        for offset in positions
        for position in positions[
            max(offset - rule.max_shift, 0) : offset + rule.max_shift + 1
        ]
        if doc_span[position : position + width] == window[offset : offset + width]
    }
    return len(matched_offsets) >= rule.threshold * len(positions)


def brute_force_leaks(
    texts: list[str], items: list[str], rule: ContainmentRule
) -> list[dict]:
    """Find leaks by comparing every benchmark window with every position of every text."""
    rows = []
    for doc_id, words in enumerate(map(str.split, texts)):
        hit_mask, leaked_ids = ["-"] * len(words), set()
        for item_id, item in enumerate(map(str.split, items)):
            size = min(rule.window_words or len(item), len(item))
            for window in (
                item[start : start + size] for start in range(len(item) - size + 1)
            ):
                for start in range(len(words) - size + 1):
                    if holds(words[start : start + size], window, rule):
                        hit_mask[start : start + size] = "x" * size
                        leaked_ids.add(item_id)
        spans = [
            {"start": span.start(), "end": span.end()}
            for span in re.finditer("x+", "".join(hit_mask))
        ]
        leak_fields = {
            "spans": spans,
            "n_hit": hit_mask.count("x"),
            "item_ids": sorted(leaked_ids),
        }
        rows.append({"doc_id": doc_id, "n_words": len(words)} | leak_fields)
    return rows


def make_edge_case_corpus() -> tuple[list[str], list[str]]:
    """Generate small-vocabulary texts and items: truncated, edited and repeated quotes, and items shorter than a shingle."""
    rng = random.Random(8)

    def random_words(count: int) -> list[str]:
        return rng.choices("abcdefg", k=count)

    items = [*map(random_words, (3, 4, 5, 7, 10, 11, 16, 25)), ["rare"], ["a", "b"] * 7]
    items += [items[6], items[7][:12] + random_words(6)]
    texts = [["b", "a"] * 5, ["rare"], []]
    for _ in range(70):
        excerpt = rng.choice(items)[rng.choice([0, 0, 2]) :][
            : rng.choice([9, 12, 30, 30])
        ]
        position = rng.randint(0, len(excerpt))
        excerpt[position : position + rng.choice([0, 0, 1])] = random_words(
            rng.choice([0, 0, 1])
        )
        texts.append(
            random_words(rng.choice([0, 1, 14]))
            + excerpt * rng.randint(1, 2)
            + random_words(rng.choice([0, 1, 14]))
        )
    return [*map(" ".join, texts)], [*map(" ".join, items)]


def benchmark(spark, items: list[str | None]) -> DataFrame:
    return make_df(spark, enumerate(items), "benchmark")


@pytest.mark.parametrize(
    "rule",
    [
        VERBATIM_RULE,
        ContainmentRule(8, 2, 0.75),
        ContainmentRule(None, 3, 0.5, max_shift=1),
    ],
    ids=str,
)
def test_find_leaks_matches_brute_force(spark, rule):
    texts, items = make_edge_case_corpus()
    expected = brute_force_leaks(texts, items, rule)
    assert 20 < sum(row["n_hit"] > 0 for row in expected) < 70
    assert_same_rows(
        find_leaks(make_documents_df(spark, texts), benchmark(spark, items), rule),
        expected,
    )


def test_find_leaks_handles_hot_key_on_large_table_path(spark, as_if_huge):
    texts, items = make_edge_case_corpus()
    expected = brute_force_leaks([items[7], *texts], items, VERBATIM_RULE)
    docs_df = make_df(spark, [*enumerate([items[7], *texts]), *[(0, items[7])] * 40])
    assert_same_rows(
        find_leaks(docs_df, benchmark(spark, items)), expected + expected[:1] * 40
    )


def test_phrase_common_to_all_documents_generates_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_bounded = decontamination._bounded

    def bounded_spy(candidates_df: DataFrame, rule: ContainmentRule) -> DataFrame:
        candidate_counts.append(candidates_df.count())
        return original_bounded(candidates_df, rule)

    monkeypatch.setattr(decontamination, "_bounded", bounded_spy)
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(1)), name, None)
    monkeypatch.delattr(F, "arrow_udf")
    item = "Which of the following statements is true of tea plants?"
    texts = [
        f"Which of the following statements is true? {generate_text(seed, 20)}"
        for seed in range(300)
    ] + [item.upper()]
    assert values(
        drop_contaminated(make_documents_df(spark, texts), benchmark(spark, [item])),
        "doc_id",
    ) == list(range(300))
    assert candidate_counts == [1]


def test_lower_threshold_matches_full_span_of_edited_item(spark):
    item = generate_text("item", 60)
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(0, 24)} {replace_words(item, range(4, 60, 9))} {generate_text(1)}",
            generate_text(2),
        ],
    )
    assert values(find_leaks(docs_df, benchmark(spark, [item])), "n_hit") == [0, 0]
    fuzzy_leaks_df = find_leaks(
        docs_df,
        benchmark(spark, [item]),
        ContainmentRule(window_words=None, shingle_words=2, threshold=0.7),
    )
    assert values(fuzzy_leaks_df, "doc_id", "spans") == [(0, [(24, 84)]), (1, [])]


def test_mask_leaks_matches_brute_force(spark):
    texts, items = make_edge_case_corpus()
    expected = []
    for words, leaks in zip(
        map(str.split, texts), brute_force_leaks(texts, items, VERBATIM_RULE)
    ):
        for span in reversed(leaks["spans"]):
            words[span["start"] : span["end"]] = ["[…]"]
        expected.append(" ".join(words))
    masked_df = mask_leaks(make_documents_df(spark, texts), benchmark(spark, items))
    assert values(masked_df, "doc_id", "text") == [*enumerate(expected)]
    assert not any(
        row["n_hit"] for row in brute_force_leaks(expected, items, VERBATIM_RULE)
    )


def test_mask_leaks_preserves_surrounding_punctuation_and_whitespace(spark, as_if_huge):
    cases = {
        '\n"Trà 🔥 XANH!"  A_b\0': '\n"$1!"  A_b\0',
        "trà-🔥\r\nxanh or trà 🔥 xanh": "$1 or $1",
        "trà trà 🔥 xanh 🔥 xanh": "trà $1 🔥 xanh",
        "TRÀ 🔥 xanh ": "TRÀ 🔥 xanh ",
    }
    docs_df = make_df(spark, [(0, text) for text in cases] * 25)
    benchmark_df = benchmark(spark, ["trà 🔥 xanh"])
    assert values(mask_leaks(docs_df, benchmark_df, mask="$1"), "text") == sorted(
        [*cases.values()] * 25
    )


def test_find_leaked_items_matches_brute_force(spark):
    texts, items = make_edge_case_corpus()
    items += ["never quoted anywhere"]
    expected = []
    for item_id, words in enumerate(map(str.split, items)):
        windows = {
            " ".join(words[start : start + 10])
            for start in range(max(len(words) - 9, 1))
        }
        hits = [
            (window, doc_id)
            for window in windows
            for doc_id, text in enumerate(texts)
            if f" {window} " in f" {text} "
        ]
        expected.append(
            (
                item_id,
                len(windows),
                len({window for window, _ in hits}),
                len({doc_id for _, doc_id in hits}),
            )
        )
    leaked_items_df = find_leaked_items(
        make_df(spark, [*enumerate(texts)] * 2), benchmark(spark, items)
    )
    assert (
        values(leaked_items_df, "item_id", "n_windows", "n_leaked", "n_docs")
        == expected
    )


@pytest.mark.parametrize(
    "texts, items", [("odd", "odd"), ("odd", "empty"), ("empty", "odd")]
)
def test_masking_and_item_counts_handle_edge_cases(spark, corpora, texts, items):
    docs_df = spark.read.parquet(f"{corpora[texts]}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{corpora[items]}/benchmark.parquet")
    before = docs_df.collect()
    after = mask_leaks(docs_df, benchmark_df).collect()
    assert {row.doc_id for row in set(after) - set(before)} == (
        {None, 5, 7, 8, 105} if texts == items else set()
    )
    assert_same_rows(
        *(
            [row.asDict() | {"text": row.text is None} for row in rows]
            for rows in (after, before)
        )
    )
    expected_doc_counts = {
        item_id: int(texts == "odd" and item_id != 5)
        for item_id in (3, 4, 5, 6, 9, 10)
        if items == "odd"
    }
    assert (
        dict(values(find_leaked_items(docs_df, benchmark_df), "item_id", "n_docs"))
        == expected_doc_counts
    )


@pytest.mark.parametrize(
    "items, leaking", [("odd", {None, 5, 7, 8, 105}), ("empty", set())]
)
def test_drop_contaminated_preserves_clean_rows_and_columns(
    spark, corpora, items, leaking
):
    docs_df = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    clean_rows = [
        row
        for row in docs_df.collect()
        if row.doc_id not in leaking or row.text is None
    ]
    assert_same_rows(
        drop_contaminated(
            docs_df, spark.read.parquet(f"{corpora[items]}/benchmark.parquet")
        ),
        clean_rows,
    )
