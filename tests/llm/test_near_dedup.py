"""Tests for Order MinHash, banded alignment and near-duplicate clustering against brute-force references."""

import random
import re
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from shelftally.llm import near_dedup
from shelftally.llm.alignment import has_common_subsequence
from shelftally.llm.components import connected_components
from shelftally.llm.near_dedup import drop_near_duplicates, near_duplicate_clusters
from shelftally.llm.order_minhash import OrderMinHash, hash_word_sequences
from shelftally.sources.files import saved
from tests.llm.corpus import replace_words, make_df, make_documents_df, generate_text
from tests.support import values

METHOD = OrderMinHash()


def lcs_length(first: list, second: list) -> int:
    """Return the longest common subsequence length using full (unbanded) dynamic programming."""
    row = np.zeros(len(second) + 1, int)
    columns = np.array(second)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (columns == item))
        )
    return int(row[-1])


def brute_force_clusters(texts: list[str]) -> list[int]:
    tokenized = [re.findall(r"\w+", text.lower()) or text.split() for text in texts]
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (i, first), (j, second) in combinations(enumerate(shingles), 2):
        if cluster_ids[i] != cluster_ids[j] and set(first) & set(second):
            if 9 * lcs_length(first, second) >= 4 * (len(first) + len(second)):
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def make_edge_case_texts() -> list[str]:
    """Return near-threshold variants of an omitted original, an edit chain, texts sharing a passage, and repetitive texts."""
    rng = random.Random(5)
    variants = [
        replace_words(
            generate_text("family", 216),
            rng.sample(range(216), rng.randint(2, 5)),
            i % 3,
        )
        for i in range(60)
    ]
    chain = [
        replace_words(generate_text("chain"), range(5, 5 + 12 * step, 6))
        for step in range(7)
    ]
    overlapping = [
        f"{generate_text('passage', 160)} {generate_text(i, 15 + i)}" for i in range(25)
    ]
    halves = generate_text("one half", 60), generate_text("other half", 60)
    swapped = [" ".join(halves), " ".join(reversed(halves))]
    repetitive = [
        "ha " * 100,
        "ha " * 90,
        "ha " * 50,
        "ho hum " * 60,
        "ho hum " * 55 + "end",
    ]
    return (
        variants
        + chain
        + overlapping
        + swapped
        + repetitive
        + ["two words", "TWO,\nwords", "no", "!", "?", "", " "]
    )


def keys(text: str, method: OrderMinHash = METHOD) -> np.ndarray:
    return method.keys(method.labelled_shingles(hash_word_sequences([text])[0]))


@pytest.mark.parametrize("alphabet", [2, 6, 400])
def test_banded_alignment_matches_exact_lcs_length(alphabet):
    rng = random.Random(alphabet)
    for _ in range(25):
        first = rng.choices(range(alphabet), k=rng.randint(1, 700))
        second = list(first)
        for _ in range(rng.randint(0, 12)):
            start = rng.randrange(len(second))
            second[start : start + rng.randint(0, 90)] = rng.choices(
                range(alphabet), k=rng.randint(1, 90)
            )
        expected_length = lcs_length(first, second)
        assert has_common_subsequence(
            np.array(first), np.array(second), expected_length
        )
        assert not has_common_subsequence(
            np.array(first), np.array(second), expected_length + 1
        )


def test_key_collision_rate_matches_theory_and_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(samples=4000)
    text = generate_text("theory", 904)
    assert (
        keys(text, minhash) == keys(replace_words(text, range(10, 810, 40)), minhash)
    ).mean() == pytest.approx(0.8**4, abs=0.04)
    parts = [generate_text(seed, 200) for seed in range(10)]
    assert (
        keys(" ".join(parts), minhash) == keys(" ".join(reversed(parts)), minhash)
    ).mean() < 0.01
    assert (
        keys("ha " * 1004, minhash) == keys("ha " * 504, minhash)
    ).mean() == pytest.approx(0.5**4, abs=0.02)


@pytest.mark.parametrize("shingles", [64, 256, 1024, 1 << 16])
def test_keys_are_independent_of_text_length(shingles):
    words = generate_text("length", shingles + 5).split()
    assert (keys(" ".join(words)) == keys(" ".join(words[2:]))).mean() > 0.7


def test_word_hashes_depend_only_on_lowercased_word():
    words = ["Trà", "ab", "ba", "a" * 64, "a" * 128, "𠮷"]
    hashes = hash_word_sequences(
        [" " * padding + "\xa0\n".join(words).upper() for padding in range(70)]
        + [" ".join(words)]
    )
    assert len({tuple(row) for row in hashes}) == 1 and len(set(hashes[0])) == len(
        words
    )


def test_clusters_match_brute_force(spark):
    texts = make_edge_case_texts()
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 80
    assert values(
        near_duplicate_clusters(make_documents_df(spark, texts)),
        "doc_id",
        "class_id",
        "class_size",
        "kept",
    ) == [
        (doc_id, root, expected.count(root), doc_id == root)
        for doc_id, root in enumerate(expected)
    ]


def test_long_periodic_words_do_not_collide_and_reordered_pages_are_rarely_aligned(
    spark, monkeypatch
):
    aligned_pairs = []
    original_verify = near_dedup._verified

    def verify_spy(pairs, words, method):
        aligned_pairs.extend(map(frozenset, pairs.collect()))
        return original_verify(pairs, words, method)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    doubled_digests = [sha256(seed).hexdigest() * 2 for seed in (b"one", b"other")]
    texts = [
        "a" * 128,
        "b" * 128,
        "漢字" * 64,
        *doubled_digests,
        "ha" * 640,
        "no" * 640,
    ]
    texts += [f"{word} " * 8 for word in texts]
    rng = random.Random(2)
    paragraphs = [generate_text(i, 40) for i in range(12)]
    texts += ["\n".join(rng.sample(paragraphs, 12)) for _ in range(300)]
    assert values(
        near_duplicate_clusters(make_documents_df(spark, texts)), "class_id"
    ) == list(range(len(texts)))
    assert len(aligned_pairs) == len(set(aligned_pairs)) < 300 * 299 / 2 / 10


def test_screening_sketch_accepts_pairs_at_similarity_threshold():
    for seed in range(300):
        length = 4 + 45 * (2 + seed % 8)
        text = generate_text(seed, length)
        pair = hash_word_sequences([text, replace_words(text, range(20, length, 45))])
        first, second = map(METHOD.screen_keys, pair)
        assert (
            METHOD.are_similar(*pair)
            and len(np.intersect1d(first, second)) >= METHOD.least_screen_keys > 10
        )
    assert (
        METHOD.screen_keys(*hash_word_sequences([generate_text("refrain") * 5])) is None
    )


def test_skewed_buckets_lose_no_edges_on_large_table_code_paths(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_dedup, "HOLDERS_PER_PART", 2)
    monkeypatch.setattr(near_dedup, "FIRST_REACH", 1)
    texts = make_edge_case_texts()
    docs = make_df(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    assert values(drop_near_duplicates(docs), "doc_id") == sorted(
        set(brute_force_clusters(texts))
    )


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr("shelftally.llm.components.LINKS_PER_TASK", 10)
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 501), (502, 502)], "a long, b long"
    ).repartition(8)
    components = values(connected_components(edges_df, saved), "node", "root")
    assert components == [(node, 0) for node in range(1, 300)] + [(501, 500)]
