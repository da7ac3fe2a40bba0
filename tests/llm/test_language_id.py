"""Tests for cross-parsing, checked against naive substring search and on synthetic languages."""

import random
from itertools import takewhile

import numpy as np

from shelftally.llm import language_id
from shelftally.llm.language_id import (
    identify_languages,
    train_language_automata,
    count_phrases,
)
from shelftally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import make_df, make_documents_df, generate_text
from tests.support import assert_same_rows, values

SYLLABLES = {
    "open": "ta ne ri so lu",
    "closed": "at en ir os ul",
    "greek": "λα μο νι ση",
    "han": "山 川 田 水",
}


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    count = 0
    while text:
        match_length = max(
            takewhile(
                lambda length: text[:length] in reference, range(1, len(text) + 1)
            ),
            default=1,
        )
        text, count = text[match_length:], count + 1
    return count


def test_phrase_counts_match_greedy_longest_substring_parse():
    rng = random.Random(4)
    for length in (0, 1, 5, 40, 600):
        reference = bytes(rng.choices(b"abc", k=length))
        texts = [
            bytes(rng.choices(b"aabbcz", k=rng.randint(0, 50))) for _ in range(40)
        ] + [reference[-50:]]
        padded_batch = np.array(
            [list(text.ljust(50, b"\0")) for text in texts], np.uint8
        ).T
        automaton = SuffixAutomaton.of(reference)
        assert automaton.count_phrases(padded_batch).tolist() == [
            brute_force_phrase_count(text, reference) for text in texts
        ]
        assert automaton.targets.max(initial=0) <= 2 * length


def test_long_text_phrase_counts_match_single_greedy_parse():
    reference = (generate_text("reference", 2000) + "abc" * 100).encode()
    texts = [generate_text(seed, 150 * seed).encode() for seed in range(12)] + [
        reference[100:5000],
        b"abc" * 3000,
        b"z" * 1024,
    ]
    expected = [brute_force_phrase_count(text, reference) for text in texts]
    assert (
        count_phrases(texts, [SuffixAutomaton.of(reference)]).tolist() == [expected]
        and expected[-3] == 1
    )


def test_scores_are_independent_of_language_batch_size(spark, monkeypatch):
    scripts = {
        f"lang{i}": " ".join(chr(0x4E00 + 2 * i + offset) for offset in range(4))
        for i in range(300)
    }
    automata = dict(
        train_language_automata(
            make_df(
                spark,
                [
                    (0, generate_text(0, 60, chars), lang)
                    for lang, chars in scripts.items()
                ],
            )
        )
    )
    rows = [
        *enumerate(generate_text(1, 12, chars) for chars in scripts.values()),
        *[(300, chr(0x4E10)), (301, None)] * 2,
    ]
    results = []
    for batch_size in (110, 300):
        monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", batch_size)
        results.append(identify_languages(make_df(spark, rows), automata))
    assert_same_rows(*results)
    assert values(results[0], "doc_id", "lang_pred")[:300] == list(enumerate(scripts))


def test_predictions_tolerate_class_imbalance_and_duplicates_and_use_full_text(spark):
    doc_counts = {"open": 200, "closed": 2, "greek": 5}
    rows = [
        (0, generate_text(seed, 100, SYLLABLES[lang]), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    automata = train_language_automata(
        make_df(
            spark, rows + [(0, generate_text(0, 50, SYLLABLES["han"]), "han")] * 3000
        ),
        8000,
    )
    assert set(automata) == set(SYLLABLES) and 7000 < automata["open"].length < 9000

    held_out_texts = [
        generate_text("unseen", 30, syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    mixed_language_text = (
        generate_text(1, 3000, SYLLABLES["open"])
        + " "
        + generate_text(2, 12_000, SYLLABLES["closed"])
    )
    predictions_df = identify_languages(
        make_documents_df(
            spark, [*held_out_texts, mixed_language_text, "42 \u0301", None]
        ),
        automata,
    )
    assert [lang for _, lang in values(predictions_df, "doc_id", "lang_pred")] == [
        *SYLLABLES,
        "closed",
        "und",
        "und",
    ]


def test_ties_are_broken_by_language_name(spark):
    docs_df = make_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert (
        values(
            identify_languages(docs_df, train_language_automata(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    assert (
        values(identify_languages(docs_df, {}), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
