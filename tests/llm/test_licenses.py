"""Tests for the license rules, checked against a brute-force scan with Python's ``re`` module."""

import random
import re
from re import _parser

from shelftally.llm.licenses import LicenseRule, scan_licenses, standard_rules
from shelftally.llm.queries import license_report
from tests.llm.corpus import make_documents_df, run_reference_sql, write_corpus
from tests.support import assert_same_rows, values


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex pattern."""
    parts = []
    for opcode, argument in pattern:
        if opcode is _parser.LITERAL:
            parts.append(chr(argument))
        elif opcode is _parser.RANGE:
            parts.append(chr(rng.randint(*argument)))
        elif opcode is _parser.CATEGORY:
            parts.append("x")
        elif opcode is _parser.IN:
            parts.append(generate_matching_text([rng.choice(argument)], rng))
        elif opcode is _parser.BRANCH:
            parts.append(generate_matching_text(rng.choice(argument[1]), rng))
        else:
            min_repeats, max_repeats, subpattern = argument
            parts += [
                generate_matching_text(subpattern, rng)
                for _ in range(rng.randint(min_repeats, min(max_repeats, 3)))
            ]
    return "".join(parts)


def brute_force_matches(text: str, rules: tuple[LicenseRule, ...]) -> list[tuple]:
    padded_text = f" {text} "
    matches = [
        (
            start := padded_text.count(" ", 0, match.start()),
            start + match[0].count(" "),
            rule_idx,
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    ]

    def is_contained(start: int, end: int, rule_idx: int) -> bool:
        return any(
            end <= other_end
            and (other_start, -other_end, other_idx) < (start, -end, rule_idx)
            for other_start, other_end, other_idx in matches
        )

    def overlaps_higher_priority(start: int, end: int, rule_idx: int) -> bool:
        overlapping_rules = (
            rules[other_idx]
            for other_start, other_end, other_idx in outermost
            if other_start < end and start < other_end
        )
        return any(
            other_rule.priority > rules[rule_idx].priority
            for other_rule in overlapping_rules
        )

    outermost = [match for match in matches if not is_contained(*match)]
    return sorted(
        match
        for match in outermost
        if rules[match[2]].label and not overlaps_higher_priority(*match)
    )


def test_every_rule_match_contains_rule_keyword():
    rng = random.Random(0)
    assert len(standard_rules()) > 250
    for rule in standard_rules():
        for _ in range(40):
            text = generate_matching_text(_parser.parse(rule.pattern), rng)
            assert (
                re.fullmatch(rule.pattern, text) and rule.keyword in text.split()
            ), rule


def test_detections_match_brute_force(spark):
    rng, rules = random.Random(1), standard_rules()
    examples = [
        generate_matching_text(_parser.parse(rule.pattern), rng) for rule in rules
    ]
    overlapping = (rng.choice(examples).split()[rng.randint(0, 1) :] for _ in examples)
    texts = [
        " ".join([text, *middle, rng.choice(examples)])
        for text, middle in zip(examples, overlapping)
    ]
    actual = values(
        scan_licenses(make_documents_df(spark, texts)), "doc_id", "detections"
    )
    assert [[match[:3] for match in matches] for _, matches in actual] == [
        brute_force_matches(text, rules) for text in texts
    ]


def test_longer_and_higher_priority_matches_suppress_others(spark):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "This is NOT released under the MIT License.": [],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "© Someone. All Rights Reserved. Parts: Apache License, Version 2.0": [
            "apache-2",
            "proprietary",
        ],
        "Submit licenses to the summit": [],
    }
    assert values(
        scan_licenses(make_documents_df(spark, cases)), "doc_id", "labels"
    ) == list(enumerate(cases.values()))


def test_base_phrases_are_counted_even_when_suppressed(spark, tmp_path):
    texts = [
        "cc by nc CC_BY-NC-sa, not released UNDER\nthe...mit license",
        "écc by nc; cc by ncé; cc\xa0by nc; under the MİT license; apache license version 20",
        "x Apache License Version 2 " * 20_000,
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    report = license_report(spark, corpus_dir).collect()
    expected = run_reference_sql(corpus_dir, "base_license_phrases")
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in report], expected
    )
    actual = [(row.n_base, row.labels) for row in sorted(report)]
    assert actual == [
        (3, "cc-by-nc,cc-by-nc-sa,mit"),
        (0, "apache"),
        (20_000, "apache-2"),
    ]
