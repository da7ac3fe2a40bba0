"""Finding license statements with ordered signature rules, in built-in functions only.

A text is reduced to its words: runs of digits, ASCII letters in lower case, and non-ASCII characters. Only rules
whose keyword is among those words are tried, so most texts meet no pattern at all. Overlapping matches are resolved
in two steps. A match that lies within another one is suppressed; of equal spans the earlier rule stays. Of the
rest, a match that overlaps one of higher priority is suppressed.

All this happens within a row, in time that is linear in its matches, and nothing is shuffled. A null or empty text
has no words, no matches and the score 0.
Every row is judged by itself, whatever its id or extra columns, and an empty table gives no rows.
"""

from collections.abc import Callable, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelftally.llm.columns import array_literal, let, text_or_empty
from shelftally.operators.frames import with_column_computed_once

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_MARKER = "^"
_RULE_SCHEMA = "struct<label: string, keyword: string, pattern: string, priority: int, confidence: double, rule: int>"


class LicenseRule(NamedTuple):
    """A signature; ``license_rules.txt`` explains the fields. A rule without a label only suppresses others."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


@cache
def standard_rules() -> tuple[LicenseRule, ...]:
    """The rules of ``license_rules.txt``, highest priority first."""
    rules = []
    for line in (
        files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            *_, priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keyword, pattern = (field.strip() for field in line.split("|", 2))
            rules.append(
                LicenseRule(
                    None if label == "-" else label,
                    keyword,
                    pattern,
                    int(priority),
                    float(confidence),
                )
            )
    return tuple(rules)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, all ``matches``, the ``detections`` that stand, ``labels`` and ``score``.

    A match has the words ``start`` up to ``end``, counted from 0, and the place of its ``rule`` in the list with
    that rule's ``label``, ``priority`` and ``confidence``. The labels of the detections are distinct and sorted,
    and the score is their highest confidence.
    """
    rules = standard_rules() if rules is None else rules
    words = regexp_extract_all(
        translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )

    def scan(bound: Column) -> Column:
        return struct(
            size(bound).cast("long").alias("n_words"),
            _find_all_matches(bound, rules).alias("matches"),
        )

    matched = with_column_computed_once(
        docs.select("doc_id", "text"), "found", let(words, scan)
    ).select("doc_id", "found.*")
    standing = F.filter(
        let(_drop_nested_matches(col("matches")), _drop_outranked_matches),
        lambda match: match["label"].isNotNull(),
    )
    return with_column_computed_once(matched, "detections", standing).select(
        "*",
        sort_array(array_distinct("detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def _find_all_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """The matches of all rules, by start, the longer first, and then by rule."""
    whole_words = [rule._replace(pattern=f" (?:{rule.pattern})(?= )") for rule in rules]
    numbered = [
        rule._asdict() | {"rule": place} for place, rule in enumerate(whole_words)
    ]
    table = array_literal(numbered, f"array<{_RULE_SCHEMA}>")
    keywords = sorted({rule.keyword for rule in rules})

    def of_keywords(present: Column) -> Column:
        gated = when(
            size(present) > 0,
            F.filter(table, lambda rule: array_contains(present, rule["keyword"])),
        )
        line = when(
            size(present) > 0, concat(lit(" "), array_join(words, " "), lit(" "))
        )
        return let(
            line,
            lambda text: flatten(
                transform(gated, lambda rule: _find_rule_matches(text, rule))
            ),
        )

    found = let(
        array_intersect(words, array_literal(keywords, "array<string>")), of_keywords
    )
    return transform(
        sort_array(coalesce(found, array())),
        lambda match: match.dropFields("shortness"),
    )


def _find_rule_matches(line: Column, rule: Column) -> Column:
    """Where one rule matches. Marking the word before each match turns places in the line into word numbers."""
    marked = split(
        regexp_replace(line, rule["pattern"], lit(f"{_MATCH_MARKER}$0")), " "
    )
    places = transform(
        marked, lambda word, place: when(word.endswith(_MATCH_MARKER), place)
    )
    starts = F.filter(places, lambda place: place.isNotNull())

    def match(start: Column, phrase: Column) -> Column:
        length = size(split(phrase, " ")) - 1
        fields = (
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        )
        return struct(
            start.alias("start"),
            (-length).alias("shortness"),
            (start + length).alias("end"),
            *fields,
        )

    phrases = regexp_extract_all(line, rule["pattern"], 0)
    return let(
        phrases,
        lambda found: when(size(found) > 0, zip_with(starts, found, match)).otherwise(
            array()
        ),
    )


def _drop_nested_matches(matches: Column) -> Column:
    """The matches within no other. Once starts are distinct, a container is no further back than it is long."""
    leading = F.filter(
        matches,
        lambda match, place: ~match["start"].eqNullSafe(
            get(matches, place - 1)["start"]
        ),
    )
    longest = array_max(transform(matches, lambda match: match["end"] - match["start"]))

    def contains(other: Column, match: Column) -> Column:
        return (other["start"] < match["start"]) & (other["end"] >= match["end"])

    return let(
        longest,
        lambda reach: let(
            leading,
            lambda kept: _suppress_by_neighbours(kept, lambda _: reach, contains),
        ),
    )


def _drop_outranked_matches(matches: Column) -> Column:
    """Starts and ends both rise here, so the matches that overlap one are no further away than it is long."""

    def outranks(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["priority"] > match["priority"])

    return _suppress_by_neighbours(
        matches, lambda match: match["end"] - match["start"], outranks
    )


def _suppress_by_neighbours(
    matches: Column,
    reach: Callable[[Column], Column],
    beats: Callable[[Column, Column], Column],
) -> Column:
    """The matches that no other beats, of those up to their reach away in the list."""

    def stands(match: Column, place: Column) -> Column:
        nearby = F.slice(
            matches, greatest(place - reach(match), lit(0)) + 1, 2 * reach(match) + 1
        )
        return ~exists(nearby, lambda other: beats(other, match))

    return F.filter(matches, stands)
