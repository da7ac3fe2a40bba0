"""Tests that JSON validation is independent of input size and session config. Malformed lines are synthetic."""

import json
import random

from shelftally.functions.listing_rules import read_leniently
from shelftally.operators import listings, migration
from tests.support import make_export_lines, make_df, response, values, variant

SPARK_DEFAULT_CONF = {"spark.sql.variant.allowDuplicateKeys": "false"}


def load_document_ids(spark, *lines: object) -> list[str]:
    return values(
        migration.documents(
            make_df(spark, "document_export", make_export_lines(*lines))
        ),
        "original_id",
    )


def test_parses_very_long_strings_and_numbers(spark):
    lines = {
        "id": "a",
        "description": "x" * 21_000_000,
    }, f'{{"id": "b", "weight": 0.{"1" * 1500}}}'
    assert load_document_ids(spark, *lines) == ["a", "b"]


def test_duplicate_key_uses_last_value_regardless_of_session_config(spark, settings):
    settings(SPARK_DEFAULT_CONF)
    assert load_document_ids(
        spark, '{"id": "a", "id": "b", "unused": {"k": 1, "k": 2}}'
    ) == ["b"]

    settings(SPARK_DEFAULT_CONF)
    page = response(1, variant(price=1))
    page["body"] = page["body"].replace(
        '"discountPrice": 1', '"discountPrice": 1, "discountPrice": 2'
    )
    parsed_df = listings.parse_responses(
        make_df(spark, "listing_pages", [page]), read_leniently
    )
    assert values(listings.extract_accepted_variants(parsed_df), "price") == [2]


def test_rejects_trailing_content_and_nonstandard_json(spark):
    spoofed_line = '{"_id":"2","id":"b"},"shelftally:end-of-json"'
    assert (
        load_document_ids(
            spark,
            spoofed_line,
            spoofed_line + "]",
            '{"id": NaN}',
            "{id: 1}",
            '{"id": 01}',
            '{"id": 1,}',
        )
        == []
    )


def nested(depth: int, leaf: str = "1") -> str:
    return '[0, {"]\\"[": ' * (depth // 2) + leaf + ', "}": []}, "{"]' * (depth // 2)


def test_parses_any_nesting_depth_and_key_length(spark):
    extra_fields = [
        f'"unused": {nested(depth)}' for depth in (986, 990, 998, 1000, 1100, 100_000)
    ]
    extra_fields += [
        f'"{"k" * 60_000}": 1',
        f'"u": {nested(1100, json.dumps({"\n𠮷" * 30_000: "v" * 60_000}))}',
    ]
    lines = [
        f'{{"name": "first", {field}, "id": "{key}"}}'
        for key, field in enumerate(extra_fields)
    ]
    assert load_document_ids(spark, *lines) == list(map(str, range(len(extra_fields))))

    pages = [response(key, variant(price=key)) for key in range(len(extra_fields))]
    pages = [
        page | {"body": page["body"].replace('"name"', f'{field}, "name"')}
        for page, field in zip(pages, extra_fields)
    ]
    validated_df = listings.validate_responses(
        make_df(spark, "listing_pages", pages), read_leniently
    )
    assert values(
        listings.extract_accepted_variants(listings.accepted(validated_df)), "price"
    ) == list(range(len(extra_fields)))


def test_validation_of_deep_nesting_and_long_keys_matches_python_json(spark):
    def is_valid(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, long_key = random.Random(4), "k" * 60_000
    leaves = "", "1 2", "[1,]", "[1}", "01", "{1: 2}", '"\\x"', '"open', "[]", "[] []"
    payloads = [nested(1100, leaf) for leaf in leaves]
    payloads += [
        f'{{"{long_key}\\x": 1}}',
        f'{{"{long_key}\n": 1}}',
        f'["{long_key}": 1]',
        f'{{"{long_key}" 1}}',
        f'{{"{long_key}" : 1}}',
    ]
    for _ in range(150):
        text = nested(1040)
        position = rng.choice(
            [rng.randrange(len(text)), text.index("1") + rng.randint(-500, 500)]
        )
        payloads.append(
            text[:position]
            + rng.choice(["", *'[]{},:"\\ 0'])
            + text[position + rng.randint(0, 1) :]
        )
    lines = [
        f'{{"id": "{index}", "unused": {payload}}}'
        for index, payload in enumerate(payloads)
    ]
    lines += [
        f'{{"id": "trailing", "unused": {nested(1100)}}}{suffix}'
        for suffix in ("]", ", 1", "}", nested(1100))
    ]
    valid_ids = sorted(json.loads(line)["id"] for line in lines if is_valid(line))
    assert 20 < len(valid_ids) < 100
    assert load_document_ids(spark, *lines) == valid_ids


def test_non_string_name_is_formatted_like_python_str(spark):
    names = "100.0 1.50 100 -0.25 1e3 12345678.0 1e16 0.0001 0.00001 1.5e300 1e-7 12345678901234567890123 true".split()
    names += ["false", "0", "0.0", "null", '""', "[]", "{}", '"0"', '"false"', '"1.50"']
    pages = [response(key, variant(price=key)) for key in range(len(names))]
    pages = [
        page | {"body": page["body"].replace('"Tea"', name)}
        for page, name in zip(pages, names)
    ]
    variants_df = listings.extract_accepted_variants(
        listings.parse_responses(make_df(spark, "listing_pages", pages), read_leniently)
    )
    assert values(variants_df, "price", "name") == list(
        enumerate(str(json.loads(name) or "Unknown") for name in names)
    )
