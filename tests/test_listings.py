"""Tests for response validation and for lenient and strict variant parsing. Malformed bodies are synthetic."""

from datetime import date

from shelftally.functions.labels import NO_PROMOTION, DEFAULT_PROMOTION_NAME
from shelftally.functions.listing_rules import read_leniently, read_strictly
from shelftally.operators import categories, listings
from shelftally.operators.filters import DateRange, PageRange
from tests.support import make_df, make_listing_body, response, values, variant

NUMERIC_FIELDS = ("price", "original_price", "stock_quantity", "total_sold")


def make_variant_without(key: str) -> dict:
    return {name: value for name, value in variant().items() if name != key}


def read_variants(spark, reader, variants: list) -> list:
    """Return each variant's id, name and numeric fields, or its rejection reason, in input order."""
    responses_df = listings.parse_responses(
        make_df(spark, "listing_pages", [response(1, *variants)] * 2), reader
    )
    accepted_rows = values(
        listings.extract_accepted_variants(responses_df),
        "variant_pos",
        "product_id",
        "name",
        *NUMERIC_FIELDS
    )
    rejected_rows = values(
        listings.rejected_variants(responses_df), "variant_pos", "reason"
    )
    return [
        outcome
        for _, outcome in sorted(
            [(row[0], row[1:]) for row in accepted_rows] + rejected_rows
        )
    ]


def test_each_response_gets_first_matching_verdict(spark):
    cases = [
        (response(1, page=0), "out_of_range"),
        (response(2, variant(), page=6, status_code=500), "out_of_range"),
        (response(3, status_code=None, body=None), "http_error"),
        (response(4, body=make_listing_body({})[:-1]), "unparsable"),
        (response(5, body="[]"), "unparsable"),
        (response(6, body='{"errors": null}'), "api_error"),
        (response(7, variant(), page=2), "accepted"),
        (response(8, page=2, body=make_listing_body(None)), "accepted"),
        (
            response(
                9,
                page=3,
                body='{"data": {"listingProductsBySlug": {"data": {"a": 1}}}}',
            ),
            "empty",
        ),
        (response(10, variant(), page=3), "accepted"),
        (response(11, variant(), page=4), "after_end"),
        (response(12, page=5), "empty"),
        (response(13, variant(), page=4, run_id=2), "accepted"),
        (response(14, variant(), page=4, slug="Tea"), "accepted"),
    ]
    validated_df = listings.validate_responses(
        make_df(spark, "listing_pages", [page for page, _ in cases] * 2)
    )
    assert values(validated_df, "response_id", "verdict") == [
        (page["response_id"], verdict) for page, verdict in cases
    ]


def test_open_ended_page_range_stops_at_first_empty_page(spark):
    pages = [
        response(1, variant(), page=40),
        response(2, page=41),
        response(3, variant(), page=42),
    ]
    validated_df = listings.validate_responses(
        make_df(spark, "listing_pages", pages), page_range=PageRange(1)
    )
    assert values(validated_df, "page", "verdict") == [
        (40, "accepted"),
        (41, "empty"),
        (42, "after_end"),
    ]


def test_crawl_spanning_midnight_is_validated_as_a_whole(spark):
    pages = [
        response(1, moment="2026-01-19 23:59"),
        response(2, variant(), page=2, moment="2026-01-20 00:01"),
        response(3, variant(), run_id=2, moment="2026-01-10 08:00"),
    ]
    date_range = DateRange(date(2026, 1, 20), date(2026, 1, 20))
    validated_df = listings.validate_responses(
        listings.filter_to_crawl_window(
            make_df(spark, "listing_pages", pages), date_range
        )
    )
    assert values(validated_df, "response_id", "verdict") == [
        (1, "empty"),
        (2, "after_end"),
    ]


def test_extracts_last_and_joined_promotions(spark):
    def make_gift(summary):
        return {"promotionInfo": {"promotionSummary": summary}}

    cases = [
        (None, NO_PROMOTION, NO_PROMOTION),
        ("none", NO_PROMOTION, NO_PROMOTION),
        ([make_gift("A"), make_gift("B"), make_gift("B")], "B", "A, B, B"),
        ([make_gift("A"), {"promotionInfo": {}}, None], NO_PROMOTION, "A"),
        ([{"promotionInfo": {"type": "gift"}}], NO_PROMOTION, DEFAULT_PROMOTION_NAME),
        ([make_gift("")], "", NO_PROMOTION),
        ([make_gift(""), make_gift("")], "", ", "),
        ([make_gift("A"), make_gift(None)], None, "A"),
    ]
    page = response(
        1, body=make_listing_body(*({"giftItems": gifts} for gifts, _, _ in cases))
    )
    products_df = listings.extract_listed_products(
        make_df(spark, "listing_pages", [page])
    )
    actual = values(products_df, "product_pos", "promotion_last", "promotion_joined")
    assert actual == [(position, *case[1:]) for position, case in enumerate(cases)]


def test_listed_products_keep_original_array_position(spark):
    body = make_listing_body(
        None,
        {"descriptionJson": {"introduction": None}, "variants": [1, None]},
        7,
        {"variants": {}},
    )
    products_df = listings.extract_listed_products(
        make_df(spark, "listing_pages", [response(1, page=9, body=body)])
    )
    assert values(products_df, "product_pos", "description", "variant_count") == [
        (1, None, 2),
        (3, "", 0),
    ]


def test_lenient_reader_coerces_recoverable_values(spark):
    cases = [
        (variant(), ("a", "Tea", 100, 120, 5, 7)),
        (variant(12, price=19.9, stock="+7", name=0), ("12", "Unknown", 19, 120, 7, 7)),
        (variant("", price=-1, stock=-3, name=""), ("", "Unknown", 0, 120, 0, 7)),
        (
            variant(10**20, price=None, name=None, orderedCounter=None),
            (str(10**20), "Unknown", 0, 120, 5, 0),
        ),
        (variant(price=1e18), ("a", "Tea", 10**18, 120, 5, 7)),
        (make_variant_without("discountPrice"), ("a", "Tea", 120, 120, 5, 7)),
        (variant(stockItem={}), ("a", "Tea", 100, 120, 0, 7)),
        ({"id": "a"}, ("a", "Unknown Product", 0, 0, 0, 0)),
        *((element, "not_object") for element in (None, "a", [])),
        *(
            (variant(product_id, stock=None), "bad_id")
            for product_id in (None, 1.0, True, ["a"])
        ),
        *(
            (variant(stock=stock, price="x"), "bad_stock")
            for stock in (None, "many", True)
        ),
        *((variant(stockItem=item), "bad_stock") for item in (None, 5, [])),
        *(
            (variant(price=price), "bad_number")
            for price in ("1.5", "1E3", " 5", "5\n", "", True, [1], 2**63, 1e30)
        ),
        (variant(price=-(2**63) - 1), "bad_number"),
    ]
    assert read_variants(spark, read_leniently, [raw for raw, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_strict_reader_does_not_coerce_values(spark):
    cases = [
        (variant(7, price=-1, stock=None, name=""), ("7", "", -1, 120, None, 7)),
        (
            variant(price=None, name=None, orderedCounter=None),
            ("a", None, None, 120, 5, None),
        ),
        (make_variant_without("orderedCounter"), ("a", "Tea", 100, 120, 5, 0)),
        (None, "not_object"),
        (make_variant_without("id"), "bad_id"),
        (make_variant_without("name"), "bad_name"),
        (variant(name=5), "bad_name"),
        (make_variant_without("stockItem"), "bad_stock"),
        (variant(stockItem=None), "bad_stock"),
        (variant(stockItem={}), "bad_stock"),
        (make_variant_without("discountPrice"), "bad_number"),
        *((variant(price=price), "bad_number") for price in (100.0, "100", 2**63)),
    ]
    assert read_variants(spark, read_strictly, [raw for raw, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_ingest_counts_include_total_row_when_nothing_is_accepted(spark):
    validated_df = listings.validate_responses(
        make_df(spark, "listing_pages", [response(1)]), read_leniently
    )
    assert listings.ingest_counts(validated_df).collect() == [
        ("total", None, None, 0, 0, 0, 0)
    ]


def test_category_filter_handles_short_and_long_category_lists(spark):
    pages_df = make_df(
        spark,
        "listing_pages",
        [response(1, slug="7"), response(2, slug="tea"), response(3, slug="1500")],
    )
    short_list_df, long_list_df = (
        spark.range(size).selectExpr("string(id)") for size in (10, 2000)
    )
    assert values(
        categories.filter_by_categories(pages_df, short_list_df), "response_id"
    ) == [1]
    assert values(
        categories.filter_by_categories(pages_df, long_list_df), "response_id"
    ) == [1, 3]
