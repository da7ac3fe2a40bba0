"""Report tests on a small, hand-checkable dataset with values on date range and price band boundaries."""

from datetime import date

import pytest

from shelftally.plans.index import discover_queries
from tests.support import at, poll, values, write_tables

FIRST = at("2025-09-05 00:00")
LAST = at("2026-01-15 23:59:59")
TOO_EARLY = at("2025-09-04 23:59:59")
TOO_LATE = at("2026-01-16 00:00")
OLD_YEAR = at("2025-12-31 12:00")
NEW_YEAR = at("2026-01-03 12:00")


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in records]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables_path = write_tables(
        tmp_path_factory.mktemp("worked"),
        products=rows(
            "product_id name category price",
            ("a", "Assam", "tea", 31_499),
            ("b", None, "tea", 31_500),
            ("c", "", "Tea", 75_000),
            ("d", "Dates", None, 75_001),
            ("e", "Earl", "tea", None),
            ("f", "Fennel", "tea", 75_000),
        ),
        stock_history=rows(
            "id product_id date stock_increased stock_decreased",
            (1, "a", FIRST, None, 2),
            (2, "a", FIRST, 5, 2),
            (3, "a", TOO_LATE, 0, 1),
            (4, "b", OLD_YEAR, 0, 4),
            (5, "c", TOO_EARLY, 0, 1),
            (6, "d", NEW_YEAR, 0, 1),
            (7, "e", LAST, 0, 3),
            (8, "f", FIRST, 0, -1),
            (9, "ghost", FIRST, 1, 7),
        ),
        price_history=rows(
            "id product_id date price",
            (1, "a", TOO_EARLY, 100),
            (2, "a", FIRST, 150),
            (3, "a", FIRST, 120),
            (4, "a", OLD_YEAR, 0),
            (5, "a", NEW_YEAR, 120),
            (6, "a", LAST, None),
            (7, "b", NEW_YEAR, 31_500),
            (8, "c", LAST, 75_001),
            (9, "ghost", FIRST, 5),
        ),
        stock_snapshots=rows(
            "product_id date stock_quantity",
            ("a", date(2025, 12, 30), 10),
            ("a", date(2025, 12, 31), 7),
            ("a", date(2026, 1, 2), None),
            ("a", date(2026, 1, 3), 9),
            ("a", date(2026, 1, 4), 9),
            ("e", date(2026, 1, 1), 5),
            ("e", date(2026, 1, 2), 1),
        ),
        product_documents=rows(
            "mongo_id id date price",
            ("1", "a", "2026-01-01", 1),
            ("2", "a", "2026-01-15", 2),
            ("3", "b", "2026-01-15", 2),
            ("4", "c", "2026-02-30", 2),
            ("5", None, None, None),
            ("6", None, None, None),
        ),
        warehouse_products=rows(
            "id date price",
            ("a", date(2026, 1, 15), 2.0),
            ("b", date(2026, 1, 12), 2.0),
            ("z", date(2026, 1, 1), 1.0),
        ),
        observations=[
            poll(1, "2026-01-15 23:00", price=5, original_price=6),
            poll(2, "2026-01-15 23:00", original_price=7),
            poll(3, "2026-01-15 08:00", price=9),
            poll(4, "2026-01-17 00:00", price=0),
            poll(5, "2026-01-17 00:00", price=1, product_id=None),
        ],
    )
    queries = discover_queries()
    return lambda query_name: queries[query_name](spark, tables_path)


def collect_tuples(df) -> list[tuple]:
    return values(df, *df.columns)


def test_sales_fact(report):
    assert values(
        report("sales_fact"), "id", "revenue", "price_band", "week_label"
    ) == [
        (1, 62_998, "low", "2025-W35"),
        (2, 62_998, "low", "2025-W35"),
        (3, 31_499, "low", "2026-W02"),
        (4, 126_000, "medium", "2025-W52"),
        (5, 75_000, "medium", "2025-W35"),
        (6, 75_001, "high", "2026-W00"),
        (7, None, None, "2026-W02"),
    ]


def test_sales_summary(report):
    assert report("sales_summary").select(
        "product_id", "total_sold", "total_revenue", "days_sold"
    ).collect() == [
        ("a", 5, 157_495, 2),
        ("b", 4, 126_000, 1),
        ("d", 1, 75_001, 1),
        ("c", 1, 75_000, 1),
        ("e", 3, 0, 1),
        ("f", 0, 0, 0),
    ]


def test_category_overview(report):
    assert collect_tuples(report("category_overview")) == [(2, 358_495, 179_247.5)]


def test_revenue_by_category_and_band(report):
    assert collect_tuples(report("revenue_by_category_and_band")) == [
        ("band", None, "high", 1, 1, 75_001),
        ("band", None, "low", 1, 4, 125_996),
        ("band", None, "medium", 3, 4, 126_000),
        ("band", None, "none", 1, 3, 0),
        ("both", None, "high", 1, 1, 75_001),
        ("both", "Tea", "medium", 1, 0, 0),
        ("both", "tea", "low", 1, 4, 125_996),
        ("both", "tea", "medium", 2, 4, 126_000),
        ("both", "tea", "none", 1, 3, 0),
        ("category", None, "all", 1, 1, 75_001),
        ("category", "Tea", "all", 1, 0, 0),
        ("category", "tea", "all", 4, 11, 251_996),
        ("total", None, "all", 6, 12, 326_997),
    ]


def test_best_sellers_by_category(report):
    assert collect_tuples(report("best_sellers_by_category")) == [
        ("tea", 1, "a", "Assam", 4, 3, 1),
        ("tea", 2, "b", None, 4, 3, 1),
        ("tea", 3, "e", "Earl", 3, 3, 1),
        ("tea", 4, "f", "Fennel", 0, 3, 1),
    ]


def test_revenue_at_sale_price(report):
    assert collect_tuples(report("revenue_at_sale_price")) == [
        ("2025-09", "Tea", 1, 0, 1, 75_000),
        ("2025-09", "tea", 4, 480, 0, 125_996),
        ("2025-12", "tea", 4, 0, 4, 126_000),
        ("2026-01", None, 1, 0, 1, 75_001),
        ("2026-01", "tea", 4, 120, 3, 31_499),
    ]


def test_price_moves(report):
    assert collect_tuples(report("price_moves")) == [
        (2, "a", FIRST, 150, 100, TOO_EARLY, 50.0),
        (3, "a", FIRST, 120, 150, FIRST, -20.0),
    ]


def test_price_change_summary(report):
    assert report("price_change_summary").collect() == [
        ("a", "Assam", 5, FIRST, LAST),
        ("c", "", 1, LAST, LAST),
        ("b", "Product b", 1, NEW_YEAR, NEW_YEAR),
        ("ghost", "Product ghost", 1, FIRST, FIRST),
    ]


def test_stock_change_summary(report):
    assert report("stock_change_summary").collect() == [
        ("a", "Assam", 2, 1, 2, FIRST, FIRST),
        ("d", "Dates", 1, 0, 1, NEW_YEAR, NEW_YEAR),
        ("e", "Earl", 1, 0, 1, LAST, LAST),
        ("b", "Product b", 1, 0, 1, OLD_YEAR, OLD_YEAR),
        ("ghost", "Product ghost", 1, 1, 1, FIRST, FIRST),
    ]


def test_warehouse_drift(report):
    assert values(
        report("warehouse_drift"), "id", "state", "document_date", "days_behind"
    ) == [
        ("a", "current", date(2026, 1, 15), 0),
        ("b", "stale", date(2026, 1, 15), 3),
        ("c", "missing", None, None),
        ("z", "orphan", None, None),
    ]


def test_snapshots_to_revenue(report):
    assert collect_tuples(report("snapshots_to_revenue")) == [
        ("2025-W52", "tea", 0, 3, 94_497),
        ("2026-W00", "tea", 2, 4, 0),
    ]


def test_price_band_limits(report):
    assert collect_tuples(report("approx_price_band_limits")) == [
        ("Tea", 1, 0, 0, 1, 75_001, 75_001, 75_001),
        ("tea", 5, 4, 1, 0, 120, 120, 150),
    ]


def test_daily_price(report):
    assert collect_tuples(report("daily_price")) == [
        ("a", date(2026, 1, 15), None, 7),
        ("a", date(2026, 1, 17), 0, None),
    ]
