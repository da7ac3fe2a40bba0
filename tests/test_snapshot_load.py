"""Tests for loading and maintaining the products table and the daily snapshots."""

from datetime import date

import pytest

from shelftally.jobs import maintenance, snapshot_load
from shelftally.operators.filters import DateRange
from shelftally.sources.tables import TableFolder
from tests.support import (
    assert_same_rows,
    at,
    poll,
    response,
    values,
    variant,
    write_tables,
)

URLS = [
    {"line_no": 1, "line": "https://shop.example/tea"},
    {"line_no": 2, "line": "https://shop.example/milk"},
]
SEPTEMBER = DateRange(date(2025, 9, 1), date(2025, 9, 30))


def test_nightly_load_creates_tables_and_is_idempotent(spark, tmp_path):
    pages = [
        response(
            1,
            variant("a", price=1),
            variant("a", price=2),
            variant(None),
            moment="2026-01-20 10:00",
        ),
        response(2, variant("a", price=3), run_id=2, moment="2026-01-19 10:00"),
        # Simulate a truncated response body.
        response(3, slug="milk", body='{"data": {'),
        response(4, variant("b"), slug="unlisted"),
    ]
    landing_path = write_tables(tmp_path, category_urls=URLS, listing_pages=pages)
    tables_path = tmp_path / "tables"
    report_df = snapshot_load.load_listed_categories(spark, landing_path, tables_path)
    first_load = TableFolder(spark, tables_path)

    assert values(report_df, "slug", "variants_loaded", "variants_rejected") == [
        ("milk", 0, 0),
        ("tea", 3, 1),
    ]
    assert values(
        first_load.read("products"),
        "product_id",
        "price",
        "date",
        "created_at",
        "updated_at",
    ) == [("a", 2, at("2026-01-20"), at("2026-01-19 10:00"), at("2026-01-20 10:00"))]
    assert values(first_load.read("price_snapshots"), "date", "price") == [
        (date(2026, 1, 19), 3),
        (date(2026, 1, 20), 2),
    ]
    assert values(first_load.read("skipped_pages"), "slug", "reason") == [
        ("milk", "unparsable")
    ]
    assert values(first_load.read("rejected_variants"), "variant_pos", "reason") == [
        (2, "bad_id")
    ]

    snapshot_load.load_listed_categories(spark, landing_path, tables_path)
    for name in first_load.names():
        assert_same_rows(
            TableFolder(spark, tables_path).read(name), first_load.read(name)
        )


def test_backfill_fills_gaps_without_overwriting_newer_records(spark, tmp_path):
    newer_snapshot = {
        "product_id": "a",
        "date": date(2025, 9, 5),
        "price": 9,
        "created_at": at("2025-09-05 11:00"),
    }
    folder = write_tables(
        tmp_path,
        listing_pages=[
            response(1, variant("a"), moment="2025-09-05 10:00"),
            response(2, variant("b"), run_id=2),
        ],
        products=[{"product_id": "a", "price": 7, "updated_at": at("2026-01-15")}],
        price_snapshots=[newer_snapshot],
    )
    snapshot_load.backfill(spark, folder, folder, SEPTEMBER)
    tables = TableFolder(spark, folder)
    assert values(tables.read("products"), "product_id", "price") == [("a", 7)]
    assert values(tables.read("price_snapshots"), "price") == [9]
    assert values(tables.read("stock_snapshots"), "date", "stock_quantity") == [
        (date(2025, 9, 5), 5)
    ]


def test_backfill_filters_by_slug_and_writes_to_target_date(spark, tmp_path):
    pages = [
        response(1, variant("a", stock=1), moment="2025-09-05 10:00"),
        response(2, variant("a", stock=2), moment="2025-09-06 10:00"),
        response(3, variant("b"), moment="2025-09-06 10:00", slug="milk"),
    ]
    folder = write_tables(tmp_path, listing_pages=pages)
    snapshot_load.backfill(
        spark, folder, folder, SEPTEMBER, slug="tea", target_date=date(2025, 8, 1)
    )
    tables = TableFolder(spark, folder)
    assert tables.read("stock_snapshots").collect() == [
        ("a", date(2025, 8, 1), 2, at("2025-09-06 10:00"))
    ]
    assert values(tables.read("products"), "date") == [at("2025-08-01")]


def test_backfill_requires_start_and_end_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="start and an end"):
        snapshot_load.backfill(
            spark, tmp_path, tmp_path, DateRange(start=date(2025, 9, 1))
        )


def test_load_counted_categories_is_idempotent(spark, tmp_path):
    capture = {
        "capture_id": 1,
        "run_id": 1,
        "url": "https://shop.example/tea/",
        "captured_at": at("2026-01-20"),
    }
    folder = write_tables(
        tmp_path,
        category_pages=[
            capture,
            capture | {"capture_id": 2, "html": "<span>8 sản phẩm</span>"},
        ],
        listing_pages=[
            response(1, variant("a"), variant("b"), variant("b"), None),
            response(2, variant("c"), run_id=2),
        ],
        products=[{"product_id": "a"}],
    )
    for _ in range(2):
        assert snapshot_load.load_counted_categories(
            spark, folder, folder
        ).collect() == [(1, "tea", 8, 1, 3, 1, 1)]
        assert values(TableFolder(spark, folder).read("products"), "product_id") == [
            "a",
            "b",
        ]


def test_product_upsert_overwrites_with_nulls_but_preserves_mongo_id_and_created_at(
    spark, tmp_path
):
    existing_product = {
        "product_id": "a",
        "mongo_id": "m",
        "name": "old",
        "updated_at": at("2026-01-15 10:00"),
    }
    observations = [
        poll(1, "2026-01-15 10:00", name="loses"),
        poll(2, "2026-01-15 10:00", name=None, price=4),
    ]
    folder = write_tables(
        tmp_path, products=[existing_product], observations=observations
    )
    products_df = snapshot_load.merge_products(spark, folder, folder)
    assert values(products_df, "mongo_id", "name", "price", "created_at") == [
        ("m", None, 4, None)
    ]


def test_stock_snapshot_merge_reports_actions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_snapshot(product_id: str, day: int, created_at: str | None) -> dict:
        key = {"product_id": product_id, "date": date(2026, 1, day)}
        return key | {"stock_quantity": 5, "created_at": created_at and at(created_at)}

    existing_rows = [
        make_snapshot("same", 15, "2026-01-15 10:00"),
        make_snapshot("unstamped", 15, None),
        make_snapshot("quiet", 14, None),
    ]
    polled_ids = ["same", "unstamped", "new"]
    observations = [
        poll(seq, "2026-01-15 10:00", stock=5, product_id=pid)
        for seq, pid in enumerate(polled_ids)
    ]
    folder = write_tables(
        tmp_path,
        stock_snapshots=existing_rows,
        observations=observations + [poll(9, "2026-01-14", stock=None)],
    )

    assert dict(
        values(
            snapshot_load.merge_stock_snapshots(spark, folder, folder),
            "product_id",
            "action",
        )
    ) == {
        "same": "unchanged",
        "unstamped": "updated",
        "new": "inserted",
        "quiet": "unchanged",
    }
    assert (
        values(snapshot_load.merge_stock_snapshots(spark, folder, folder), "action")
        == ["unchanged"] * 4
    )
    assert "action" not in TableFolder(spark, folder).read("stock_snapshots").columns
    assert {path.name for path in tmp_path.glob("stock_snapshots/*/day=*")} == {
        "day=2026-01-15"
    }


def write_tables_with_null_audit_times(folder) -> str:
    timestamped_row = {
        "product_id": "a",
        "date": date(2026, 1, 14),
        "stock_quantity": 9,
        "created_at": at("2026-01-14 09:00"),
    }
    return write_tables(
        folder,
        products=[
            {"product_id": "a", "stock_quantity": 1, "updated_at": at("2026-01-15")}
        ],
        stock_snapshots=[
            timestamped_row,
            {"product_id": "a", "date": date(2026, 1, 15), "stock_quantity": 4},
        ],
        price_snapshots=[],
        listing_pages=[response(1, variant("b"), moment="2025-09-05 10:00")],
    )


def test_audit_time_repair_rewrites_only_partitions_with_nulls_and_is_idempotent(
    spark, tmp_path
):
    folder = write_tables_with_null_audit_times(tmp_path)
    run_time = at("2026-03-08 02:30")
    report_df = maintenance.repair_audit_times(spark, folder, run_time)
    assert values(
        report_df, "table_name", "column_name", "nulls_fixed", "nulls_left", "latest"
    ) == [
        ("price_snapshots", "created_at", 0, 0, None),
        ("products", "created_at", 1, 0, run_time),
        ("products", "updated_at", 0, 0, at("2026-01-15")),
        ("stock_snapshots", "created_at", 1, 0, run_time),
    ]
    assert (
        values(maintenance.repair_audit_times(spark, folder, run_time), "nulls_fixed")
        == [0] * 4
    )
    assert [path.name for path in tmp_path.glob("stock_snapshots/*/day=*")] == [
        "day=2026-01-15"
    ]


def test_maintenance_publishes_reports_and_is_idempotent(spark, tmp_path):
    folder = write_tables_with_null_audit_times(tmp_path)
    for _ in range(2):
        state_df = maintenance.maintain_snapshots(
            spark, folder, folder, SEPTEMBER, at("2026-01-16"), date(2026, 1, 15)
        )
        assert sorted(state_df.collect()) == [
            ("a", 1, 2, 0, 13, -5, False),
            ("b", 5, 1, 1, 5, None, True),
        ]
    tables = TableFolder(spark, folder)
    assert values(tables.read("inconsistent_products"), "product_id") == ["a"]
    assert values(tables.read("stock_changes"), "stock_change") == [None, -5]
