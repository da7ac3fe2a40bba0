"""Tests for importing documents, response files and exports. Malformed inputs are synthetic."""

import json
import os
from collections import Counter
from datetime import date

import pytest

from shelftally.jobs import cycles
from shelftally.jobs.document_load import import_documents, upsert_documents
from shelftally.jobs.document_migration import migrate_documents
from shelftally.jobs.response_import import import_responses
from shelftally.jobs.snapshot_load import (
    load_counted_categories,
    load_listed_categories,
)
from shelftally.operators.filters import DateRange
from shelftally.plans.loads.queries import nightly_incremental_load
from shelftally.sources.tables import TableFolder
from shelftally.streaming.loads import stream_migration
from tests.support import (
    assert_same_rows,
    at,
    make_export_lines,
    make_listing_body,
    poll,
    response,
    values,
    variant,
    write_tables,
)

HISTORY_TABLES = ("sales_history", "stock_history", "price_history")
TEA_CATEGORY_URLS = [{"line_no": 1, "line": "https://shop.example/tea"}]


def try_parse_json(value: object) -> object:
    try:
        return json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return value


def test_import_stores_or_quarantines_every_id_value_and_history_entry(
    spark, shop, tmp_path
):
    stored_by_id = {
        row.mongo_id: row for row in import_documents(spark, shop, tmp_path).collect()
    }
    folder = TableFolder(spark, tmp_path)
    rejected_counts = Counter(
        (row.line_no, row.field) for row in folder.read("rejected_values").collect()
    )
    rejected_line_nos = set(values(folder.read("rejected_lines"), "line_no"))
    lines = values(TableFolder(spark, shop).read("document_export"), "line_no", "doc")
    exported_docs = [
        (line_no, json.loads(line))
        for line_no, line in lines
        if line_no not in rejected_line_nos
    ]
    latest_by_id = {
        doc["_id"]["$oid"] if isinstance(doc["_id"], dict) else doc["_id"]: (
            line_no,
            doc,
        )
        for line_no, doc in exported_docs
    }

    assert latest_by_id.keys() == stored_by_id.keys()
    for mongo_id, (line_no, source) in latest_by_id.items():
        row, source_id = stored_by_id[mongo_id], source.get("id") or source.get(
            "product_id"
        )
        assert not source_id or row.id == str(source_id)
        for key in (
            "price",
            "original_price",
            "stock_quantity",
            "total_sold",
            "date",
            "name",
        ):
            assert (
                source.get(key) is None
                or row[key] is not None
                or rejected_counts[line_no, key]
            )
        for history in HISTORY_TABLES:
            entries = try_parse_json(source.get(history))
            expected_count = (
                len(entries)
                if isinstance(entries, list)
                else source.get(history) is not None
            )
            closing_entry_count = (
                len(row[history] or ())
                + rejected_counts[line_no, history]
                - expected_count
            )
            assert closing_entry_count in (
                (0, 1) if history == "sales_history" else (0,)
            )
        movements = try_parse_json(source.get("stock_history"))
        if isinstance(movements, list):
            source_decreases = [
                entry.get("stock_decreased", entry.get("decreased"))
                for entry in movements
                if isinstance(entry, dict)
            ]
            stored_decreases = [
                entry.stock_decreased for entry in row.stock_history if entry
            ]
            assert Counter(
                decrease for decrease in source_decreases if type(decrease) is int
            ) <= Counter(stored_decreases)


def test_feed_overlapping_import_does_not_overcount_units(spark, tmp_path):
    sales_history = [
        {"date": "2026-1-19", "total_sold": "1000", "sold_in_date": 5},
        {"date": "2026-01-18", "total_sold": 995},
    ]
    common_fields = {
        "date": {"$date": "2026-01-19T08:00:00Z"},
        "total_sold": 1000,
        "price": "50 ₫",
    }
    lines = make_export_lines(
        {
            "_id": "1",
            "product_id": "a",
            "sales_history": json.dumps(sales_history),
            **common_fields,
        },
        {
            "_id": "2",
            "id": "b",
            "sales_history": json.dumps(sales_history)[:-9],
            "shelf": "B4",
            **common_fields,
        },
        {"_id": "3", "id": "c", **common_fields},
    )
    readings = [
        ("2026-01-18 10:00", 995),
        ("2026-01-19 10:00", 1000),
        ("2026-01-20 10:00", 1002),
    ]
    feed = [
        poll(seq, *reading, product_id=product)
        for product in "abc"
        for seq, reading in enumerate(readings)
    ]
    folder = write_tables(tmp_path, document_export=lines, observations=feed)
    imported_df = import_documents(spark, folder, folder)
    assert values(imported_df, "id", "price", "date") == [
        (product, 50, "2026-01-19") for product in "abc"
    ]
    rejected_df = TableFolder(spark, folder).read("rejected_values")
    assert values(rejected_df, "field", "reason") == [
        ("sales_history", "unreadable"),
        ("shelf", "no_column"),
    ]
    assert values(upsert_documents(spark, folder, folder), "id", "sales_history") == [
        (
            "a",
            [
                ("2026-01-18", 995, None),
                ("2026-01-19", 1000, 5),
                ("2026-01-20", 1002, 2),
            ],
        ),
        ("b", [("2026-01-19", 1000, 0), ("2026-01-20", 1002, 2)]),
        ("c", [("2026-01-19", 1000, 0), ("2026-01-20", 1002, 2)]),
    ]


def test_cycle_detects_price_only_change_and_ignores_identical_export(
    spark, tmp_path, monkeypatch
):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"

    def run_cycle(price: int, timestamp: str) -> bool:
        stock_history = [{"date": "2025-09-05", "stock_decreased": 2}]
        lines = make_export_lines(
            {"id": "a", "price": price, "stock_history": stock_history}, {"id": "b"}
        )
        landing_dir = write_tables(tmp_path / f"landing-{price}", document_export=lines)
        return (
            cycles.migrate_and_refresh(
                spark, landing_dir, tables_dir, output_dir, at(timestamp)
            )
            .first()
            .changed
        )

    assert run_cycle(100, "2026-01-16 01:00")
    initial_tables = TableFolder(spark, tables_dir)
    assert not run_cycle(100, "2026-01-16 02:00")
    for name in ("products", "stock_history"):
        assert_same_rows(
            TableFolder(spark, tables_dir).read(name), initial_tables.read(name)
        )
        assert set(values(initial_tables.read(name), "created_at")) == {
            at("2026-01-16 01:00")
        }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cycles, "migrated_category_sales", lambda *_: 1 / 0)
        run_cycle(999, "2026-01-16 03:00")
    assert run_cycle(999, "2026-01-16 04:00")
    assert values(
        TableFolder(spark, tables_dir).read("products"),
        "product_id",
        "created_at",
        "updated_at",
    ) == [
        ("a_", at("2026-01-16 01:00"), at("2026-01-16 03:00")),
        ("b_", at("2026-01-16 01:00"), at("2026-01-16 01:00")),
    ]
    assert values(
        TableFolder(spark, output_dir).read(cycles.CATEGORY_REPORT_TABLE),
        "total_revenue",
    ) == [1998]


def test_response_import_reads_whole_files_and_is_idempotent(spark, tmp_path):
    indented_body = json.dumps(
        json.loads(make_listing_body({"variants": [variant("sữa")]})),
        indent=2,
        ensure_ascii=False,
    )
    bodies = {
        "response_tea_page_1.json": indented_body,
        "response_a%2Fb+c_page_9_page_2.json": '{"cut',
        "notes.json": "{}",
    }
    run_dir = tmp_path / "files" / "7"
    run_dir.mkdir(parents=True)
    for name, body in bodies.items():
        (run_dir / name).write_text(body, encoding="utf-8")
    landing_dir = write_tables(tmp_path / "landing", category_urls=TEA_CATEGORY_URLS)
    initial_rows = import_responses(spark, str(run_dir.parent), landing_dir).collect()
    os.utime(run_dir / "response_tea_page_1.json", (0, 0))
    reimported_df = import_responses(spark, str(run_dir.parent), landing_dir)
    assert_same_rows(reimported_df, initial_rows)
    assert values(reimported_df, "run_id", "slug", "page", "body") == [
        (7, "a/b+c_page_9", 2, '{"cut'),
        (7, "tea", 1, indented_body),
    ]
    assert values(
        load_listed_categories(spark, landing_dir, tmp_path / "tables"),
        "variants_loaded",
    ) == [1]


def test_json_lines_stream_continues_from_full_migration(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    feed_dir = tmp_path / "feed"
    lines = [
        json.dumps({"id": "a", "name": name, "stock_history": [{"date": "2025-09-05"}]})
        for name in "wxyz"
    ]
    migrate_documents(
        spark,
        write_tables(tmp_path / "landing", document_export=make_export_lines(lines[0])),
        tables_dir,
    )
    feed_dir.mkdir()
    for name, content in (("b.jsonl", lines[1:3]), ("a.jsonl", lines[3:])):
        (feed_dir / name).write_text("\n".join(content))
        stream_migration(
            spark, str(feed_dir), tables_dir, json_lines=True
        ).awaitTermination()
    folder = TableFolder(spark, tables_dir)
    (product,) = folder.read("products").collect()
    assert product.name == "z" and product.created_at < product.updated_at
    assert values(
        folder.read("stock_history").dropna(subset="created_at"), "line_no"
    ) == [1, 2, 3, 4]


def write_three_day_tables(folder) -> str:
    polls = [
        ("2026-01-15", "a", 1),
        ("2026-01-16", "a", 2),
        ("2026-01-16", "old", 3),
        ("2026-01-17", "b", 4),
    ]
    pages = [
        response(key, variant(*variant_args), moment=day, run_id=key)
        for key, (day, *variant_args) in enumerate(polls)
    ]
    newer_products = [{"product_id": "old", "price": 9, "updated_at": at("2026-02-01")}]
    snapshots = {"price_snapshots": [], "stock_snapshots": []}
    return write_tables(
        folder,
        category_urls=TEA_CATEGORY_URLS,
        listing_pages=pages,
        products=newer_products,
        **snapshots,
    )


def test_nightly_load_reports_upsert_actions_per_run(spark, tmp_path):
    report_df = nightly_incremental_load(spark, write_three_day_tables(tmp_path))
    assert values(
        report_df,
        "run_no",
        "product_id",
        "action",
        "price",
        "created_at",
        "price_days",
        "stock_days",
    ) == [
        (1, "a", "inserted", 1, at("2026-01-15"), 1, 1),
        (2, "a", "updated", 2, at("2026-01-15"), 2, 2),
        (2, "old", "unchanged", 9, None, 1, 1),
        (3, "b", "inserted", 4, at("2026-01-17"), 1, 1),
    ]


def test_loading_new_day_does_not_rewrite_other_partitions(spark, tmp_path):
    landing_dir = write_three_day_tables(tmp_path / "landing")
    tables_dir = tmp_path / "tables"
    load_listed_categories(
        spark, landing_dir, tables_dir, dates=DateRange(end=date(2026, 1, 15))
    )
    files_before = set(
        TableFolder(spark, tables_dir).read("price_snapshots").inputFiles()
    )
    load_listed_categories(
        spark,
        landing_dir,
        tables_dir,
        dates=DateRange(date(2026, 1, 16), date(2026, 1, 16)),
    )
    files_after = set(
        TableFolder(spark, tables_dir).read("price_snapshots").inputFiles()
    )
    assert files_before < files_after and all(
        "day=2026-01-16" in file for file in files_after - files_before
    )


def test_single_day_counted_load_preserves_report_rows_of_other_crawls(spark, tmp_path):
    page = {"url": "https://shop.example/tea", "captured_at": at("2026-01-15")}
    write_three_day_tables(tmp_path)
    write_tables(
        tmp_path,
        category_pages=[{"capture_id": key, "run_id": key, **page} for key in range(4)],
    )
    for day in (date(2026, 1, 15), date(2026, 1, 17)):
        report_df = load_counted_categories(
            spark, tmp_path, tmp_path, dates=DateRange(day, day)
        )
    assert values(report_df, "run_id", "variants_loaded", "new_products") == [
        (0, 1, 1),
        (3, 1, 1),
    ]
