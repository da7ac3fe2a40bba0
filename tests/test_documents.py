"""Tests for the document store, its archive and the warehouse export."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, struct, transform

from shelftally.jobs import warehouse_export
from shelftally.jobs.archive import archive_responses
from shelftally.jobs.document_load import (
    DOCUMENTS_TABLE,
    import_documents,
    load_documents,
    rebuild_documents,
    upsert_documents,
)
from shelftally.operators import warehouse
from shelftally.operators.documents import apply_observations
from shelftally.operators.filters import DateRange
from shelftally.sources.tables import SchemaMismatchError, TableFolder
from tests.brute_force import make_edge_case_feed, build_new_documents, get_valid_polls
from tests.support import (
    assert_same_rows,
    at,
    make_export_lines,
    make_df,
    poll,
    response,
    values,
    variant,
    write_tables,
)

TODAY = "2026-01-15"


def document(mongo_id: str, product_id: str | None, **fields) -> dict:
    numeric_fields = {
        "stock_quantity": 1,
        "total_sold": 2,
        "price": 3,
        "original_price": 4,
    }
    return {
        "mongo_id": mongo_id,
        "id": product_id,
        "date": TODAY,
        **numeric_fields,
    } | fields


def test_new_documents_match_brute_force(spark, any_cut):
    feed = make_edge_case_feed(11)
    documents_df = apply_observations(
        make_df(spark, DOCUMENTS_TABLE, []), make_df(spark, "observations", feed)
    )
    assert_same_rows(documents_df, build_new_documents(get_valid_polls(feed)))


def test_incremental_load_resumed_midday_matches_full_load(spark, tmp_path, any_cut):
    feed = make_edge_case_feed(12)
    cutoff = feed[len(feed) // 2]["observed_at"]
    for batch_no, batch in enumerate(
        [[row for row in feed if row["observed_at"] <= cutoff], feed, feed]
    ):
        landing = write_tables(tmp_path / str(batch_no), observations=batch)
        documents_df = upsert_documents(spark, landing, tmp_path / "store")
    assert_same_rows(documents_df, build_new_documents(get_valid_polls(feed)))


def test_each_history_resumes_from_its_own_last_entry(spark):
    existing_documents = [
        document(
            "1",
            "amended",
            sales_history=[{"date": TODAY, "total_sold": 90, "sold_in_date": 4}],
            stock_history=[
                {
                    "date": TODAY,
                    "stock_quantity": 8,
                    "stock_increased": None,
                    "stock_decreased": 1,
                }
            ],
            price_history=[
                {"date": TODAY, "price": 1},
                {"date": "someday", "price": 2},
            ],
        ),
        document(
            "2", "blank", sales_history=None, stock_history=[None], price_history=[]
        ),
        document("3", "blank"),
        document("4", "seen", last_observed_at=at(f"{TODAY} 10:00")),
        document("5", None),
    ]
    product_ids = ["amended", "blank", "seen"]
    feed = [
        poll(seq, f"{TODAY} 10:00", 100, 5, product_id=product_id, price=9)
        for seq, product_id in enumerate(product_ids)
    ]
    existing_df = make_df(spark, DOCUMENTS_TABLE, existing_documents)
    updated_df = apply_observations(existing_df, make_df(spark, "observations", feed))
    amended, blank, *unchanged = updated_df.orderBy("mongo_id").collect()

    assert amended.sales_history == [(TODAY, 100, 14)]
    assert amended.stock_history == [(TODAY, 5, 0, 4)]
    assert amended.price_history == [
        (TODAY, 1, None),
        ("someday", 2, None),
        (TODAY, 9, None),
    ]
    assert (amended.price, amended.original_price) == (9, None)
    assert blank.sales_history == [(TODAY, 100, 100)]
    assert blank.stock_history == [None, (TODAY, 5, 0, 0)]
    assert unchanged == existing_df.orderBy("mongo_id").collect()[2:]


def test_upsert_preserves_unknown_fields(spark, tmp_path):
    existing_df = make_df(
        spark,
        DOCUMENTS_TABLE,
        [document("1", "a", price_history=[{"date": TODAY, "price": 1}])],
    )
    history_with_note = transform(
        "price_history", lambda entry: entry.withField("note", lit("checked"))
    )
    existing_df.withColumns(
        {"shelf": lit("B4"), "price_history": history_with_note}
    ).write.parquet(f"{tmp_path}/{DOCUMENTS_TABLE}.parquet")
    write_tables(
        tmp_path,
        observations=[
            poll(1, f"{TODAY} 10:00", price=2),
            poll(2, "2026-01-16 10:00", price=3),
        ],
    )
    (updated,) = upsert_documents(spark, tmp_path, tmp_path).collect()
    assert updated.shelf == "B4"
    assert [(entry.price, entry.note) for entry in updated.price_history] == [
        (2, "checked"),
        (3, None),
    ]


def test_exported_documents_are_imported_unchanged(spark, shop, tmp_path):
    documents_df = TableFolder(spark, shop).read(DOCUMENTS_TABLE)
    exported_df = documents_df.withColumn(
        "_id", struct(col("mongo_id").alias("$oid"))
    ).drop("mongo_id")
    exported_df.write.json(f"{tmp_path}/document_export.jsonl", ignoreNullFields=False)
    assert_same_rows(
        import_documents(spark, tmp_path, tmp_path / "store"), documents_df
    )


def test_import_keeps_last_line_per_document_and_quarantines_invalid_lines(
    spark, tmp_path
):
    # The malformed lines are synthetic.
    lines = make_export_lines(
        {"_id": "m", "price": 1},
        {"_id": "m", "id": 7, "price": "free"},
        {"id": "a"},
        '{"_id": "cut',
    )
    folder = write_tables(tmp_path, document_export=lines)
    assert values(
        import_documents(spark, folder, folder), "mongo_id", "id", "price"
    ) == [("m", "7", None)]
    rejected_df = TableFolder(spark, folder).read("rejected_lines")
    assert values(rejected_df, "line_no", "reason") == [
        (3, "missing_id"),
        (4, "not_object"),
    ]


def test_rebuild_overwrites_store(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        product_documents=[document("1", "old")],
        observations=[poll(1, TODAY)],
    )
    rebuild_documents(spark, folder, folder)
    assert values(TableFolder(spark, folder).read(DOCUMENTS_TABLE), "id") == ["a"]


def test_load_archives_quarantines_and_is_idempotent(spark, tmp_path):
    pages = [
        response(1, variant("a"), variant("b", price="x")),
        response(2, variant("c"), slug="milk"),
        response(3, status_code=503),
    ]
    landing = write_tables(tmp_path / "landing", listing_pages=pages)
    store = tmp_path / "store"
    report_df = load_documents(spark, landing, store)
    assert values(report_df, "slug", "listed", "variants_loaded") == [
        ("milk", 1, 1),
        ("tea", 1, 1),
    ]
    first_version = TableFolder(spark, store)
    load_documents(spark, landing, store, slug="tea")

    folder = TableFolder(spark, store)
    assert_same_rows(folder.read(DOCUMENTS_TABLE), first_version.read(DOCUMENTS_TABLE))
    assert values(folder.read("skipped_pages"), "response_id", "reason") == [
        (3, "http_error")
    ]
    assert values(folder.read("rejected_variants"), "product_id", "reason") == [
        ("b", "bad_number")
    ]

    load_documents(spark, store / "archive", tmp_path / "replayed")
    assert_same_rows(
        TableFolder(spark, tmp_path / "replayed").read(DOCUMENTS_TABLE),
        folder.read(DOCUMENTS_TABLE),
    )


def test_archive_preserves_bodies_and_overwrites_individual_day_partitions(
    spark, tmp_path
):
    # The malformed bodies are synthetic.
    bodies = [None, "", ' {"cut": "b\\u00e1nh\r\n', "🔥\u2028\x00\"'\\"]
    pages = [
        response(key, body=body, moment="2025-03-09 02:30:00.000123")
        for key, body in enumerate(bodies)
    ]
    first_landing = write_tables(
        tmp_path / "first",
        listing_pages=pages * 2 + [response(8), response(9, status_code=500)],
    )
    archive_responses(spark, first_landing, tmp_path / "archive")
    second_landing = write_tables(
        tmp_path / "second",
        listing_pages=[response(7), response(6, moment="2025-03-09")],
    )
    archived_df = archive_responses(
        spark, second_landing, tmp_path / "archive", DateRange(start=date(2026, 1, 20))
    )

    assert_same_rows(archived_df.drop("date"), pages + [response(7)])
    for path in (Path(uri.removeprefix("file://")) for uri in archived_df.inputFiles()):
        assert {
            f"day={json.loads(line)['date']}" for line in path.read_bytes().splitlines()
        } == {path.parent.name}


def test_export_upserts_valid_documents_and_rejects_invalid_ones(spark, tmp_path):
    documents = [
        document("1", "a", name="loses"),
        document(
            "2",
            "a",
            name="it's",
            sales_history=[{"date": TODAY, "total_sold": None, "sold_in_date": 2}],
        ),
        document("3", "a", price=None),
        document("4", "b", stock_history=[None]),
        document("5", "c", date="2026-1-5"),
        document("6", None),
        document("7", "new"),
    ]
    existing_rows = [
        {"id": "a", "description": "gone", "date": date(2030, 1, 1)},
        {"id": "b", "name": "stays"},
    ]
    folder = write_tables(
        tmp_path, product_documents=documents, warehouse_products=existing_rows
    )
    merged_df = warehouse_export.export_documents(spark, folder, folder)

    text_values = values(merged_df, "id", "name", "description")
    assert text_values == [
        ("a", "it s", None),
        ("b", "stays", None),
        ("new", None, None),
    ]
    assert values(merged_df, "id", "sales_history")[0] == (
        "a",
        [(date(2026, 1, 15), 2.0)],
    )
    assert values(
        TableFolder(spark, folder).read("rejected_documents"), "mongo_id", "reason"
    ) == [
        ("3", "missing_number"),
        ("4", "invalid_stock_history"),
        ("5", "invalid_date"),
        ("6", "missing_id"),
    ]
    assert_same_rows(
        warehouse_export.export_documents(spark, folder, folder), merged_df
    )


def test_schema_mismatch_leaves_warehouse_unchanged(spark, tmp_path):
    store = write_tables(tmp_path / "store", product_documents=[document("1", "a")])
    extra_column_df = make_df(spark, "warehouse_products", [{"id": "a"}]).withColumn(
        "category", lit("tea")
    )
    extra_column_df.write.parquet(f"{tmp_path}/warehouse/warehouse_products.parquet")
    with pytest.raises(SchemaMismatchError, match="category"):
        warehouse_export.export_documents(spark, store, tmp_path / "warehouse")
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == [
        "warehouse_products.parquet"
    ]


def test_crawl_to_warehouse_recovers_from_failure_between_stages(
    spark, tmp_path, monkeypatch
):
    urls = [{"line_no": 1, "line": "https://shop.example/tea/?sort=1"}]
    pages = [
        response(1, variant("a")),
        response(2, variant("b"), page=2),
        response(3, variant("c"), slug="milk"),
    ]
    folders = (
        write_tables(tmp_path, category_urls=urls, listing_pages=pages),
        tmp_path / "store",
        tmp_path / "out",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse_export, "export_documents", lambda *_: 1 / 0)
        warehouse_export.crawl_to_warehouse(spark, *folders)
    merged_df = warehouse_export.crawl_to_warehouse(spark, *folders)
    assert values(merged_df, "id", "sales_history") == [
        ("a", [(date(2026, 1, 20), 0.0)])
    ]


def test_monthly_sales_use_last_daily_price_and_skip_non_finite_values(spark):
    day1, day2, day3 = (date(2026, 1, day) for day in (1, 2, 3))
    sales = [
        (day1, 2),
        (day1, 3),
        (day2, 7),
        (day3, 1),
        (day1, float("nan")),
        (day1, float("inf")),
        (None, 5),
    ]
    prices = [(day1, 100), (day1, 10), (day2, 4), (day2, float("nan"))]
    row = {
        "id": "a",
        "sales_history": [None]
        + [{"date": day, "sold_in_date": units} for day, units in sales],
        "price_history": [{"date": day, "price": price} for day, price in prices]
        + [None],
    }
    report_df = warehouse.monthly_sales(
        make_df(spark, "warehouse_products", [row, {"id": "b"}])
    )
    assert report_df.collect() == [("2026-01", 1, 13.0, 50.0, 8.0)]
