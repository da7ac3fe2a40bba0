"""Tests for migrating exported documents. Malformed lines are synthetic."""

import hashlib
import json
from datetime import date
from pathlib import Path

from shelftally.functions.cleaning import MAX_BIGINT
from shelftally.jobs import document_migration
from shelftally.jobs.dashboards import refresh_sales_page
from shelftally.jobs.document_migration import MIGRATION_LOG_TABLE, migrate_documents
from shelftally.operators import migration, rankings, sales
from shelftally.operators.filters import DateRange
from shelftally.sources.tables import TableFolder
from tests.support import (
    at,
    make_export_lines,
    get_executed_plan,
    make_df,
    values,
    write_tables,
)


def parse_documents(spark, *documents: object):
    return migration.unnest_export(
        make_df(spark, "document_export", make_export_lines(*documents))
    )


def digest(content: str) -> str:
    return "product_" + hashlib.md5(content.encode()).hexdigest()[:8]


def test_derives_product_ids(spark):
    cases = [
        ({"_id": {"$oid": "a1"}, "id": "sữa 1/2🔥"}, "sữa 1/2🔥", "sữa_1_2__a1"),
        ({"_id": "a2", "id": "", "product_id": "p9"}, "p9", "p9_a2"),
        ({"_id": 5, "id": 0.0, "product_id": 17}, "17", "17_"),
        ({"_id": {"$oid": 5}, "id": "0"}, "0", "0_"),
        (
            {
                "id": "NULL",
                "product_id": "p9",
                "name": "Tea",
                "category": "hot",
                "price": 100,
            },
            "NULL",
            digest("Teahot100") + "_",
        ),
        ({"id": "\xa0 ", "name": None}, "\xa0 ", digest("None0") + "_"),
        (
            '{"id": false, "name": "\\"price\\": 1", "price" : 12345678.50}',
            None,
            digest('"price": 112345678.50') + "_",
        ),
        (
            {"price_history": [{"price": 1.5}], "price": 100.0},
            None,
            digest("100.0") + "_",
        ),
        ({"price": 1e30}, None, digest("1e+30") + "_"),
        ({"price": -(2**63) - 1}, None, digest("-9223372036854775809") + "_"),
        ({"_id": "m" * 60, "id": "🔥" * 300}, "🔥" * 255, "_" * 201 + "m" * 54),
    ]
    loaded_df = migration.select_loaded_documents(
        parse_documents(spark, *(case[0] for case in cases))
    )
    actual = values(loaded_df, "line_no", "original_id", "product_id")
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_duplicate_product_keeps_first_ids_and_latest_values(spark):
    first_doc = {"_id": "m", "id": "a b", "name": "old", "category": "tea", "price": 1}
    last_doc = {
        "_id": "m",
        "id": "a/b",
        "name": 7,
        "category": None,
        "promotion": "x" * 2000,
        "date": "never",
    }
    (product,) = migration.flatten_products(
        migration.select_loaded_documents(parse_documents(spark, first_doc, last_doc))
    ).collect()
    assert tuple(product) == (
        "a_b_m",
        "m",
        "a b",
        None,
        "7",
        0,
        "x" * 1000,
        None,
        0,
        0,
        0,
    )


def test_history_entries_are_loaded_or_rejected_individually(spark):
    stock_entries = [
        "note",
        {
            "date": "2025-9-5",
            "increased": 3,
            "stock_decreased": None,
            "decreased": 4,
            "note": None,
        },
        {"date": None},
        {"date": ""},
    ]
    price_entries = [{"date": 0, "price": "7₫"}, {"date": "soon"}, None]
    parsed_df = parse_documents(
        spark,
        {
            "id": "a",
            "date": "2025-09-06",
            "stock_history": json.dumps(stock_entries),
            "price_history": price_entries,
        },
        {
            "id": "b",
            "stock_history": json.dumps(stock_entries)[:-1],
            "price_history": [{"date": ""}],
        },
        {
            "id": "c",
            "stock_history": stock_entries[1],
            "price_history": json.dumps("[]"),
        },
        "",
        [{"id": "d"}],
    )
    assert migration.flatten_history(parsed_df, "stock_history").collect() == [
        (1, 1, "a_", at("2025-09-05"), 3, 0, None)
    ]
    assert migration.flatten_history(parsed_df, "price_history").collect() == [
        (1, 0, "a_", at("2025-09-06"), 7, 0, "")
    ]
    assert values(
        migration.select_rejects(parsed_df),
        "line_no",
        "stage",
        "entry_pos",
        "product_id",
        "reason",
    ) == [
        (1, "price_history", 1, "a_", "invalid_date"),
        (1, "stock_history", 2, "a_", "missing_date"),
        (1, "stock_history", 3, "a_", "invalid_date"),
        (2, "price_history", 0, "b_", "missing_date"),
        (4, "document", None, None, "not_object"),
        (5, "document", None, None, "not_object"),
    ]


def test_category_sales_are_exact_for_max_bigint_values(spark):
    sale = {"date": "2025-09-05", "stock_decreased": 1e30}
    report_df = migration.category_sales(
        parse_documents(
            spark, {"id": "a", "price": 1e30, "stock_history": [sale]}, {"id": "b"}
        )
    )
    assert values(report_df, "category", "products", "total_revenue") == [
        ("", 2, MAX_BIGINT**2)
    ]


def test_each_run_overwrites_tables_and_appends_to_log(spark, tmp_path):
    entry = {"date": "2025-09-05", "stock_decreased": 2}
    lines = [json.dumps({"id": "a", "stock_history": [entry]})] * 2 + ['{"id": "cut']
    (tmp_path / "document_export.jsonl").write_text("\n".join(lines))
    tables_dir = tmp_path / "tables"
    (log_row,) = migrate_documents(spark, tmp_path, tables_dir).collect()
    assert log_row[2:] == (
        3,
        2,
        1,
        2,
        0,
        1,
        0,
        "PARTIAL",
        "Migration completed with 1 errors and 0 duplicates skipped",
        2,
    )

    clean_dir = write_tables(
        tmp_path / "clean", document_export=make_export_lines({"id": "b"})
    )
    assert values(
        migrate_documents(spark, clean_dir, tables_dir), "run_no", "status"
    ) == [(2, "SUCCESS")]
    assert migrate_documents(
        spark, write_tables(tmp_path / "empty", document_export=[]), tables_dir
    ).isEmpty()

    folder = TableFolder(spark, tables_dir)
    assert values(folder.read("products"), "product_id") == ["b_"]
    assert folder.read("stock_history").isEmpty()
    assert values(folder.read(MIGRATION_LOG_TABLE).dropna(), "run_no", "status") == [
        (1, "PARTIAL"),
        (2, "SUCCESS"),
    ]


def test_staging_is_partitioned_by_stage_and_reason_and_rejects_are_written(
    spark, tmp_path, monkeypatch
):
    original_history_outputs = document_migration.history_outputs
    staged_partitions = set()

    def history_outputs_spy(records_df):
        staged_partitions.update(
            "/".join(Path(file).parts[-3:-1]) for file in records_df.inputFiles()
        )
        return original_history_outputs(records_df)

    monkeypatch.setattr(document_migration, "history_outputs", history_outputs_spy)
    entries = [{"date": "2025-09-05"}, None, {"date": "someday"}, {}]
    document = {"id": "a", "stock_history": entries, "price_history": entries}
    lines = make_export_lines(
        document,
        document,
        {"id": "b", "stock_history": None, "price_history": []},
        '{"id": "cut',
    )
    folder = write_tables(tmp_path, document_export=lines)
    count_columns = (
        "total_processed",
        "products_stored",
        "stock_records",
        "price_records",
        "errors",
    )
    assert values(migrate_documents(spark, folder, folder), *count_columns) == [
        (4, 2, 2, 2, 9)
    ]
    date_rejects = [
        (history, reason)
        for history in migration.HISTORIES
        for reason in ("invalid_date", "missing_date")
    ]
    rejects_df = TableFolder(spark, folder).read("migration_rejects")
    assert values(rejects_df, "stage", "reason") == sorted(
        [("document", "not_object"), *date_rejects * 2]
    )
    assert (
        len(staged_partitions) == 8
        and "stage=document/reason=not_object" in staged_partitions
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_sales_page_aggregates_materialized_reports_without_recomputing(
    spark, tmp_path, monkeypatch
):
    source_tables = {}

    def spy_on(module, name):
        report_fn = getattr(module, name)

        def report_spy(df):
            source_tables[name] = {Path(file).parts[-3] for file in df.inputFiles()}
            return report_fn(df)

        monkeypatch.setattr(module, name, report_spy)

    spy_on(rankings, "seller_coverage")
    spy_on(sales, "category_overview")
    products = [
        {"product_id": "a", "category": "tea", "price": 5},
        {"product_id": "blank"},
    ]
    movements = [
        {"id": 1, "product_id": "a", "date": at("2025-09-05"), "stock_decreased": 2}
    ] * 2
    folder = write_tables(
        tmp_path, products=products, stock_history=movements, price_history=[]
    )
    page_dir = tmp_path / "page"
    summary_df = refresh_sales_page(
        spark, folder, page_dir, DateRange(date(2025, 9, 1), date(2025, 9, 30))
    )
    assert values(summary_df, "sellers_with_sales", "sellers_without_sales") == [(1, 1)]
    assert TableFolder(spark, page_dir).read("category_overview").collect() == [
        (1, 20, 20.0)
    ]
    assert source_tables == {
        "seller_coverage": {"best_sellers"},
        "category_overview": {"category_analysis"},
    }


def test_sales_page_reads_migrated_tables(spark, tmp_path):
    document = {
        "id": "a",
        "category": "tea",
        "price": "50 ₫",
        "stock_history": [{"date": "2025-9-5", "decreased": 2}] * 2,
    }
    folder = write_tables(tmp_path, document_export=make_export_lines(document))
    migrate_documents(spark, folder, folder)
    summary_df = refresh_sales_page(
        spark, folder, tmp_path / "page", DateRange(date(2025, 9, 1), date(2025, 9, 30))
    )
    assert values(summary_df, "total_revenue", "top_categories") == [(200, "tea")]
    assert (
        len(
            set(
                values(
                    TableFolder(spark, tmp_path / "page").read("stock_history_list"),
                    "id",
                )
            )
        )
        == 2
    )


def test_export_line_numbering_avoids_second_shuffle(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ids = [None, None, "0", *map(str, range(2000))]
    documents_df = make_df(
        spark, "product_documents", [{"mongo_id": key} for key in ids]
    )
    lines_df = migration.to_export_lines(documents_df).selectExpr(
        "line_no", "get_json_object(doc, '$._id') AS mongo_id"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(lines_df, capsys)
    assert sorted(lines_df.collect()) == list(
        enumerate([None, None, *sorted(ids[2:])], start=1)
    )
    assert migration.to_export_lines(documents_df.limit(0)).isEmpty()
