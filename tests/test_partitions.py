"""Tests for day-partitioned and bucketed tables, and for operations that must not depend on scratch space."""

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shelftally.jobs import snapshot_load
from shelftally.jobs.archive import ARCHIVE_TABLE, extend_archive
from shelftally.jobs.document_migration import migrate_documents
from shelftally.jobs.maintenance import partition_tables
from shelftally.jobs.range_reports import report_range
from shelftally.operators import sales
from shelftally.operators.daily import FEED_ORDER, daily_sales
from shelftally.operators.filters import DateRange
from shelftally.operators.migration import HISTORIES
from shelftally.operators.upserts import with_snapshot_date
from shelftally.plans.index import discover_queries
from shelftally.session import run_concurrently
from shelftally.sources import buckets, files
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import Append, TableFolder
from tests.support import (
    assert_same_rows,
    at,
    list_bucket_files,
    make_export_lines,
    get_executed_plan,
    make_df,
    poll,
    response,
    corrupt_files,
    values,
    write_tables,
)

DAYS = [date(2025, 11, 28) + timedelta(offset) for offset in range(14)]
WEEK = DateRange(date(2025, 12, 1), date(2025, 12, 7))
DATE_RANGE_REPORTS = {
    **dict.fromkeys(
        (
            "revenue_by_category_period",
            "sales_totals",
            "slow_sellers",
            "stock_history_list",
        ),
        {},
    ),
    **dict.fromkeys(
        (
            "price_history_list",
            "price_change_summary",
            "stock_change_summary",
            "price_history_sample",
        ),
        {},
    ),
    **dict.fromkeys(("best_sellers", "best_sellers_by_category"), {"limit": 2}),
}


def document(product_id: str, days: list, price: int = 10) -> dict:
    """Build a product document with one unit sold in the last second of each given day."""
    entries = [
        {"date": f"{day} 23:59:59", "stock_decreased": 1, "price": price}
        for day in days
    ]
    return {
        "id": product_id,
        "name": product_id,
        "category": "tea",
        "price": price,
    } | dict.fromkeys(HISTORIES, entries)


def write_migrated_tables(spark, tmp_path: Path, *documents: dict) -> str:
    landing_dir = write_tables(
        tmp_path / "landing", document_export=make_export_lines(*documents)
    )
    migrate_documents(spark, landing_dir, str(tmp_path / "flat"))
    return str(tmp_path / "flat")


def products(count: int, price: int | None = 1) -> list[dict]:
    return [{"product_id": str(key), "price": price} for key in range(count)]


def test_date_range_reports_prune_partitions_of_migrated_tables(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    documents = (
        document("a", DAYS),
        document("b", DAYS[::2], 7),
        document("earlier", DAYS[:2]),
        document("never", []),
    )
    folder = TableFolder(spark, write_migrated_tables(spark, tmp_path, *documents))
    unpartitioned_folder = TableFolder(spark, tmp_path / "plain")
    unpartitioned_folder.publish(
        {
            name: folder.read(name).drop("stored_day")
            for name in ("products", *HISTORIES)
        }
    )

    def run_reports(table_folder: TableFolder) -> dict[str, list]:
        def make_report_task(name: str):
            return lambda: sorted(
                discover_queries()[name](
                    spark, table_folder.path, WEEK, **DATE_RANGE_REPORTS[name]
                ).collect()
            )

        return run_concurrently(
            spark, {name: make_report_task(name) for name in DATE_RANGE_REPORTS}
        )

    assert values(
        discover_queries()["best_sellers"](spark, folder.path, WEEK), "product_name"
    ) == ["a", "b", "never"]
    history_files = (tmp_path / "flat").glob("*_history/*/day=*/*.parquet")
    assert (
        corrupt_files(
            file
            for file in history_files
            if not WEEK.includes(file.parent.name.removeprefix("day="))
        )
        >= 14
    )
    assert run_reports(folder) == run_reports(unpartitioned_folder)
    assert values(
        report_range(spark, folder.path, WEEK),
        "stock_records",
        "price_records",
        "last_date",
        "revenue",
    ) == [
        (3, 3, at("2025-12-06 23:59:59"), 21),
        (7, 7, at("2025-12-07 23:59:59"), 70),
    ]
    plan = get_executed_plan(
        sales.daily_revenue(
            folder.read("products"), folder.read("stock_history"), WEEK
        ),
        capsys,
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 2025-12-01[^]]*day#\d+ <= 2025-12-07",
        plan,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        report_range(spark, folder.path, DateRange(WEEK.start)).collect()


def test_later_migration_drops_stale_partitions_and_supports_extreme_dates(
    spark, tmp_path
):
    write_migrated_tables(spark, tmp_path, document("a", DAYS[:3]))
    tables_dir = write_migrated_tables(
        spark,
        tmp_path,
        document("a", ["0001-01-01", "1582-10-10", DAYS[1], "9999-12-31"]),
    )
    expected_partitions = ["0001-01-01", "1582-10-10", "2025-11-29", "9999-12-31"]
    assert (
        sorted(TableFolder(spark, tables_dir).partitions("price_history"))
        == expected_partitions
    )
    assert values(report_range(spark, tables_dir, DateRange(end=DAYS[0])), "units") == [
        2
    ]
    assert values(report_range(spark, tables_dir, DateRange(DAYS[1])), "units") == [2]
    assert report_range(spark, tables_dir, WEEK).isEmpty()


def test_appended_rows_are_readable_before_and_after_partitioning(spark, tmp_path):
    movements = [
        {"id": key, "product_id": "a", "date": at(f"{DAYS[key % 2]} 10:00")}
        for key in range(4)
    ]
    tables_dir = write_tables(tmp_path, stock_history=movements[:3])
    assert partition_tables(spark, tables_dir).collect() == [("stock_history", 2)]
    TableFolder(spark, tables_dir).publish(
        {"stock_history": Append(make_df(spark, "stock_history", movements[3:]))}
    )
    for expect_partitioned in (False, True):
        folder = TableFolder(spark, tables_dir)
        assert folder.is_partitioned("stock_history") == expect_partitioned
        assert values(folder.read_since("stock_history", DAYS[1]), "id") == [1, 3]
        partition_tables(spark, tables_dir)


def test_unbucketed_table_is_bucketed_incrementally(spark, tmp_path):
    folder = TableFolder(spark, write_tables(tmp_path, products=products(300)))
    for count, price in ((1, 2), (1, None), (3, 4), (300, 5)):
        updates_df = make_df(spark, "products", products(count, price))
        affected_buckets = read_buckets_for_keys(
            folder, "products", updates_df.select("product_id")
        )
        folder.publish(
            {"products": affected_buckets.with_rows(updates_df, "product_id")}
        )
        folder = TableFolder(spark, tmp_path)
        expected = products(count, price) + products(300)[count:]
        assert_same_rows(
            folder.read("products").select("product_id", "price"), expected
        )
        assert len(folder.partitions("products")) <= count
    assert folder.is_partitioned("products") and len(folder.unused_folders()) == 3


@pytest.mark.parametrize("tasks", ["8", "50"])
def test_merge_does_not_shuffle_bucketed_products(
    spark, tmp_path, settings, capsys, tasks
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": tasks,
        }
    )
    tables_dir = write_tables(tmp_path / "it's a shop", products=products(300))
    partition_tables(spark, tables_dir)
    folder = TableFolder(spark, tables_dir)
    files_before = list_bucket_files(Path(tables_dir))
    polls_df = make_df(
        spark,
        "observations",
        [poll(key, "2026-01-15", product_id=str(key)) for key in range(200, 500)],
    )
    change = snapshot_load.merged_products(
        folder, with_snapshot_date(polls_df), FEED_ORDER
    )
    plan_above_scan, _, scan = get_executed_plan(change.rows, capsys).partition(
        "FileScan"
    )
    assert (
        "Exchange" not in plan_above_scan
        and "Bucketed: true" in scan
        and not change.deal
    )
    folder.publish({"products": change})
    assert (
        folder.read("products").count() == 500
        and len(list_bucket_files(Path(tables_dir)) - files_before) == 16
    )


def test_large_load_increases_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "FLAT_ROWS_PER_BUCKET", 10)
    feed = [poll(key, "2026-01-15", product_id=f"new {key}") for key in range(500)]
    tables_dir = write_tables(tmp_path, products=products(20), observations=feed)
    partition_tables(spark, tables_dir)
    assert snapshot_load.merge_products(spark, tables_dir, tables_dir).count() == 520
    assert TableFolder(spark, tables_dir).layout("products").buckets == 64


def test_incremental_growth_increases_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "FLAT_ROWS_PER_BUCKET", 100)
    folder = TableFolder(spark, tmp_path)
    bucket_counts = []
    folder.ensure("products")
    for rows in (products(2400), products(4800)[2400:], products(1, 2), products(1, 3)):
        updates_df = make_df(spark, "products", rows)
        affected_buckets = read_buckets_for_keys(
            folder, "products", updates_df.select("product_id")
        )
        folder.publish(
            {"products": affected_buckets.with_rows(updates_df, "product_id")}
        )
        bucket_counts.append(
            (affected_buckets.count, folder.layout("products").buckets)
        )
    assert bucket_counts == [(16, 16), (16, 16), (64, 64), (1, 64)]
    assert_same_rows(
        folder.read("products").select("product_id", "price"),
        products(1, 3) + products(4800)[1:],
    )


def test_single_skewed_key_does_not_increase_bucket_count(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(
        tmp_path,
        product_documents=[{"mongo_id": str(key), "id": "a"} for key in range(500)],
    )
    partition_tables(spark, tables_dir)
    monkeypatch.setattr(buckets, "NESTED_ROWS_PER_BUCKET", 10)
    affected_buckets = read_buckets_for_keys(
        TableFolder(spark, tables_dir),
        "product_documents",
        spark.sql("SELECT 'a' AS id"),
    )
    assert (affected_buckets.count, affected_buckets.layout.buckets) == (1, 16)


def test_reads_day_partitions_from_legacy_manifest(spark, tmp_path):
    snapshots = [
        {"product_id": "a", "date": day, "stock_quantity": 1} for day in DAYS[:2]
    ]
    partition_path = f"stock_snapshots/write/day={DAYS[0]}"
    write_tables(tmp_path, stock_snapshots=snapshots)
    write_tables(
        tmp_path / partition_path,
        stock_snapshots=[snapshots[0] | {"stock_quantity": 2}],
    )
    table_metadata = {
        "folders": ["stock_snapshots.parquet"],
        "days": {str(DAYS[0]): [partition_path]},
        "file_format": "parquet",
    }
    manifest = {
        "tables": {
            "stock_snapshots": table_metadata
            | {"schema": SCHEMAS["stock_snapshots"].jsonValue()}
        },
        "progress": {},
    }
    files.create_file_atomically(
        spark, f"{tmp_path}/_published/0000000001.json", json.dumps(manifest).encode()
    )
    assert values(
        TableFolder(spark, tmp_path).read("stock_snapshots"), "stock_quantity"
    ) == [1, 2]


def test_scratch_cleanup_deletes_only_files_saved_within_context(spark):
    outer_df = files.saved(spark.range(1))
    with pytest.raises(PySparkException), files.discarding_saved(spark):
        inner_files = run_concurrently(
            spark, {"rows": lambda: files.saved(spark.range(1))}
        )["rows"].inputFiles()
        spark.sql("broken")
    assert not any(files.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 1


def test_archive_appends_only_new_responses(spark, tmp_path):
    for response_ids in ([1, 2, 2], [2, 3]):
        extend_archive(
            TableFolder(spark, tmp_path),
            make_df(spark, ARCHIVE_TABLE, map(response, response_ids)),
        )
    assert values(TableFolder(spark, tmp_path).read(ARCHIVE_TABLE), "response_id") == [
        1,
        2,
        3,
    ]
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in (tmp_path / ARCHIVE_TABLE).rglob("*.json")
        )
        == 3
    )


def test_daily_sales_handles_poll_burst_without_scratch_space(spark, monkeypatch):
    monkeypatch.delattr(files, "scratch_folder")
    numeric_columns = dict.fromkeys(
        ("seq", "total_sold", "stock_quantity", "price", "original_price"), col("id")
    )
    observed_at = lit("2026-01-15 10:00:00").cast("timestamp_ntz")
    polls_df = spark.range(200_000).withColumns(
        {"product_id": lit("a"), "observed_at": observed_at, **numeric_columns}
    )
    assert values(daily_sales(polls_df), "sold_in_date") == [199_999]
