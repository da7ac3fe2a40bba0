"""Tests for incremental updates to the products, documents and warehouse tables."""

from collections import Counter
from pathlib import Path

import pytest

from shelftally.jobs.changed_rows import apply_polls, read_change_log
from shelftally.jobs.document_load import DOCUMENTS_TABLE, upsert_documents
from shelftally.jobs.maintenance import partition_tables
from shelftally.jobs.warehouse_export import WAREHOUSE_TABLE, export_documents
from shelftally.sources.buckets import read_buckets_for_keys
from shelftally.sources.tables import TableFolder
from tests.support import (
    at,
    list_bucket_files,
    with_read_counter,
    make_df,
    poll,
    corrupt_files,
    values,
    write_tables,
)


def polls(
    count: int, timestamp: str = "2026-01-15 10:00", stock: int = 5
) -> list[dict]:
    return [
        poll(
            key, timestamp, stock=stock, product_id=str(key), price=3, original_price=4
        )
        for key in range(count)
    ]


def count_files_per_table(files: set[Path]) -> Counter:
    return Counter(file.parents[2].name for file in files)


def get_other_bucket_files(spark, files: set[Path], product_id: str) -> set[Path]:
    (bucket,) = spark.sql("SELECT pmod(hash(?), 16)", [product_id]).first()
    return {file for file in files if file.parent.name != f"bucket={bucket}"}


def test_single_product_update_touches_one_bucket_and_rerun_writes_nothing(
    spark, tmp_path
):
    log_df = apply_polls(make_df(spark, "observations", polls(300)), tmp_path)
    assert values(
        log_df.groupBy("run_no", "action").count(), "run_no", "action", "count"
    ) == [(1, "inserted", 900)]
    initial_files = list_bucket_files(tmp_path)
    assert corrupt_files(get_other_bucket_files(spark, initial_files, "0")) == 45

    update_df = make_df(spark, "observations", polls(1, "2026-01-15 11:00", stock=2))
    assert sorted(apply_polls(update_df, tmp_path).drop("row_key").collect()) == [
        (
            2,
            DOCUMENTS_TABLE,
            "updated",
            ["last_observed_at", "stock_history", "stock_quantity"],
            3.0,
            2.0,
        ),
        (2, "products", "updated", ["stock_quantity", "updated_at"], 3.0, 2.0),
        (2, WAREHOUSE_TABLE, "updated", ["stock_history", "stock_quantity"], 3.0, 2.0),
    ]
    assert count_files_per_table(list_bucket_files(tmp_path) - initial_files) == {
        "products": 1,
        DOCUMENTS_TABLE: 1,
        WAREHOUSE_TABLE: 1,
    }

    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    assert apply_polls(update_df, tmp_path).isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun


def test_run_scans_input_three_times_and_incomplete_polls_only_update_products(
    spark, tmp_path
):
    feed = [
        poll(1, "2026-01-15 08:00", sold=None, price=1),
        poll(2, "2026-01-15 09:00", stock=7, price=2),
        poll(3, "2026-01-15 10:00", stock=5, price=3, original_price=4),
        poll(4, "2026-01-15 11:00", stock=None, price=4),
        poll(5, "2026-01-15 12:00", sold=None, product_id="incomplete"),
        poll(6, "2026-01-15 13:00", product_id=None),
    ] * 2
    observations_df, rows_read = with_read_counter(make_df(spark, "observations", feed))
    assert values(
        apply_polls(observations_df, tmp_path), "table_name", "price", "stock_quantity"
    ) == [
        (DOCUMENTS_TABLE, 3.0, 5.0),
        ("products", None, 0.0),
        ("products", 4.0, None),
        (WAREHOUSE_TABLE, 3.0, 5.0),
    ]
    assert values(
        TableFolder(spark, tmp_path).read("products"),
        "product_id",
        "created_at",
        "updated_at",
    ) == [
        ("a", at("2026-01-15 08:00"), at("2026-01-15 11:00")),
        ("incomplete", at("2026-01-15 12:00"), at("2026-01-15 12:00")),
    ]
    assert apply_polls(make_df(spark, "observations", []), tmp_path).isEmpty()
    assert rows_read.value == 3 * len(feed)


def test_retry_after_partial_publish_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    folders = [str(tmp_path / name) for name in ("flat", "store", "warehouse")]
    original_publish = TableFolder.publish
    feed_df = make_df(
        spark, "observations", [*polls(2), poll(9, "2026-01-15", product_id="unpriced")]
    )

    def fail_on_warehouse(folder: TableFolder, changes: dict) -> None:
        if folder.path.endswith("warehouse"):
            raise RuntimeError("power cut")
        original_publish(folder, changes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(TableFolder, "publish", fail_on_warehouse)
        apply_polls(feed_df, *folders)
    apply_polls(feed_df, *folders)
    counts_df = read_change_log(spark, *folders).groupBy("run_no", "table_name").count()
    assert sorted(counts_df.collect()) == [
        (1, DOCUMENTS_TABLE, 3),
        (1, "products", 3),
        (1, WAREHOUSE_TABLE, 2),
    ]
    warehouse = TableFolder(spark, folders[2])
    assert values(warehouse.read(WAREHOUSE_TABLE), "id") == ["0", "1"]
    assert values(warehouse.read("rejected_documents"), "id", "reason") == [
        ("unpriced", "missing_number")
    ]


def test_export_reads_only_changed_buckets_unless_warehouse_was_modified_externally(
    spark, tmp_path
):
    numeric_fields = dict.fromkeys(
        ("stock_quantity", "total_sold", "original_price"), 1
    )
    base_documents = [
        {"mongo_id": f"m{key}", "id": str(key), "price": 1 if key > 1 else None}
        for key in range(300)
    ]
    documents = [
        document | numeric_fields | {"date": "2026-01-14"}
        for document in base_documents
    ]
    tables_dir = write_tables(
        tmp_path, product_documents=documents, observations=polls(1)
    )
    partition_tables(spark, tables_dir)
    export_documents(spark, tables_dir, tables_dir)

    folder = TableFolder(spark, tables_dir)
    edited_df = make_df(spark, WAREHOUSE_TABLE, [{"id": "7", "price": 99.0}])
    folder.publish(
        {
            WAREHOUSE_TABLE: read_buckets_for_keys(
                folder, WAREHOUSE_TABLE, edited_df.select("id")
            ).with_rows(edited_df, "id")
        }
    )
    assert set(values(export_documents(spark, tables_dir, tables_dir), "price")) == {
        1.0
    }

    files_before = list_bucket_files(tmp_path)
    corrupt_files(get_other_bucket_files(spark, files_before, "0"))
    upsert_documents(spark, tables_dir, tables_dir)
    export_documents(spark, tables_dir, tables_dir)
    assert count_files_per_table(list_bucket_files(tmp_path) - files_before) == {
        DOCUMENTS_TABLE: 1,
        WAREHOUSE_TABLE: 1,
    }
    assert values(TableFolder(spark, tables_dir).read("rejected_documents"), "id") == [
        "1"
    ]
