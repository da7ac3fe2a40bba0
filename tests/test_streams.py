"""Tests for streaming jobs across micro-batch boundaries, failures and replays."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shelftally.functions.labels import LOW_STOCK, OUT_OF_STOCK
from shelftally.jobs import document_migration
from shelftally.jobs.document_load import (
    DOCUMENTS_TABLE,
    polled_documents,
    upsert_documents,
)
from shelftally.jobs.document_migration import migrate_documents
from shelftally.jobs.range_reports import report_range
from shelftally.operators.filters import DateRange
from shelftally.sources.layouts import HashBucketLayout
from shelftally.sources.tables import TableFolder
from shelftally.streaming import loads, reports
from shelftally.streaming.batches import TriggerConfig
from shelftally.streaming.replay import split_by_key, split_by_range
from tests.brute_force import (
    make_edge_case_feed,
    build_daily_history,
    build_new_documents,
    punctual_polls,
)
from tests.support import (
    assert_same_rows,
    at,
    list_bucket_files,
    with_read_counter,
    make_export_lines,
    get_executed_plan,
    make_df,
    poll,
    response,
    corrupt_files,
    values,
    variant,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a streaming job over batches, failing the second batch once before publishing and once just after."""
    original_publish = TableFolder.publish

    def fail_before_publish(folder: TableFolder) -> None:
        raise RuntimeError("power cut")

    def fail_after_publish(folder: TableFolder) -> None:
        original_publish(folder)
        fail_before_publish(folder)

    def run_batches(start_stream, feed_name: str, *batches: list[dict]) -> TableFolder:
        feed_path = str(tmp_path / "feed")
        output_path = str(tmp_path / "output")
        for batch_index, batch in enumerate(batches):
            write_tables(tmp_path / "feed" / str(batch_index), **{feed_name: batch})
            for failing_publish in (
                (fail_before_publish, fail_after_publish) if batch_index == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(TableFolder, "publish", failing_publish)
                    start_stream(spark, feed_path, output_path).awaitTermination()
            start_stream(spark, feed_path, output_path).awaitTermination()
        return TableFolder(spark, output_path)

    return run_batches


def make_overlapping_batches(feed: list[dict]) -> list[list[dict]]:
    """Split the feed mid-burst and again later, redelivering some rows in the following batch."""
    first_split = next(index for index, row in enumerate(feed) if row["seq"] >= 500)
    second_split = (first_split + len(feed)) // 2
    return [
        feed[:first_split],
        feed[first_split - 40 : second_split],
        feed[second_split - 1 :],
    ]


def test_streamed_daily_history_matches_brute_force(spark, deliver, any_cut):
    feed = make_edge_case_feed(21)
    output = deliver(
        reports.stream_daily_history, "observations", *make_overlapping_batches(feed)
    )
    assert_same_rows(
        reports.read_daily_history(spark, output.path),
        build_daily_history(punctual_polls(feed)),
    )


def test_streamed_documents_match_brute_force(deliver, any_cut):
    feed = make_edge_case_feed(22)
    output = deliver(
        loads.stream_documents, "observations", *make_overlapping_batches(feed)
    )
    assert_same_rows(
        output.read("product_documents").drop("last_seq"),
        build_new_documents(punctual_polls(feed)),
    )


def test_document_batch_is_scanned_at_most_twice_plus_once_for_hot_keys(
    spark, tmp_path, any_cut
):
    feed = make_edge_case_feed(23)
    invalid_polls = [
        poll(-2, "2030-01-01", product_id=None),
        poll(-1, "2030-01-01", stock=None),
    ]
    duplicates = punctual_polls(feed)[:1] * 500
    batch_df, read_counter = with_read_counter(
        make_df(spark, "observations", invalid_polls + feed + duplicates)
    )
    folder = TableFolder(spark, tmp_path)
    folder.ensure(DOCUMENTS_TABLE)
    for polls_df in (batch_df, make_df(spark, "observations", [])):
        folder.publish(
            {DOCUMENTS_TABLE: polled_documents(folder, polls_df, skip_late=True)}
        )
        assert_same_rows(
            folder.read(DOCUMENTS_TABLE), build_new_documents(punctual_polls(feed))
        )
    assert read_counter.value <= (2 if any_cut == "whole" else 3) * len(
        invalid_polls + feed + duplicates
    )


def test_timestamp_ties_are_broken_by_position_across_batches(deliver, tmp_path):
    landing = write_tables(
        tmp_path / "landing",
        category_urls=[{"line_no": 1, "line": "https://shop.example/tea"}],
    )
    output = deliver(
        lambda spark, feed_path, output_path: loads.stream_snapshots(
            spark, feed_path, landing, output_path
        ),
        "listing_pages",
        [response(5, variant("a", price=5), variant("b", price=5), run_id=2)],
        [
            response(4, variant("a", price=4), None),
            response(6, variant("b", price=6)),
            response(7, status_code=429),
        ],
    )
    for table_name in ("products", "price_snapshots"):
        assert values(output.read(table_name), "product_id", "price") == [
            ("a", 5),
            ("b", 6),
        ]
    assert values(output.read("rejected_variants"), "response_id") == [4]
    assert values(output.read("skipped_pages"), "response_id") == [7]


def test_new_product_created_at_is_earliest_poll_when_batches_arrive_out_of_order(
    deliver, tmp_path
):
    landing = write_tables(
        tmp_path / "landing",
        category_urls=[{"line_no": 1, "line": "https://shop.example/tea"}],
    )
    write_tables(
        tmp_path / "output",
        products=[{"product_id": "known", "created_at": at("2026-01-22")}],
    )
    variants = variant("new"), variant("known")
    output = deliver(
        lambda spark, feed_path, output_path: loads.stream_snapshots(
            spark, feed_path, landing, output_path
        ),
        "listing_pages",
        [response(2, *variants, moment="2026-01-21", run_id=2)],
        [response(1, *variants, moment="2026-01-20")],
    )
    assert values(
        output.read("products"), "product_id", "created_at", "updated_at"
    ) == [
        ("known", at("2026-01-22"), at("2026-01-21")),
        ("new", at("2026-01-20"), at("2026-01-21")),
    ]


@pytest.mark.parametrize(
    "start",
    [reports.stream_daily_history, reports.stream_inventory, loads.stream_documents],
)
def test_single_product_batch_reads_and_writes_one_bucket(
    spark, tmp_path, settings, monkeypatch, capsys, start
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    write_tables(
        feed_dir / "all",
        observations=[
            poll(seq, "2026-01-15", product_id=str(seq)) for seq in range(2000)
        ],
    )
    start(spark, str(feed_dir), str(output_dir)).awaitTermination()
    old_files = set(output_dir.rglob("*.parquet"))
    bucket_files = list_bucket_files(output_dir)
    (target_file,) = (
        file
        for file in bucket_files
        if any("7" in column.to_pylist() for column in pq.read_table(file).columns[:2])
    )
    assert corrupt_files(bucket_files - {target_file}) == 15

    plans, original_write = [], HashBucketLayout.write

    def capture_plan_and_write(
        layout: HashBucketLayout, df: DataFrame, path: str
    ) -> None:
        plans.append(get_executed_plan(df, capsys))
        original_write(layout, df, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(HashBucketLayout, "write", capture_plan_and_write)
    write_tables(
        feed_dir / "one",
        observations=[poll(2000, "2026-01-15 10:00", stock=3, product_id="7")],
    )
    start(spark, str(feed_dir), str(output_dir)).awaitTermination()
    (rewritten_file,) = list_bucket_files(output_dir) - bucket_files
    assert (
        pq.read_metadata(rewritten_file).num_rows
        == pq.read_metadata(target_file).num_rows
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(output_dir.rglob("*.parquet"))
            - old_files
            - {rewritten_file}
        )
        <= 2
    )
    if start is not loads.stream_documents:
        assert "Exchange" not in plans[0].partition("FileScan")[0]


def test_out_of_order_export_lines_load_exactly_once(deliver):
    history = [{"date": "2025-09-05"}, {"date": "never"}]
    lines = make_export_lines(
        *(
            {"id": key, "name": key, "stock_history": history}
            for key in ("a 1", "a/1", "a+1")
        )
    )
    output = deliver(loads.stream_migration, "document_export", lines[2:], lines[:2])
    assert values(output.read("products"), "original_id", "name") == [("a 1", "a+1")]
    for table_name in ("stock_history", "migration_rejects"):
        assert values(output.read(table_name), "line_no") == [1, 2, 3]


def test_stream_resumes_from_full_migration(spark, tmp_path):
    lines = make_export_lines(
        *(
            {"id": "a", "name": name, "stock_history": [{"date": "2025-09-05"}]}
            for name in "xy"
        )
    )
    tables_path = str(tmp_path / "tables")
    migrate_documents(
        spark,
        write_tables(tmp_path / "landing", document_export=lines[:1]),
        tables_path,
    )
    loads.stream_migration(
        spark, write_tables(tmp_path / "feed", document_export=lines[1:]), tables_path
    ).awaitTermination()
    folder = TableFolder(spark, tables_path)
    assert values(folder.read("products"), "name") == ["y"]
    assert values(folder.read("stock_history"), "line_no") == [1, 2]


def test_streamed_history_is_compacted_into_daily_partitions_at_row_threshold(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(document_migration, "MOST_LOOSE_ROWS", 3)
    movements = [
        {"date": f"2025-09-0{day} 23:59:59", "stock_decreased": day} for day in (5, 6)
    ]
    lines = make_export_lines(
        *({"id": "a", "price": 10, "stock_history": movements} for _ in range(5))
    )
    output = deliver(
        loads.stream_migration,
        "document_export",
        lines[:1],
        lines[1:2],
        lines[2:4],
        lines[4:],
    )
    assert values(output.read("stock_history"), "line_no") == sorted(
        [1, 2, 3, 4, 5] * 2
    )
    assert values(output.read_loose("stock_history"), "line_no") == [5, 5]
    assert [len(writes) for writes in output.partitions("stock_history").values()] == [
        2,
        2,
    ]
    assert corrupt_files(
        (tmp_path / "output").glob("stock_history/*/day=2025-09-05/*.parquet")
    )
    assert values(
        report_range(spark, output.path, DateRange(date(2025, 9, 6))),
        "units",
        "revenue",
    ) == [(30, 300)]


def test_batch_upsert_and_document_stream_can_alternate(spark, tmp_path):
    feed = [
        poll(seq, f"2026-01-15 1{seq}:00", sold=seq * 10, stock=9 - seq)
        for seq in range(3)
    ]
    store_path = str(tmp_path / "store")
    feed_dir = tmp_path / "feed"
    write_tables(feed_dir / "first", observations=feed[:1])
    loads.stream_documents(spark, str(feed_dir), store_path).awaitTermination()
    upsert_documents(
        spark, write_tables(tmp_path / "landing", observations=feed[:2]), store_path
    )
    write_tables(feed_dir / "second", observations=feed[1:])
    loads.stream_documents(spark, str(feed_dir), store_path).awaitTermination()
    (document,) = TableFolder(spark, store_path).read("product_documents").collect()
    assert (document.sales_history, document.stock_history) == (
        [("2026-01-15", 20, 20)],
        [("2026-01-15", 7, 0, 2)],
    )


def test_inventory_counts_each_product_once_using_latest_poll(deliver):
    output = deliver(
        reports.stream_inventory,
        "observations",
        [
            poll(1, "2026-01-15", stock=99),
            poll(2, "2026-01-15", stock=20, product_id="b"),
        ],
        [poll(3, "2026-01-16", stock=0, category="milk")],
        [
            poll(4, "2026-01-14", stock=5),
            poll(5, "2026-01-17", stock=None, product_id="b"),
        ],
    )
    counts = sorted(output.read("inventory_counts").collect())
    assert counts == [("milk", OUT_OF_STOCK, 1, 0), ("tea", LOW_STOCK, 1, 20)]


def make_sale(sale_id: int, product_id: str = "a") -> dict:
    return {
        "id": sale_id,
        "product_id": product_id,
        "date": at("2025-09-05 10:00"),
        "stock_decreased": 2,
    }


def test_revenue_counts_each_stock_movement_once(deliver, tmp_path):
    tables_path = write_tables(
        tmp_path / "tables", products=[{"product_id": "a", "price": 10}]
    )
    output = deliver(
        lambda spark, feed_path, output_path: reports.stream_revenue(
            spark, feed_path, tables_path, output_path
        ),
        "stock_history",
        [make_sale(1)],
        [make_sale(2), make_sale(3, "unknown")],
    )
    assert output.read("category_revenue").collect() == [
        (date(2025, 9, 5), None, 2, 4, 40)
    ]


def test_processing_time_trigger_respects_max_files_per_batch(spark, tmp_path):
    tables_path = write_tables(
        tmp_path / "tables", products=[{"product_id": "a", "price": 10}]
    )
    for sale_id in range(2):
        write_tables(
            tmp_path / "feed" / str(sale_id), stock_history=[make_sale(sale_id)]
        )
    trigger = TriggerConfig("100 milliseconds", max_files=1)
    query = reports.stream_revenue(
        spark, str(tmp_path / "feed"), tables_path, tables_path, trigger
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert TableFolder(spark, tables_path).progress == {"revenue": 1}
    assert values(
        TableFolder(spark, tables_path).read("category_revenue"), "units"
    ) == [4]


def test_stream_fails_when_checkpoint_does_not_match_table_progress(spark, tmp_path):
    folder = TableFolder(spark, tmp_path / "output")
    folder.progress["inventory"] = 7
    folder.publish()
    feed_path = write_tables(tmp_path / "feed", observations=[poll(1, "2026-01-15")])
    with pytest.raises(StreamingQueryException, match="its tables are at 7"):
        reports.stream_inventory(spark, feed_path, folder.path).awaitTermination()


def test_replay_splits_contain_every_row_exactly_once(spark):
    keys = [-(2**63), -1, 0, 0, 7, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in keys], "id long")
    assert [
        key for batch_df in split_by_range(df, "id") for key in values(batch_df, "id")
    ] == keys
    assert (
        sorted(
            key
            for batch_df in split_by_key(df, ["id"])
            for key in values(batch_df, "id")
        )
        == keys
    )
