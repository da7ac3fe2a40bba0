"""Tests for table folders and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, desc

from shelftally.operators import frames
from shelftally.sources.feeds import read_feed, read_lines
from shelftally.sources.files import scratch_folder, staged
from shelftally.sources.schemas import LONG, SCHEMAS, TEXT, record
from shelftally.sources.tables import (
    Append,
    MissingTableError,
    ReplacePartitions,
    SchemaMismatchError,
    TableFolder,
)
from tests.support import make_df, values, write_tables

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (12, 13, 14))


def level(day: date, stock: int) -> dict:
    return {"product_id": "a", "date": day, "stock_quantity": stock}


def test_writes_are_hidden_until_published(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.write({"numbers": spark.range(2)})
    assert values(folder.read("numbers"), "id") == [0, 1]
    assert not TableFolder(spark, tmp_path).has("numbers")
    folder.publish()
    assert TableFolder(spark, tmp_path).names() == ["numbers"]


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    TableFolder(spark, tmp_path).publish(
        {"first": spark.range(1), "second": spark.range(1)}
    )
    failing_df = spark.range(5).filter(assert_true(col("id") < 4).isNull())
    with pytest.raises(PySparkException):
        TableFolder(spark, tmp_path).publish(
            {"first": spark.range(9), "second": failing_df}
        )
    folder = TableFolder(spark, tmp_path)
    assert [folder.read(table_name).count() for table_name in ("first", "second")] == [
        1,
        1,
    ]


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = TableFolder(spark, tmp_path)
    writer.publish({"numbers": spark.range(1)})
    reader = TableFolder(spark, tmp_path)
    writer.publish({"numbers": writer.read("numbers").union(spark.range(5, 6))})
    assert values(reader.read("numbers"), "id") == [0]
    assert values(writer.read("numbers"), "id") == [0, 5]
    (superseded_path,) = writer.unused_folders()
    assert all(
        Path(superseded_path).name in path
        for path in reader.read("numbers").inputFiles()
    )


def test_stale_writer_cannot_publish(spark, tmp_path):
    stale_writer = TableFolder(spark, tmp_path)
    TableFolder(spark, tmp_path).publish({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"numbers": spark.range(2)})
    assert TableFolder(spark, tmp_path).read("numbers").count() == 1


def test_appends_accumulate(spark, tmp_path):
    for start in (0, 10):
        TableFolder(spark, tmp_path).publish(
            {"numbers": Append(spark.range(start, start + 1))}
        )
    assert values(TableFolder(spark, tmp_path).read("numbers"), "id") == [0, 10]


def test_replace_partitions_preserves_other_partitions_and_source_table(
    spark, tmp_path
):
    source_path = write_tables(
        tmp_path / "given", stock_snapshots=[level(MONDAY, 1), level(TUESDAY, 2)]
    )
    copy = TableFolder(spark, source_path).copy_to(
        tmp_path / "copy", ["stock_snapshots"]
    )
    for rows in (
        [level(TUESDAY, 20), level(WEDNESDAY, 30)],
        [level(WEDNESDAY, 31)],
        [],
    ):
        copy.publish(
            {
                "stock_snapshots": ReplacePartitions(
                    make_df(spark, "stock_snapshots", rows)
                )
            }
        )

    assert values(copy.read("stock_snapshots"), "stock_quantity") == [1, 20, 31]
    assert values(
        copy.read("stock_snapshots", [MONDAY, WEDNESDAY]), "stock_quantity"
    ) == [1, 31]
    assert copy.read("stock_snapshots", []).isEmpty()
    assert values(copy.read_since("stock_snapshots", MONDAY), "stock_quantity") == [
        1,
        20,
        31,
    ]
    assert values(copy.read_since("stock_snapshots", WEDNESDAY), "stock_quantity") == [
        31
    ]
    (partition_file,) = copy.read("stock_snapshots", [TUESDAY]).inputFiles()
    assert "day=2026-01-13" in partition_file
    assert values(
        TableFolder(spark, source_path).read("stock_snapshots"), "stock_quantity"
    ) == [1, 2]


def test_null_partition_date_is_rejected(spark, tmp_path):
    null_date_df = make_df(spark, "stock_snapshots", [level(None, 1)])
    with pytest.raises(ValueError):
        TableFolder(spark, tmp_path).publish(
            {"levels": ReplacePartitions(null_date_df)}
        )
    assert not TableFolder(spark, tmp_path).has("levels")


def test_ensure_creates_table_adds_columns_or_rejects_schema_mismatch(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    with pytest.raises(MissingTableError):
        folder.read("products")
    folder.ensure("products")
    assert folder.read("products").schema == SCHEMAS["products"]
    assert folder.read("products").isEmpty()

    folder.write({"numbers": spark.range(1)})
    with pytest.raises(SchemaMismatchError, match="id is bigint, expected string"):
        folder.ensure("numbers", record(id=TEXT))
    with pytest.raises(SchemaMismatchError, match="note is absent"):
        folder.ensure("numbers", record(id=LONG, note=TEXT), exact=True)
    folder.ensure("numbers", record(note=TEXT))
    assert values(folder.read("numbers"), "id", "note") == [(0, None)]


def test_staged_data_is_written_under_checkpoint_dir_and_cleaned_up(spark):
    with staged(spark.range(1, numPartitions=1)) as staged_df:
        (path,) = (Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles())
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, settings
):
    lines = [f"line {number}" for number in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:300]))
    (tmp_path / "b.txt").write_text("\n".join(lines[300:]))
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert values(read_lines(spark, str(tmp_path), "line"), "line_no", "line") == list(
        enumerate(lines, start=1)
    )


def test_read_feed_supports_text_files(spark, tmp_path):
    (tmp_path / "category_urls.txt").write_text("https://shop.example/tea\n\n")
    urls_df = read_feed(spark, str(tmp_path), "category_urls")
    assert values(urls_df, "line_no", "line") == [
        (1, "https://shop.example/tea"),
        (2, ""),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = frames.with_row_number(spark.range(500), "place", desc("id"))
    assert values(ranked_df, "place", "id") == [
        (rank, 500 - rank) for rank in range(1, 501)
    ]


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", most_broadcast)
    df = spark.range(300).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS fact")
    joined_df = frames.join_skewed_lookup(df, lookup_df, ["key"], salt_by=["id"])
    assert values(joined_df, "id", "fact") == [
        (row_id, -(row_id % 3)) for row_id in range(300) if row_id % 3 < 2
    ]
