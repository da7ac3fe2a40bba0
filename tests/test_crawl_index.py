"""Tests for the crawl index and the backfills that use it. The malformed response body is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from shelftally.jobs.crawl_index import (
    index_crawls,
    index_responses,
    read_indexed_crawls,
)
from shelftally.jobs.snapshot_load import TABLES, backfill
from shelftally.operators.filters import DateRange
from shelftally.sources.tables import TableFolder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    response,
    corrupt_files,
    values,
    variant,
)

FOUR_DAYS = DateRange(date(2025, 9, 5), date(2025, 9, 8))


def write_landing_file(landing: Path, name: object, *responses: dict) -> Path:
    file = landing / "listing_pages.parquet" / f"crawl {name}.parquet"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table("listing_pages", responses), file)
    return file


def test_index_is_independent_of_response_batching(spark, tmp_path):
    responses = [
        response(1, variant(), status_code=503, moment="2026-01-19 23:59"),
        response(2, variant()),
        response(3, page=2, body="{"),
        response(4, page=2, status_code=None),
        response(5, page=4),
        response(6, page=3),
        response(7, page=5, status_code=429),
        response(8, page=70, moment="2026-01-21"),
        response(9, slug="Tea", page=5, body=None),
    ]
    for batch in (responses[5:], responses[::2], responses + responses, []):
        index_responses(
            TableFolder(spark, tmp_path), make_df(spark, "listing_pages", batch)
        )
    assert sorted(read_indexed_crawls(TableFolder(spark, tmp_path)).collect()) == [
        (1, "Tea", date(2026, 1, 20), date(2026, 1, 20), 1, None, [5]),
        (1, "tea", date(2026, 1, 19), date(2026, 1, 21), 8, 3, [2]),
    ]


def test_backfill_reads_only_matching_crawl_files_and_unindexed_files(spark, tmp_path):
    def make_page(
        response_id: int,
        run_id: int,
        day_and_time: str,
        page_no: int = 1,
        *product_ids: str,
    ) -> dict:
        return response(
            response_id,
            *map(variant, product_ids),
            run_id=run_id,
            page=page_no,
            moment=f"2025-09-{day_and_time}",
        )

    landing = tmp_path / "landing"
    nightly_files = {
        day: write_landing_file(
            landing, day, make_page(day, day, f"{day:02} 22:00", 1, "a")
        )
        for day in range(1, 13)
    }
    # Two crawls hit an empty page before midnight. Their later pages must not load, even though only those are in range.
    write_landing_file(landing, "first end", make_page(20, 20, "04 23:59"))
    write_landing_file(
        landing, "first rest", make_page(21, 20, "05 00:01", 2, "after the end")
    )
    write_landing_file(landing, "second end", make_page(30, 30, "04 23:59"))
    assert index_crawls(spark, landing).count() == 14
    write_landing_file(
        landing,
        "second rest",
        make_page(31, 30, "05 00:01", 2, "after the end"),
        make_page(40, 40, "06 10:00", 1, "late"),
    )
    write_landing_file(
        landing,
        12,
        make_page(41, 41, "07 10:00", 1, "overwritten"),
        make_page(12, 12, "12 22:00", 1, "a"),
    )

    backfill(spark, landing, tmp_path / "plain", FOUR_DAYS, index=tmp_path / "no index")
    assert corrupt_files(nightly_files[day] for day in (1, 2, 3, 4, 9, 10, 11)) == 7
    backfill(spark, landing, tmp_path / "indexed", FOUR_DAYS)
    unindexed = TableFolder(spark, tmp_path / "plain")
    indexed = TableFolder(spark, tmp_path / "indexed")
    assert values(indexed.read("stock_snapshots"), "product_id") == ["a"] * 4 + [
        "late",
        "overwritten",
    ]
    for name in (*TABLES, "skipped_pages"):
        assert_same_rows(indexed.read(name), unindexed.read(name))
    assert sum(values(index_crawls(spark, landing), "responses")) == 18
