"""Tests that the end-to-end jobs, from landed responses to published pages, recover from failures between stages."""

from collections.abc import Callable
from datetime import date

import pytest

from shelftally.functions.labels import LOW_STOCK
from shelftally.jobs import cycles
from shelftally.operators.filters import DateRange
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import TableFolder
from tests.support import assert_same_rows, at, response, values, variant, write_tables

JANUARY = DateRange(date(2026, 1, 1), date(2026, 1, 31))
STOCK_LEVELS = {
    "2026-01-19 10:00": 50,
    "2026-01-19 18:00": 44,
    "2026-01-20 10:00": 40,
    "2026-01-20 18:00": 39,
}


@pytest.fixture
def shop(spark, tmp_path) -> str:
    """Create a shop with one product priced at 100 and a previously published page.

    Stock drops by 6 during the first day, by 4 overnight and by 1 during the second day.
    """
    prior_levels = {date(2025, 6, 1): 30, date(2026, 1, 2): None}
    TableFolder(spark, tmp_path / "page").publish({"sales_headline": spark.range(1)})
    return write_tables(
        tmp_path / "shop",
        category_urls=[{"line_no": 1, "line": "https://shop.example/tea"}],
        listing_pages=[
            response(key, variant(stock=STOCK_LEVELS[time]), moment=time)
            for key, time in enumerate(STOCK_LEVELS)
        ],
        stock_snapshots=[
            {"product_id": "a", "date": day, "stock_quantity": level}
            for day, level in prior_levels.items()
        ],
    )


@pytest.fixture
def stop_at(spark, tmp_path, monkeypatch):
    """Return a helper that fails a job at the given stage and asserts that the published page is unchanged."""

    def raise_error(*args: object) -> None:
        raise RuntimeError("power cut")

    def run_with_failure(stage: str, job: Callable[[], object]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(cycles, stage, raise_error)
            job()
        page = TableFolder(spark, tmp_path / "page")
        assert page.names() == ["sales_headline"] and page.read(
            "sales_headline"
        ).columns == ["id"]

    return run_with_failure


def test_document_pipeline_counts_intraday_sales_once_after_retries(
    spark, shop, tmp_path, stop_at
):
    def run_job():
        return cycles.crawl_to_sales_page(
            spark, shop, shop, str(tmp_path / "flat"), str(tmp_path / "page"), JANUARY
        )

    stop_at("migrate_store", run_job)
    stop_at("refresh_sales_page", run_job)
    assert values(run_job(), "total_sold", "total_revenue", "peak_day") == [
        (7, 700, date(2026, 1, 19))
    ]


def test_snapshot_pipeline_counts_day_over_day_decreases_once_after_retries(
    spark, shop, tmp_path, stop_at
):
    def run_job():
        return cycles.load_to_pages(spark, shop, shop, str(tmp_path / "page"), JANUARY)

    stop_at("derive_histories", run_job)
    stop_at("inventory_reports", run_job)
    history_df = TableFolder(spark, shop).read("stock_history")
    assert values(run_job(), "total_sold", "total_revenue", "peak_day") == [
        (5, 500, date(2026, 1, 20))
    ]
    assert values(
        TableFolder(spark, tmp_path / "page").read("inventory_detail"), "status"
    ) == [LOW_STOCK]
    assert_same_rows(TableFolder(spark, shop).read("stock_history"), history_df)
    assert history_df.drop("stored_day").schema == SCHEMAS["stock_history"]
    assert values(history_df, "date", "stock_increased", "stock_decreased") == [
        (at("2025-06-01"), 0, 0),
        (at("2026-01-19"), 14, 0),
        (at("2026-01-20"), 0, 5),
    ]
