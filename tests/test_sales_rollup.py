"""All-time metrics from the monthly rollup must match those computed from the full stock history."""

from datetime import date
from pathlib import Path

import pytest

from shelftally.jobs.dashboards import refresh_sales_page
from shelftally.jobs.sales_rollup import roll_up_sales, read_monthly_sales
from shelftally.operators import sales
from shelftally.operators.filters import DateRange
from shelftally.plans.sales import queries
from shelftally.session import run_concurrently
from shelftally.sources.tables import (
    Append,
    AppendToPartitions,
    ReplacePartitions,
    ReplaceTable,
    TableFolder,
)
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    corrupt_files,
    values,
    write_tables,
)

WEEK = DateRange(date(2025, 11, 28), date(2025, 12, 4))
PRODUCTS = [
    {
        "product_id": pid,
        "name": pid,
        "category": "tea",
        "price": 10 * index,
        "stock_quantity": index,
    }
    for index, pid in enumerate(("a", "b", "earlier", "never"), start=1)
]


def move(product_id: str, timestamp: str, units: int | None) -> dict:
    return {
        "id": 1,
        "product_id": product_id,
        "date": at(timestamp),
        "stock_decreased": units,
    }


STOCK_MOVEMENTS = [
    move("earlier", "1582-10-10", 9),
    move("a", "2025-10-31 23:59:59", 1),
    move("a", "2025-10-31 23:59:59", 1),
    move("a", "2025-11-01", 2),
    move("a", "2025-11-30", 4),
    move("b", "2025-12-01", 8),
    move("b", "2025-12-31", 16),
    move("unknown", "2025-12-02", 32),
    *(move("never", "2025-09-15", units) for units in (0, -1, None)),
]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    path = write_tables(tmp_path / "shop", products=PRODUCTS, price_history=[])
    publish_stock_movements(spark, path, ReplaceTable, STOCK_MOVEMENTS)
    assert run_rollup_and_get_months(spark, path) == [
        "1582-10",
        "2025-09",
        "2025-10",
        "2025-11",
        "2025-12",
    ]
    return path


def publish_stock_movements(
    spark, tables_path: str, write_mode: type, movements: list[dict], **options
) -> None:
    TableFolder(spark, tables_path).publish(
        {
            "stock_history": write_mode(
                make_df(spark, "stock_history", movements), **options
            )
        }
    )


def run_rollup_and_get_months(spark, tables_path: str) -> list[str]:
    return [
        f"{month:%Y-%m}" for month in values(roll_up_sales(spark, tables_path), "month")
    ]


def corrupt_partitions_outside(tables_path: str, date_range: DateRange) -> int:
    files = Path(tables_path).glob("stock_history/*/day=*/*.parquet")
    return corrupt_files(
        file
        for file in files
        if not date_range.includes(file.parent.name.removeprefix("day="))
    )


def assert_reports(spark, tables_path: str, movements: list[dict]) -> None:
    expected_sales, expected_summary = [], []
    for pid in (product["product_id"] for product in PRODUCTS):
        sale_rows = [
            row
            for row in movements
            if row["product_id"] == pid and (row["stock_decreased"] or 0) > 0
        ]
        week_units = [
            row["stock_decreased"]
            for row in sale_rows
            if WEEK.start <= row["date"].date() <= WEEK.end
        ]
        total_units = sum(row["stock_decreased"] for row in sale_rows)
        expected_sales.append(
            (pid, sum(week_units), len(week_units), total_units, len(sale_rows))
        )
        expected_summary.append(
            (pid, total_units, len({row["date"].date() for row in sale_rows}))
        )
    folder = TableFolder(spark, tables_path)
    products_df = folder.read("products")
    history_df = folder.read("stock_history")
    monthly_df = read_monthly_sales(folder)
    sales_df = sales.product_sales(products_df, history_df, WEEK, monthly_df)
    assert (
        values(
            sales_df, "product_id", "units", "sale_rows", "all_units", "all_sale_rows"
        )
        == expected_sales
    )
    assert (
        values(
            sales.sales_summary(products_df, history_df, monthly_df),
            "product_id",
            "total_sold",
            "days_sold",
        )
        == expected_summary
    )


def test_rollup_recomputes_only_changed_months(spark, tables):
    assert run_rollup_and_get_months(spark, tables) == []
    appended_rows = [move("b", "2025-12-31 10:00", 64), move("a", "2026-01-01", 128)]
    publish_stock_movements(spark, tables, AppendToPartitions, appended_rows)
    assert corrupt_partitions_outside(tables, DateRange(WEEK.start)) == 4
    assert run_rollup_and_get_months(spark, tables) == ["2025-12", "2026-01"]
    assert_reports(spark, tables, STOCK_MOVEMENTS + appended_rows)


def test_stale_rollup_does_not_affect_reports(spark, tables):
    replacement_rows = [move("b", "2025-11-30", 5)]
    appended_rows = [move("b", "2025-12-31 08:00", 3), move("a", "2025-12-03", 7)]
    publish_stock_movements(
        spark, tables, ReplacePartitions, replacement_rows, cleared=["2025-10-31"]
    )
    publish_stock_movements(spark, tables, Append, appended_rows)
    movements = (
        [
            row
            for row in STOCK_MOVEMENTS
            if f"{row['date']:%m-%d}" not in ("10-31", "11-30")
        ]
        + replacement_rows
        + appended_rows
    )
    assert_reports(spark, tables, movements)
    assert run_rollup_and_get_months(spark, tables) == ["2025-10", "2025-11"]
    assert_reports(spark, tables, movements)


def test_overwriting_history_invalidates_rollup(spark, tables):
    TableFolder(spark, tables).publish(
        {"stock_history": make_df(spark, "stock_history", STOCK_MOVEMENTS[:2])}
    )
    assert read_monthly_sales(TableFolder(spark, tables)) is None
    assert len(run_rollup_and_get_months(spark, tables)) == 5
    assert TableFolder(spark, tables).read("monthly_sales").isEmpty()


def test_sales_page_and_all_time_reports_prune_partitions_outside_range(
    spark, tables, tmp_path
):
    def run_reports(source_path: str) -> dict:
        tasks = {
            "page": lambda: refresh_sales_page(
                spark, source_path, f"{source_path}/page", WEEK
            ).collect(),
            "sellers": lambda: queries.best_sellers(spark, source_path, WEEK).collect(),
            "sellers_by_category": lambda: queries.best_sellers_by_category(
                spark, source_path, WEEK
            ).collect(),
            "summary": lambda: queries.sales_summary(spark, source_path).collect(),
            "categories": lambda: queries.category_analysis(
                spark, source_path
            ).collect(),
        }
        return run_concurrently(spark, tasks)

    assert corrupt_partitions_outside(tables, WEEK) == 5
    actual = run_reports(tables)
    expected = run_reports(
        write_tables(
            tmp_path / "plain",
            products=PRODUCTS,
            stock_history=STOCK_MOVEMENTS,
            price_history=[],
        )
    )
    assert [row.product_id for row in actual["sellers"]] == ["b", "a", "never"]
    for name in expected:
        assert_same_rows(actual[name], expected[name])
