"""Tests for report rules and options not covered by the standard queries."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from shelftally.functions.labels import OTHER_CATEGORY, OUT_OF_STOCK
from shelftally.jobs import dashboards, monitoring
from shelftally.operators import (
    catalogue,
    histories,
    price_profiles,
    rankings,
    sales,
    snapshots,
)
from shelftally.operators.filters import DateRange, filter_products
from shelftally.plans.sales import queries
from shelftally.plans.workspace import REPORT_DATES
from shelftally.sources.tables import MissingTableError, TableFolder
from tests.support import assert_same_rows, at, make_df, values, write_tables

AUTUMN = DateRange(date(2025, 9, 5), date(2025, 11, 15))


def make_products_df(spark, product_ids: str, **overrides):
    return make_df(
        spark,
        "products",
        [
            {"product_id": pid, "category": pid, "price": 10} | overrides
            for pid in product_ids
        ],
    )


def make_sales_df(spark, *records: tuple[str, str, int]):
    rows = [
        {"product_id": pid, "date": at(timestamp), "stock_decreased": units}
        for pid, timestamp, units in records
    ]
    return make_df(
        spark,
        "stock_history",
        [row | {"id": row_id} for row_id, row in enumerate(rows)],
    )


def test_best_sellers_include_never_sold_and_exclude_sold_only_outside_range(spark):
    history_df = make_sales_df(
        spark,
        ("a", "2025-11-15 23:59", 5),
        ("b", "2025-11-16", 9),
        ("c", "2025-10-01", -1),
    )
    sellers_df = rankings.best_sellers(
        sales.product_sales(make_products_df(spark, "abc"), history_df, AUTUMN)
    )
    assert values(sellers_df, "rank", "product_id", "total_sold") == [
        (1, "a", 5),
        (2, "c", 0),
    ]
    assert rankings.seller_coverage(sellers_df).collect() == [(1, 1)]


def test_slow_sellers_rank_one_product_per_sale_count_first(spark):
    counts = {"a": 1, "b": 1, "c": 2, "d": 2, "e": 7, "f": 11, "g": 0}
    history_df = make_sales_df(
        spark,
        *((pid, "2025-10-01", 1) for pid, count in counts.items() for _ in range(count))
    )
    sellers_df = rankings.slow_sellers(
        sales.product_sales(make_products_df(spark, "abcdefg"), history_df), limit=4
    )
    assert values(sellers_df, "rank", "product_id") == [
        (1, "a"),
        (2, "c"),
        (3, "e"),
        (4, "b"),
    ]


def test_sales_trend_excludes_partial_period_by_default(spark):
    history_df = make_sales_df(
        spark, ("a", "2025-09-04", 1), ("a", "2025-09-05", 2), ("a", "2025-11-01", 3)
    )
    daily_df = sales.daily_revenue(make_products_df(spark, "a"), history_df)
    complete_periods = [("2025-09", 20), ("2025-10", 0)]
    assert (
        values(
            sales.sales_trend(daily_df, AUTUMN, ["month", "year"]), "period", "revenue"
        )
        == complete_periods
    )
    with_partial_df = sales.sales_trend(
        daily_df, AUTUMN, ["month"], include_partial=True
    )
    assert values(with_partial_df, "period", "revenue") == [
        *complete_periods,
        ("2025-11", 30),
    ]
    assert sales.sales_trend(daily_df, DateRange(AUTUMN.end, AUTUMN.start)).isEmpty()


def test_small_and_null_categories_are_grouped_as_other(spark):
    products_df = make_products_df(spark, "abc").union(
        make_products_df(spark, "n", category=None)
    )
    history_df = make_sales_df(
        spark,
        *((pid, "2025-10-01", units) for pid, units in zip("abcn", [1, 2, 2, 50]))
    )
    daily_df = sales.daily_revenue(products_df, history_df)
    grouped_df = sales.top_categories_with_other(daily_df, limit=1)
    assert values(grouped_df, "category", "revenue") == [
        (OTHER_CATEGORY, 530),
        ("b", 20),
    ]
    assert values(sales.get_top_categories(daily_df), "rank", "category") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]


def test_peak_periods_break_ties_by_earliest_period(spark):
    history_df = make_sales_df(spark, ("a", "2026-01-03", 1), ("a", "2025-12-31", 1))
    daily_df = sales.daily_revenue(make_products_df(spark, "a"), history_df)
    assert values(sales.find_peak_periods(daily_df), "period") == [
        "2025",
        "2025-12",
        "2025-12-31",
        "2025-W52",
    ]


@pytest.mark.parametrize("category", [None, "", "all", "Tất cả"])
def test_empty_or_all_category_disables_filter(spark, category):
    products_df = make_products_df(spark, "ab").union(
        make_products_df(spark, "n", category=None)
    )
    sales_df = sales.product_sales(
        filter_products(products_df, category), make_sales_df(spark)
    )
    assert sales.sales_kpis(sales_df, products_df, category).collect() == [
        (3, 0, 0, 2, True)
    ]


def test_filters_ignore_case_accents_and_trailing_whitespace(spark, shop):
    kpis_df = queries.sales_kpis(
        spark, shop, category="TRÀ-VÀ-CÀ-PHÊ ", keyword="CA PHE"
    )
    assert_same_rows(kpis_df, queries.sales_kpis(spark, shop))


def test_recent_stock_changes_exclude_unknown_products(spark):
    movements = [
        ("x", "2027-01-01", 1),
        ("b", "2026-01-02", 1),
        ("b", "2026-01-01", 1),
        ("a", "2026-01-01", 1),
    ]
    history_df = make_sales_df(spark, *movements)
    recent_df = histories.recent_stock_changes(
        history_df, make_products_df(spark, "ab"), limit=2
    )
    assert values(recent_df, "rank", "id") == [(1, 1), (2, 3)]


def test_recent_prices_use_fallback_name_for_unknown_product(spark):
    rows = [
        {"id": row_id, "product_id": pid, "date": at("2026-01-01")}
        for row_id, pid in enumerate("axx")
    ]
    recent_df = histories.recent_prices(
        make_df(spark, "price_history", rows),
        make_products_df(spark, "a"),
        "x",
        limit=1,
    )
    assert values(recent_df, "scope", "id", "product_name") == [
        ("overall", 1, "Product x"),
        ("product", 1, "Product x"),
    ]


def make_stock_snapshots_df(spark, product_id: str, *levels: int | None):
    rows = [
        {"date": date(2026, 1, day), "stock_quantity": level}
        for day, level in enumerate(levels, start=1)
    ]
    return make_df(
        spark, "stock_snapshots", [row | {"product_id": product_id} for row in rows]
    )


def test_level_changes_ignore_snapshots_before_window(spark):
    snapshots_df = make_stock_snapshots_df(spark, "a", 99, 60, None, 0, 20).union(
        make_stock_snapshots_df(spark, "b", 1, 2, 3)
    )
    changes_df = snapshots.recent_level_changes(
        snapshots_df, date(2026, 1, 4), days=2, product_id="a"
    )
    rows = changes_df.orderBy("date").select("stock_change", "change_percent").collect()
    assert rows == [(None, None), (-60, -100), (20, 0)]


def test_null_stock_levels_do_not_end_stockout(spark):
    stockouts_df = snapshots.stockout_spells(
        make_stock_snapshots_df(spark, "a", 0, None, 0, -1, 0)
    )
    ended = (date(2026, 1, 1), 2, 3)
    ongoing = (date(2026, 1, 5), 1, None)
    assert values(stockouts_df, "first_day", "snapshots", "days_out") == [
        ended,
        ongoing,
    ]


def test_stock_consistency_for_selected_products(spark):
    snapshots_df = (
        make_stock_snapshots_df(spark, "a", 3, None)
        .union(make_stock_snapshots_df(spark, "b", 3))
        .union(make_stock_snapshots_df(spark, "d", 3))
    )
    result_df = snapshots.check_stock_consistency(
        make_products_df(spark, "abcd"), snapshots_df, ["a", "b", "c", "x"]
    )
    assert values(result_df, "product_id", "consistent") == [
        ("a", True),
        ("b", False),
        ("c", True),
        ("x", False),
    ]


def test_sales_page_reconciles_with_headline_and_is_unchanged_by_failed_refresh(
    spark, shop, tmp_path, monkeypatch
):
    options = {"grain": "month", "category": "tra-va-ca-phe", "keyword": "trà"}
    (headline,) = dashboards.refresh_sales_page(
        spark, shop, tmp_path, REPORT_DATES, **options
    ).collect()
    monkeypatch.setattr(
        sales,
        "category_overview",
        lambda df: df.select(raise_error("lost").cast("int")),
    )
    with pytest.raises(Exception, match="lost"):
        dashboards.refresh_sales_page(spark, shop, tmp_path, REPORT_DATES)

    page_tables = TableFolder(spark, tmp_path)
    assert page_tables.read("sales_headline").collect() == [headline]
    for report in ("top_category_revenue", "sales_trend"):
        assert (
            sum(values(page_tables.read(report), "revenue"))
            == headline.total_revenue
            > 0
        )
    assert page_tables.read("sales_trend").count() == 133
    assert (
        sum(values(sales.filter_sales(page_tables.read("stock_history_list")), "units"))
        == headline.total_sold
    )
    assert (
        sum(values(page_tables.read("category_analysis"), "distinct_products"))
        == headline.total_products
    )
    assert sum(values(page_tables.read("price_segments"), "share")) == pytest.approx(1)
    sellers_df = queries.best_sellers(
        spark, shop, category="tra-va-ca-phe", keyword="trà"
    )
    assert_same_rows(page_tables.read("best_sellers"), sellers_df)


def test_inventory_page_is_overwritten_and_status_filters_only_detail(
    spark, shop, tmp_path
):
    (totals,) = dashboards.refresh_inventory_page(spark, shop, tmp_path).collect()
    assert (
        TableFolder(spark, tmp_path).read("inventory_detail").count()
        == totals.total_products
    )
    assert dashboards.refresh_inventory_page(
        spark, shop, tmp_path, OUT_OF_STOCK
    ).collect() == [totals]
    assert (
        TableFolder(spark, tmp_path).read("inventory_detail").count()
        == totals.out_of_stock
    )
    with pytest.raises(ValueError, match="unknown stock status"):
        catalogue.inventory_status(make_products_df(spark, "a"), "gone")


def test_health_check_error_names_missing_or_unreadable_table(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", products=[], stock_history=[])
    with pytest.raises(MissingTableError, match="price_history"):
        monitoring.check_health(spark, folder, tmp_path / "report")
    # Simulate a corrupt Parquet file.
    (tmp_path / "tables" / "price_history.parquet").write_text(
        "this is no Parquet file"
    )
    with pytest.raises(Exception, match="price_history.parquet"):
        monitoring.check_health(spark, folder, tmp_path / "report")


def test_price_summaries_refresh_by_day_and_support_any_date_range(spark, tmp_path):
    def write_price_history(name: str, *rows: tuple[str, str]) -> str:
        return write_tables(
            tmp_path / name,
            price_history=[{"product_id": pid, "date": at(day)} for pid, day in rows],
        )

    monitoring.summarize_prices(
        spark,
        write_price_history("old", ("a", "2025-09-04"), ("a", "2025-10-01")),
        tmp_path,
    )
    new_path = write_price_history("new", ("a", "2025-10-01"), ("", "2025-10-01"))
    profile_df = monitoring.summarize_prices(spark, new_path, tmp_path, AUTUMN)
    expected = [("2025-09", 1, 1), ("2025-10", 2, 2), ("all", 3, 2)]
    assert values(profile_df, "period", "row_count", "unique_products") == expected
    autumn_df = price_profiles.build_monthly_profile(
        TableFolder(spark, tmp_path).read("price_summaries"), AUTUMN
    )
    assert values(autumn_df, "period", "row_count") == [("2025-10", 2), ("all", 2)]
