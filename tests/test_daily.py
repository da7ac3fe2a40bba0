"""Tests for daily histories and late polls, with and without splitting timelines into buckets."""

import pytest
from pyspark.sql.functions import col

from shelftally.operators import daily, skew, timelines
from shelftally.operators.daily import DAILY_COLUMNS
from shelftally.plans.index import discover_queries
from shelftally.plans.sql_files import load_sql
from tests.brute_force import (
    make_edge_case_feed,
    build_daily_history,
    punctual_polls,
    get_valid_polls,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    poll,
    values,
    write_tables,
)


def test_sales_deltas_span_days_but_stock_deltas_do_not(spark):
    feed = [
        poll(6, "2025-09-05 08:00", 100, 50, price=30000),
        poll(5, "2025-09-05 12:00", 104, 46, price=30000),
        poll(4, "2025-09-05 20:00", 103, 60, price=29000),
        poll(3, "2025-09-06 08:00", 110, 40, price=29000),
        poll(2, "2025-09-06 20:00", 115, 0, price=None),
        poll(1, "2025-09-08 22:00", 115, 20, price=31500),
    ]
    daily_df = daily.daily_history(
        daily.build_feed_timelines(make_df(spark, "observations", feed))
    ).orderBy("date")
    assert daily_df.select(*DAILY_COLUMNS[2:-1], "overnight_decrease").collect() == [
        (103, 4, 60, 14, 4, 29000, 0),
        (115, 12, 0, 0, 40, None, 20),
        (115, 0, 20, 0, 0, 31500, 0),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_daily_history_matches_brute_force(spark, any_cut, seed):
    feed = make_edge_case_feed(seed)
    daily_df = daily.daily_history(
        daily.build_feed_timelines(make_df(spark, "observations", feed))
    )
    assert_same_rows(
        daily_df.select(*DAILY_COLUMNS), build_daily_history(get_valid_polls(feed))
    )


def test_splitting_every_product_gives_same_history(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_ROWS", 20)
    monkeypatch.setattr(skew, "MOST_NAMED", 1)
    monkeypatch.setattr(timelines, "_HUGE_IN_SAMPLE", 20)
    feed = make_edge_case_feed(3)
    polls = daily.build_feed_timelines(make_df(spark, "observations", feed))
    assert polls.rows.filter(col("piece") == timelines.UNSPLIT_BUCKET).isEmpty()
    assert_same_rows(
        daily.daily_history(daily.drop_late_polls(polls)).select(*DAILY_COLUMNS),
        build_daily_history(punctual_polls(feed)),
    )


def test_late_polls_match_brute_force(spark, any_cut):
    feed = make_edge_case_feed(4)
    polls = daily.build_feed_timelines(make_df(spark, "observations", feed))
    on_time_seqs = {row["seq"] for row in punctual_polls(feed)}
    assert set(values(daily.drop_late_polls(polls).rows, "seq")) == on_time_seqs
    assert (
        set(values(daily.late(polls).rows, "seq"))
        == {row["seq"] for row in get_valid_polls(feed)} - on_time_seqs
    )


@pytest.mark.parametrize(
    "name", ["observation_feed_audit", "sales_measure_gap", "observations_to_revenue"]
)
def test_feed_reports_match_duckdb_on_edge_case_feed(spark, tmp_path, any_cut, name):
    folder = write_tables(tmp_path, observations=make_edge_case_feed(5))
    assert_same_rows(
        discover_queries()[name](spark, folder), query_duckdb(folder, load_sql(name))
    )


@pytest.mark.parametrize("name", ["price_moves", "revenue_at_sale_price"])
def test_price_timelines_match_duckdb_with_ties_and_hot_key(
    spark, tmp_path, any_cut, name
):
    def make_history(seed: int) -> list[dict]:
        rows = get_valid_polls(make_edge_case_feed(seed))
        hourly_rows = [
            row | {"date": row["observed_at"].replace(minute=0, second=0)}
            for row in rows
        ]
        return [
            row | {"id": row["seq"], "stock_decreased": row["stock_quantity"]}
            for row in hourly_rows
        ]

    products = [
        {"product_id": "pinned", "category": "tea", "price": 3},
        {"product_id": "a"},
    ]
    folder = write_tables(
        tmp_path,
        products=products,
        price_history=make_history(6),
        stock_history=make_history(7),
    )
    assert_same_rows(
        discover_queries()[name](spark, folder), query_duckdb(folder, load_sql(name))
    )


@pytest.mark.parametrize(
    "shape", ["spread over time", "all at one instant", "copies of one row"]
)
def test_buckets_stay_small_when_hot_key_has_a_third_of_all_rows(spark, shape):
    hot_key_second = "id div 5" if shape == "spread over time" else "0"
    hot_key_seq = "0" if shape == "copies of one row" else "id"
    feed_df = spark.range(450_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'pinned', string(id % 1000)) AS product_id",
        f"TIMESTAMP_NTZ '2026-01-12' + INTERVAL 1 SECOND * if(id % 3 = 0, {hot_key_second}, id) AS observed_at",
        f"if(id % 3 = 0, {hot_key_seq}, id) AS seq",
    )
    bucketed_df = timelines.split_timelines(feed_df, daily.FEED_ORDER).rows
    assert (
        max(values(bucketed_df.groupBy(*timelines.BUCKET_KEY).count(), "count"))
        < 450_000 / 30
    )
