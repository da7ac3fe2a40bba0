"""Tests for the physical plan properties required to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from shelftally.functions.listing_rules import read_leniently
from shelftally.operators import frames
from shelftally.operators.documents import (
    apply_observations,
    compute_document_updates,
    get_updated_documents,
)
from shelftally.operators.filters import DateRange
from shelftally.operators.listings import (
    validate_responses,
    validate_stored_responses,
    parse_responses,
)
from shelftally.operators.skew import join_products
from shelftally.operators.upserts import diff_rows
from shelftally.operators.warehouse import merge_documents, project_documents
from shelftally.plans.index import discover_queries
from shelftally.plans.workspace import read
from shelftally.session import create_count_pushdown_session
from shelftally.sources.feeds import read_feed
from shelftally.sources.files import saved
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    response,
    values,
    variant,
)

QUERIES = discover_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that gets a DataFrame's executed plan."""
    settings(NO_BROADCAST_CONF)
    return lambda df: get_executed_plan(df, capsys)


def test_scan_has_predicate_pushdown_and_column_pruning(spark, shop, plan_of):
    plan = plan_of(QUERIES["revenue_by_category_period"](spark, shop))
    (scan,) = [line for line in plan.splitlines() if "stock_history.parquet" in line]
    for pushed_filter in (
        "GreaterThanOrEqual(date,2025-09-05",
        "LessThan(date,2026-01-16",
        "GreaterThan(stock_decreased,0)",
    ):
        assert pushed_filter in scan
    assert (
        "ReadSchema: struct<product_id:string,date:timestamp_ntz,stock_decreased:bigint>"
        in scan
    )


@pytest.mark.parametrize(
    "name", ["best_sellers", "category_analysis", "stock_change_summary"]
)
def test_movements_are_partially_aggregated_before_first_shuffle(
    spark, shop, plan_of, name
):
    plan_above_scan = plan_of(QUERIES[name](spark, shop)).split(
        "stock_history.parquet"
    )[0]
    assert "partial_" in plan_above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", ["revenue_by_category_period", "peak_period"])
def test_sales_shuffle_by_product_once_and_hot_keys_use_broadcast_join(
    spark, shop, plan_of, name, any_cut
):
    plan = plan_of(QUERIES[name](spark, shop))
    # One of the two exchanges shuffles the products table.
    assert len(re.findall(r"Exchange hashpartitioning\(product_id", plan)) == 2
    assert plan.count("BroadcastHashJoin") == (any_cut == "cut")


def test_document_update_scans_observations_twice_and_does_not_shuffle_unchanged_rows(
    spark, shop, plan_of, any_cut
):
    documents_df, observations_df = read(
        spark, shop, "product_documents", "observations"
    )
    assert (
        plan_of(compute_document_updates(documents_df, observations_df)).count(
            "observations.parquet"
        )
        == 2
    )
    plan_above_scan = plan_of(apply_observations(documents_df, observations_df)).split(
        "product_documents.parquet"
    )[0]
    assert "Exchange hashpartitioning" not in plan_above_scan


def test_document_update_and_diff_share_one_scan(spark, shop, plan_of):
    documents_df, observations_df = read(
        spark, shop, "product_documents", "observations"
    )
    updates_df = saved(compute_document_updates(documents_df, observations_df))
    before_df = documents_df.join(
        frames.broadcast_if_small(updates_df.select("mongo_id")),
        "mongo_id",
        "left_semi",
    )
    changes_df = diff_rows(
        get_updated_documents(before_df, updates_df), before_df, "mongo_id"
    )
    assert plan_of(changes_df).count("product_documents.parquet") == 1


def test_warehouse_merge_does_not_sort_or_shuffle_nested_rows(spark, shop, plan_of):
    documents_df, warehouse_df = read(
        spark, shop, "product_documents", "warehouse_products"
    )
    plan = plan_of(
        merge_documents(warehouse_df, saved(project_documents(documents_df)))
    )
    assert "Sort" not in plan and "Exchange hashpartitioning" not in plan


def test_load_pushes_down_date_filter_and_validates_stored_responses_without_shuffle(
    spark, shop, plan_of
):
    date_range = DateRange(date(2026, 1, 16), date(2026, 1, 16))
    parsed_df = parse_responses(
        read_feed(spark, shop, "listing_pages", date_range), read_leniently
    )
    plan = plan_of(parsed_df)
    assert (
        "GreaterThanOrEqual(observed_at,2026-01-16" in plan
        and "LessThan(observed_at,2026-01-17" in plan
    )
    assert "Exchange hashpartitioning" not in plan_of(
        validate_stored_responses(saved(parsed_df))
    )


def test_count_pushdown_session_inherits_config_of_reused_session(spark, tmp_path):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        reused_session = SparkSession.builder.config(
            "spark.checkpoint.dir", str(tmp_path)
        ).getOrCreate()
        assert create_count_pushdown_session(reused_session).conf.get(
            "spark.checkpoint.dir"
        ) == str(tmp_path)
    finally:
        SparkSession.builder.config(
            "spark.checkpoint.dir", original_checkpoint_dir
        ).getOrCreate()


def test_top_categories_with_other_scans_movements_once(spark, shop, plan_of):
    assert (
        plan_of(QUERIES["top_categories_with_other"](spark, shop)).count(
            "stock_history.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["recent_prices", "best_sellers_by_category", "slow_sellers"]
)
def test_top_n_per_group_is_limited_before_shuffle(spark, shop, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, shop))
    )


@pytest.mark.parametrize(
    "name, text",
    [
        ("listing_page_gate", "body"),
        ("ingest_counts", "body"),
        ("variant_sanitize", "body"),
        ("product_normalize", "doc"),
        ("stock_history_unnest", "doc"),
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, shop, plan_of, name, text):
    plan = plan_of(QUERIES[name](spark, shop))
    assert plan.count(f"parseJson(concat([, {text}#") == 1
    assert "Python" not in plan


def test_row_level_join_spreads_skewed_product_across_partitions(spark, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    products_df = spark.range(3000).selectExpr(
        "string(id) AS product_id", "id AS price"
    )
    ids_df = spark.range(450_000, numPartitions=8)
    movements_df = ids_df.selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 3001)) AS product_id"
    )
    joined_df = join_products(movements_df, products_df)
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 450_000 / 9
    )
    assert_same_rows(joined_df, movements_df.join(products_df, "product_id"))


def test_response_validation_spreads_skewed_crawl_across_partitions(spark, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    pages = [
        response(0, page=2),
        *(response(key, variant(), page=1 + key % 3) for key in range(1, 901)),
    ]
    validated_df = validate_responses(make_df(spark, "listing_pages", pages))
    assert values(validated_df.groupBy("verdict").count(), "verdict", "count") == [
        ("accepted", 600),
        ("after_end", 300),
        ("empty", 1),
    ]
    assert (
        max(values(validated_df.groupBy(spark_partition_id()).count(), "count")) < 200
    )
