"""Check every named query against its reference SQL."""

import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftally.plans.index import discover_queries
from shelftally.plans.sql_files import load_sql
from shelftally.sources.schemas import SCHEMAS
from tests.rough_shop import write_dirty_shop
from tests.support import assert_same_rows, query_duckdb, write_tables

QUERIES = discover_queries()
SORTED_QUERIES = {
    "category_analysis",
    "inventory_status",
    "price_change_summary",
    "price_history_list",
    "product_search",
    "revenue_by_category_period",
    "sales_summary",
    "stock_change_summary",
    "stock_history_list",
}


@pytest.fixture(scope="module")
def folders(shop, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": shop,
        "rough": write_dirty_shop(shop, tmp_path_factory.mktemp("rough")),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
        ),
    }


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield a future per selected test case. Small queries mostly wait on Spark, so they run concurrently."""

    def run_query(name: str, kind: str) -> list:
        return QUERIES[name](spark, folders[kind]).collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, reasons",
    [
        ("variant_rejects", "variant_reject_reasons"),
        ("strict_variant_rejects", "strict_reject_reasons"),
    ],
)
def test_variant_rejects_include_reason_and_raw_json(spark, shop, query, reasons):
    rejects_df = QUERIES[query](spark, shop)
    assert_same_rows(rejects_df.drop("raw"), query_duckdb(shop, load_sql(reasons)))
    bodies = {
        row["response_id"]: row["body"]
        for row in query_duckdb(shop, "FROM listing_pages")
    }
    for reject in rejects_df.collect():
        products = json.loads(bodies[reject.response_id])["data"][
            "listingProductsBySlug"
        ]["data"]
        assert (
            json.loads(reject.raw)
            == products[reject.product_pos]["variants"][reject.variant_pos]
        )


def test_fingerprint_changes_only_when_tables_change(spark, shop):
    checks_df = QUERIES["change_fingerprint"](spark, shop)
    assert_same_rows(
        checks_df.drop("fingerprint"), query_duckdb(shop, load_sql("checked_states"))
    )
    first, second, third = (
        row.fingerprint for row in checks_df.orderBy("check_no").collect()
    )
    assert first == second != third
    assert re.fullmatch("[0-9a-f]{32}", first)


def test_approx_price_profile_matches_exact_within_tolerance(spark, shop):
    exact = {
        row["period"]: row
        for row in query_duckdb(shop, load_sql("exact_price_profile"))
    }
    estimated = {
        row.period: row.asDict()
        for row in QUERIES["approx_price_profile"](spark, shop).collect()
    }
    for period, row in exact.items():
        assert estimated[period].pop("unique_products") == pytest.approx(
            row.pop("unique_products"), rel=0.02
        )
    assert estimated == exact


@pytest.mark.parametrize(
    "other", [[{"a": 2}], [{"b": 1}], [{"a": 1}, {"a": 1}], [{"a": 1.0}], []]
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1}], other)
