"""Parse, validate and flatten raw listing API responses into one row per variant.

Response bodies are by far the largest part of the crawler's output. Each is parsed once, in the task that
reads it, and only the few typed values that the loaders need are shuffled.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    broadcast,
    col,
    count_distinct,
    first,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
)

from shelftally.functions.json_values import allow_duplicate_keys, parse_json_as
from shelftally.functions.listing_rules import LISTED_PRODUCT_SCHEMA, read_overview
from shelftally.functions.measures import zero_if_null, total
from shelftally.functions.periods import to_calendar_day
from shelftally.operators import frames
from shelftally.operators.filters import FULL_CRAWL, DateRange, PageRange
from shelftally.operators.frames import (
    union_by_name,
    with_null_row,
    with_column_computed_once,
)

# Identifies a crawl: one category within one run.
CRAWL_KEY = ("run_id", "slug")
VARIANT_KEY = ("response_id", "product_pos", "variant_pos")
LISTING_ORDER = ("observed_at", *VARIANT_KEY)
VOLUME_COLUMNS = ("responses", "listed", "variants_loaded", "variants_rejected")

_CRAWL_SALT_BUCKETS = 4096

ProductReader = Callable[[Column], Column]


def parse_responses(
    pages: DataFrame,
    reader: ProductReader | None = None,
    page_range: PageRange | None = None,
) -> DataFrame:
    """Parse and deduplicate responses, assigning each a ``verdict`` independently of the rest of its crawl.

    Given a reader from ``listing_rules``, ``products`` holds its output for each listed product, and null
    for elements that aren't objects. Pages outside ``page_range`` aren't parsed.
    """
    allow_duplicate_keys(pages.sparkSession)
    parsed_body, response = _build_response_columns(reader, page_range)
    # A single struct gives every downstream consumer the same plan, so they all reuse this shuffle and the parsing.
    return (
        with_column_computed_once(pages, "answer", parsed_body)
        .withColumn("response", response)
        .groupBy("response_id")
        .agg(first("response").alias("response"))
        .select("response_id", "response.*")
    )


@cache
def _build_response_columns(
    reader: ProductReader | None, page_range: PageRange | None
) -> tuple[Column, Column]:
    """Build the parsed body (``answer``) and response struct expressions. Cached because every micro-batch needs them."""
    in_range = page_range.holds() if page_range else lit(True)
    is_http_ok = col("status_code").eqNullSafe(200)
    product_schema = LISTED_PRODUCT_SCHEMA if reader else "struct<>"
    body_schema = f"struct<errors: variant, data: struct<listingProductsBySlug: struct<data: array<{product_schema}>>>>"
    listed_products = col("answer.data.listingProductsBySlug.data")
    verdict = (
        when(~in_range, "out_of_range")
        .when(~is_http_ok, "http_error")
        .when(isnull("answer"), "unparsable")
        .when(isnotnull("answer.errors"), "api_error")
        .when(array_size(listed_products) > 0, "accepted")
        .otherwise("empty")
    )
    response_fields = [*CRAWL_KEY, "page", "observed_at", verdict.alias("verdict")]
    if reader:
        response_fields.append(
            transform(
                listed_products, lambda item: when(item.isNotNull(), reader(item))
            ).alias("products")
        )
    return when(in_range & is_http_ok, parse_json_as(col("body"), body_schema)), struct(
        *response_fields
    )


def validate_responses(
    pages: DataFrame,
    reader: ProductReader | None = None,
    page_range: PageRange = FULL_CRAWL,
    only_crawls: DataFrame | None = None,
) -> DataFrame:
    """Run ``parse_responses`` and apply the end-of-crawl rule: an empty page ends its crawl, but a failed page doesn't.

    If ``only_crawls`` is given, with one row per run and slug, responses from all other crawls are dropped.
    """
    return _validate_with_salting(
        parse_responses(pages, reader, page_range), only_crawls
    )


def validate_stored_responses(
    responses: DataFrame, only_crawls: DataFrame | None = None
) -> DataFrame:
    """Apply the crawl-level checks of ``validate_responses`` to parsed, materialized responses.

    The affected crawls are identified from a few narrow columns. If there are few enough, they are broadcast
    to avoid shuffling the listed products a second time.
    """
    crawl_ends = _find_crawl_ends(responses, CRAWL_KEY).withColumnRenamed(
        "first_empty", "end_page"
    )
    affected_crawls = _find_changed_parts(crawl_ends, only_crawls).limit(
        frames.MOST_BROADCAST_ROWS + 1
    )
    collected_crawls = affected_crawls.toArrow()
    if len(collected_crawls) > frames.MOST_BROADCAST_ROWS:
        return _validate_with_salting(responses, only_crawls)
    return _update_verdicts(
        responses,
        broadcast(
            responses.sparkSession.createDataFrame(
                collected_crawls, affected_crawls.schema
            )
        ),
        CRAWL_KEY,
    )


def _validate_with_salting(
    responses: DataFrame, only_crawls: DataFrame | None
) -> DataFrame:
    """Apply the crawl-level checks, salting the key to split oversized crawls. Only affected buckets are joined back."""
    salted_key = [*CRAWL_KEY, "_salt"]
    salted = responses.withColumn(
        "_salt", pmod(F.hash("response_id"), lit(_CRAWL_SALT_BUCKETS))
    )
    crawl_ends = _find_crawl_ends(salted, salted_key).withColumn(
        "end_page", F.min("first_empty").over(Window.partitionBy(*CRAWL_KEY))
    )
    return _update_verdicts(
        salted, _find_changed_parts(crawl_ends, only_crawls), salted_key
    ).drop("_salt")


def _find_crawl_ends(responses: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    verdict, page = col("verdict"), col("page")
    return responses.groupBy(*group_keys).agg(
        F.min(when(verdict == "empty", page)).alias("first_empty"),
        F.max(when(verdict == "accepted", page)).alias("last_full"),
    )


def _find_changed_parts(
    crawl_ends: DataFrame, only_crawls: DataFrame | None
) -> DataFrame:
    is_excluded = lit(False)
    if only_crawls is not None:
        crawl_ends = crawl_ends.join(
            only_crawls.withColumn("wanted", lit(True)), list(CRAWL_KEY), "left"
        )
        is_excluded = isnull("wanted")
    return crawl_ends.withColumn("unwanted", is_excluded).filter(
        "last_full > end_page OR unwanted"
    )


def _update_verdicts(
    responses: DataFrame, affected_groups: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    verdict = col("verdict")
    updated_verdict = when(
        (verdict == "accepted") & (col("page") > col("end_page")), "after_end"
    ).otherwise(verdict)
    included_responses = responses.join(
        affected_groups, list(join_keys), "left"
    ).filter("unwanted IS NOT TRUE")
    return included_responses.withColumn("verdict", updated_verdict).select(
        *responses.columns
    )


def filter_to_crawl_window(pages: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter pages to the time window that fully covers every crawl overlapping the date range.

    Validation needs all pages of a crawl, even when it spans midnight. The window is computed without reading
    response bodies, and is pushed down to the scan as a filter.
    """
    crawls = pages.groupBy(*CRAWL_KEY).agg(
        F.min(to_calendar_day("observed_at")).alias("start"),
        F.max(to_calendar_day("observed_at")).alias("end"),
        bool_or(date_range.holds("observed_at")).alias("touches"),
    )
    start, end = crawls.filter("touches").agg(F.min("start"), F.max("end")).first()
    return pages.filter(
        (DateRange(start, end) if start else date_range).holds("observed_at")
    )


def accepted(responses: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return responses.filter(col("verdict") == "accepted")


def skipped_pages(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with the verdict as ``reason``."""
    skipped = responses.filter(col("verdict") != "accepted")
    return skipped.select(
        "response_id", *CRAWL_KEY, "page", "observed_at", col("verdict").alias("reason")
    )


def extract_listed_products(pages: DataFrame) -> DataFrame:
    """Return one row per listed product in each parsable response, with its description and promotion text."""
    products = _explode_products(parse_responses(pages, read_overview)).filter(
        col("product").isNotNull()
    )
    return products.select("response_id", "product_pos", "slug", "product.*")


def extract_accepted_variants(responses: DataFrame) -> DataFrame:
    """Return one observation per variant accepted by the product reader."""
    return (
        _explode_variants(responses)
        .filter(col("variant.reason").isNull())
        .selectExpr(
            *VARIANT_KEY,
            "variant.product_id",
            "observed_at",
            "slug AS category",
            "variant.name",
            "variant.price",
            "variant.original_price",
            "variant.stock_quantity",
            "variant.total_sold",
            "product.*",
        )
    )


def rejected_variants(responses: DataFrame) -> DataFrame:
    """Return one row per variant rejected by the product reader, with the reason and raw JSON."""
    rejected = _explode_variants(responses).filter(col("variant.reason").isNotNull())
    return rejected.select(
        *VARIANT_KEY,
        "slug",
        "variant.product_id",
        "variant.reason",
        "variant.raw",
        "observed_at",
    )


def _explode_products(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id",
        *CRAWL_KEY,
        "observed_at",
        posexplode("products").alias("product_pos", "product"),
    )


def _explode_variants(responses: DataFrame) -> DataFrame:
    variants = _explode_products(responses).select(
        "*", posexplode("product.variants").alias("variant_pos", "variant")
    )
    return variants.withColumn("product", col("product").dropFields("variants"))


def compute_response_volumes(responses: DataFrame) -> DataFrame:
    """Compute the ``VOLUME_COLUMNS`` of each accepted response for later aggregation."""

    def count_variants(predicate: Callable[[Column], Column]) -> Column:
        return aggregate(
            "products",
            lit(0),
            lambda acc, product: acc
            + zero_if_null(
                array_size(F.filter(product["variants"]["reason"], predicate))
            ),
        )

    return accepted(responses).select(
        *CRAWL_KEY,
        "page",
        lit(1).alias("responses"),
        array_size("products").alias("listed"),
        count_variants(isnull).alias("variants_loaded"),
        count_variants(isnotnull).alias("variants_rejected"),
    )


def volume_by_category(responses: DataFrame) -> DataFrame:
    """Aggregate crawl volume and the number of ``skipped`` responses by category."""
    rows = union_by_name(
        compute_response_volumes(responses),
        skipped_pages(responses).selectExpr("slug", "1 AS skipped"),
    )
    return rows.groupBy("slug").agg(
        *(total(column).alias(column) for column in (*VOLUME_COLUMNS, "skipped"))
    )


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Roll up crawl volume per category page, per category and overall."""
    level = (
        when(grouping("slug") == 1, "total")
        .when(grouping("page") == 1, "category")
        .otherwise("page")
    )
    sums = [total(column).alias(column) for column in VOLUME_COLUMNS]
    counts = (
        with_null_row(compute_response_volumes(responses))
        .rollup("slug", "page")
        .agg(level.alias("level"), *sums)
    )
    return counts.filter("responses > 0 OR level = 'total'").select(
        "level", "slug", "page", *VOLUME_COLUMNS
    )


def crawl_report(
    advertised_crawls: DataFrame,
    responses: DataFrame,
    known_products: DataFrame,
    previous_report: DataFrame | None = None,
) -> DataFrame:
    """Report the load counts and number of new products for each advertised crawl.

    If ``previous_report`` is given, its new-product counts are carried forward so reloaded crawls don't lose them.
    """
    join_keys = list(CRAWL_KEY)
    sums = [
        F.sum(column).alias(column)
        for column in ("variants_loaded", "variants_rejected")
    ]
    load_counts = (
        compute_response_volumes(responses)
        .groupBy(*CRAWL_KEY)
        .agg(count_distinct("page").alias("pages_loaded"), *sums)
    )
    crawled_products = (
        _explode_variants(accepted(responses))
        .filter(col("variant.reason").isNull())
        .select(*CRAWL_KEY, "variant.product_id")
    )
    new_products = (
        crawled_products.distinct()
        .join(known_products, "product_id", "left_anti")
        .selectExpr(*CRAWL_KEY, "1L AS new_products")
    )
    if previous_report is not None:
        new_products = new_products.unionByName(
            previous_report.select(*new_products.columns)
        )
    new_product_counts = new_products.groupBy(*CRAWL_KEY).agg(
        F.sum("new_products").alias("new_products")
    )
    return (
        advertised_crawls.join(load_counts, join_keys, "left")
        .join(new_product_counts, join_keys, "left")
        .fillna(0)
    )
