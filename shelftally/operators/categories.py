"""Transformations for the manually maintained list of category URLs and the captured category pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, substring_index

from shelftally.functions.web import extract_advertised_count, path_slug
from shelftally.operators.frames import latest

# Up to this many slugs are applied as an IN filter on the scan; longer lists use a semi join.
_MAX_FILTER_SLUGS = 1_000


def category_slugs(category_urls: DataFrame) -> DataFrame:
    """Return the ``https://`` lines of the category list with two variants of their slug.

    ``slug`` is everything after the last slash. ``path_slug`` ignores the query string, fragment and trailing slash.
    """
    urls = category_urls.select("line_no", btrim("line", lit(" \t\r\n")).alias("url"))
    return urls.filter(col("url").startswith("https://")).withColumns(
        {"slug": substring_index("url", "/", -1), "path_slug": path_slug(col("url"))}
    )


def filter_by_categories(pages: DataFrame, slugs: DataFrame) -> DataFrame:
    """Keep the pages whose slug is in the single-column ``slugs``. Lists of typical size avoid shuffling the pages."""
    slugs = slugs.toDF("slug")
    slug_values = [row.slug for row in slugs.limit(_MAX_FILTER_SLUGS + 1).collect()]
    if len(slug_values) > _MAX_FILTER_SLUGS:
        return pages.join(slugs, "slug", "left_semi")
    return pages.filter(col("slug").isin(slug_values))


def extract_advertised_counts(category_pages: DataFrame) -> DataFrame:
    """Extract the slug and advertised product count from each captured page."""
    return category_pages.select(
        "capture_id",
        "run_id",
        path_slug(col("url")).alias("slug"),
        extract_advertised_count(col("html")).alias("total_products"),
        "captured_at",
    )


def list_captured_crawls(category_pages: DataFrame) -> DataFrame:
    """Return the distinct run and slug pairs that have a captured page, without reading the HTML column."""
    return category_pages.select(
        "run_id", path_slug(col("url")).alias("slug")
    ).distinct()


def get_latest_advertised_counts(category_pages: DataFrame) -> DataFrame:
    """Return the product count from the latest capture per run and category, as ``advertised``."""
    captures = latest(
        extract_advertised_counts(category_pages),
        ["run_id", "slug"],
        ["captured_at", "capture_id"],
    )
    return captures.select("run_id", "slug", col("total_products").alias("advertised"))
