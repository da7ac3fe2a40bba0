"""Parsing of category URLs and crawled category pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from shelftally.functions.json_values import bind

# Markers that identify the product count on a category page, and the default for pages without a count.
COUNT_KEYWORD = "sản phẩm"
COUNT_CSS_CLASS = "total"
DEFAULT_PRODUCT_COUNT = 102

# Crawled pages aren't well-formed XML, so they are scanned with regexes. Possessive quantifiers prevent
# backtracking and deep recursion on long pages.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_HIDDEN_CONTENT_PATTERN = r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_MARKUP_PATTERN = rf"{_HIDDEN_CONTENT_PATTERN}|<[/!?]?[a-z]{_TAG_TAIL_PATTERN}"
_SPAN_START_PATTERN = rf"<span(?=[\s/>]){_TAG_TAIL_PATTERN}"
_INNERMOST_SPAN_PATTERN = rf"{_SPAN_START_PATTERN}(?:[^<]++|(?!</?span[\s/>])(?:{_MARKUP_PATTERN}|<))*+</span\s*>"
_NON_CLASS_ATTRIBUTE_PATTERN = (
    r"""(?!class\s*=)[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_CLASS_VALUE_PATTERN = rf"""\A<span(?:[\s/]++|{_NON_CLASS_ATTRIBUTE_PATTERN})*+class\s*=\s*("[^"]*+"|'[^']*+'|[^\s>]*+)"""


def path_slug(url: Column) -> Column:
    """Return the last URL path segment, ignoring the query, fragment and surrounding slashes; empty if there is none."""
    path = regexp_extract(
        url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )
    return substring_index(btrim(path, lit("/")), "/", -1)


def extract_advertised_count(html: Column) -> Column:
    """Extract the product count displayed on a category page.

    Uses the first digit sequence in the first innermost span whose text contains ``COUNT_KEYWORD``, falling back to
    the first whose class contains ``COUNT_CSS_CLASS``.
    """

    def strip_markup(span: Column) -> Column:
        return regexp_replace(span, f"(?is){_MARKUP_PATTERN}", "")

    def find_count_span(spans: Column) -> Column:
        keyword_matches = F.filter(
            spans, lambda span: strip_markup(span).contains(COUNT_KEYWORD)
        )
        class_matches = F.filter(
            spans,
            lambda span: regexp_extract(
                span, f"(?i){_CLASS_VALUE_PATTERN}", 1
            ).contains(COUNT_CSS_CLASS),
        )
        return coalesce(get(keyword_matches, 0), get(class_matches, 0))

    # Match other markup too, so that spans inside comments, scripts or attribute values are skipped.
    spans = array_remove(
        regexp_extract_all(
            html, lit(f"(?is)({_INNERMOST_SPAN_PATTERN})|{_MARKUP_PATTERN}"), 1
        ),
        "",
    )
    digits = regexp_extract(strip_markup(bind(spans, find_count_span)), "[0-9]+", 0)
    return coalesce(digits.try_cast("bigint"), lit(DEFAULT_PRODUCT_COUNT))
