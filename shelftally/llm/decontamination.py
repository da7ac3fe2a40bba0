"""Finding benchmark items in a corpus by a prefix-filtered set join, in built-in functions only.

Each item is cut into windows, and a window is a set of shingles. A first pass counts those shingles in the whole
corpus. A stretch of text that holds enough of a window must hold one of its rarest few, the window's prefix, so the
second pass keeps only the places of prefix shingles, with the words around them. Joined to their windows and bounded
by length and position, they are verified word by word. No text is shuffled, and hashes only propose candidates.

Words are runs of ASCII letters and digits and of all other code points above 127, with A to Z lowered. Null and empty
texts have no words, as documents or as items. Items with the same id count as one, and an item without an id marks
words but is not listed. Every row has its own result, whatever its id or extra columns. An empty corpus gives no rows,
and an empty benchmark leaves all documents clean.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    exists,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelftally.llm.bloom import BloomFilter
from shelftally.llm.columns import wrap_rows, let, row_key, value_key, text_or_empty
from shelftally.llm.joins import (
    attach,
    bloom_filtered_join,
    salted_join,
    scratch_tables,
)
from shelftally.operators.frames import union_by_name, with_column_computed_once
from shelftally.sources.files import saved

_WORD_PATTERN = r"[a-z0-9\x80-\xFF]++"
_WORD_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_EPSILON = 1e-9


@dataclass(frozen=True)
class ContainmentRule:
    """When a stretch of a document counts as an occurrence of a window of as many words.

    A window is any ``window_words`` consecutive words of an item, or the whole item if it is shorter or if that is
    ``None``. The stretch must hold ``threshold`` of the window's shingles of ``shingle_words`` words, each at most
    ``max_shift`` words from its place in the window. A shorter window is one shingle. The defaults ask for the very
    same words; a lower threshold tolerates replaced words, and a shift also added and missing ones.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    threshold: float = 1.0
    max_shift: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.max_shift + 1,
            1 if self.window_words is None else self.window_words,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], sizes must be positive and the shift not negative"
            )

    def needed(self, shingles: Column) -> Column:
        """How many of so many shingles a stretch must hold."""
        return greatest(ceil(shingles * self.threshold - _EPSILON), lit(1))


VERBATIM_RULE = ContainmentRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = VERBATIM_RULE
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, the ``spans`` that leak, their ``n_hit`` words and the ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A span has the words ``start`` up to ``end``, counted from 0, and joins
    all occurrences that overlap or touch. Both lists are sorted.
    """
    rows, occurrences, owners = _find_occurrences(docs, benchmark, rule)
    leaked = salted_join(
        occurrences.select("doc", "window").distinct(), owners, "window"
    )
    items = leaked.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return salted_join(
        rows, saved(_merge_spans(occurrences).join(items, "doc")), "doc", "left"
    ).select(
        "doc.doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = VERBATIM_RULE
) -> DataFrame:
    """The rows in which no window of any item occurs."""
    _, occurrences, _ = _find_occurrences(docs, benchmark, rule)
    leaking = saved(occurrences.select("doc", lit(True).alias("leaks")).distinct())
    rows = bloom_filtered_join(wrap_rows(docs, doc=row_key()), leaking, "doc", "left")
    return rows.filter(col("leaks").isNull()).select("row.*")


def mask_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = VERBATIM_RULE,
    mask: str = "[…]",
) -> DataFrame:
    """All rows, with the ``mask`` in place of each span from its first letter to its last. Nothing else changes.

    This saves a book that quotes one question. The default mask counts as a word, so what stood on both sides of a span
    can't join into a new verbatim occurrence. Hardly any text is shuffled but those that leak.
    """
    _, occurrences, _ = _find_occurrences(docs, benchmark, rule)
    spans = saved(_merge_spans(occurrences).select("doc", "spans"))
    likely, clean = BloomFilter.of_keys(spans, "doc").split(
        wrap_rows(docs, doc=row_key()), "doc"
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(
        _mask_spans(col("row.text"), mask)
    )
    masked = salted_join(likely, spans, "doc", "left").select(
        col("row").withField("text", text).alias("row")
    )
    return masked.union(clean.select("row")).select("row.*")


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = VERBATIM_RULE
) -> DataFrame:
    """For every ``item_id`` with words: its ``n_windows``, the ``n_leaked`` of them and the ``n_docs`` that hold any.

    It tells which items can't test a model that has already seen the corpus. Repeated windows and rows count once.
    """
    _, occurrences, owners = _find_occurrences(docs, benchmark, rule)
    named = owners.filter(col("item_id").isNotNull())
    quoting = salted_join(
        occurrences.select("doc", "window").distinct(), named, "window"
    )
    counted = {
        "n_windows": named,
        "n_leaked": named.join(occurrences.select("window").distinct(), "window"),
        "n_docs": quoting.select("item_id", "doc").distinct(),
    }
    marks = union_by_name(
        *(
            rows.select("item_id", lit(True).alias(name))
            for name, rows in counted.items()
        )
    )
    return marks.groupBy("item_id").agg(
        *(F.count(name).alias(name) for name in counted)
    )


def _mask_spans(text: Column, mask: str) -> Column:
    """The text with its ``spans`` masked. After a leading space, gaps and words take turns: word i is part 2i + 1."""

    def outside(parts: Column) -> Column:
        firsts = array_prepend(col("spans.end"), 0)
        lasts = array_append(col("spans.start"), F.size(parts))
        return zip_with(
            firsts,
            lasts,
            lambda first, last: F.slice(parts, 2 * first + 1, 2 * (last - first) + 1),
        )

    gap_or_word = lit(f"[{_WORD_SEPARATOR_CHARS}]++|[^{_WORD_SEPARATOR_CHARS}]++")
    kept = let(regexp_extract_all(concat(lit(" "), text), gap_or_word, 0), outside)
    return substr(
        array_join(transform(kept, lambda parts: array_join(parts, "")), mask), lit(2)
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three stored tables: every row's ``n_words``, the verified occurrences, and the items that own each window."""
    owned = saved(_build_benchmark_windows(benchmark, rule))
    # There are at most as many widths as a shingle has words.
    widths, longest = owned.agg(
        sort_array(collect_set("width")), F.max(F.size("wanted"))
    ).first()
    shingled = _explode_shingles(docs, widths or [rule.shingle_words])
    with scratch_tables() as store:
        windows = store(owned.drop("item_id").dropDuplicates(["window"]))
        shingles = windows.withColumn(
            "offset", explode(sequence(lit(0), _shingle_count() - 1))
        )
        shingles = store(
            shingles.select(
                "window", "offset", _shingle_hash("wanted", "offset").alias("shingle")
            )
        )
        known = BloomFilter.of_keys(shingles, "shingle").split(
            shingled.select("shingle"), "shingle"
        )[0]
        prefixes = store(
            _prefixes(shingles, store(known.groupBy("shingle").count()), rule).join(
                windows, "window"
            )
        )

        sighted = saved(
            _find_candidate_positions(
                shingled, BloomFilter.of_keys(prefixes, "shingle"), longest or 0, rule
            )
        )
        candidates = salted_join(
            sighted.filter("is_prefix"), prefixes.drop("width"), "shingle"
        )
        occurrences = saved(_verified(_bounded(candidates, rule), rule))
    return (
        sighted.filter("is_first").select("doc", "n_words"),
        occurrences,
        owned.select("window", "item_id"),
    )


def _with_words(rows: DataFrame) -> DataFrame:
    """Add the ``words``, in a form that serves only to compare them.

    Each byte of UTF-8 is read as a Latin-1 letter, so that the fast ``lower`` can stand in for ``translate``. Beyond
    A to Z it then changes only the first byte of two-byte sequences, which their length still tells from all others.
    """
    lowered = lower(decode(text_or_empty().cast("binary"), "ISO-8859-1"))
    return with_column_computed_once(
        rows, "words", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Each distinct ``window`` of each item, with its ``wanted`` words and the ``width`` of its shingles."""
    count = F.size("words")
    size = count if rule.window_words is None else least(count, lit(rule.window_words))
    starts = explode(when(count > 0, sequence(lit(1), count - size + 1)))
    items = _with_words(benchmark.select("item_id", "text")).withColumn("start", starts)
    windows = items.select(
        "item_id", F.slice("words", "start", size).alias("wanted")
    ).distinct()
    width = least(F.size("wanted"), lit(rule.shingle_words))
    return windows.withColumns(
        {"window": value_key(array_join("wanted", " ")), "width": width}
    )


def _shingle_count() -> Column:
    return F.size("wanted") - col("width") + 1


def _shingle_hash(words: str, place: str) -> Column:
    return xxhash64("width", F.slice(words, col(place) + 1, "width"))


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """The ``shingle`` of each width at each ``place`` of each text. Every input row has one that ``is_first``."""
    worded = _with_words(docs.select(row_key().alias("doc"), "text")).withColumn(
        "width", explode(lit(widths))
    )
    last = greatest(F.size("words") - col("width"), lit(0))
    placed = worded.withColumn("place", explode(sequence(lit(0), last)))
    is_first = (col("place") == 0) & (col("width") == widths[0])
    return placed.drop("text").withColumns(
        {"shingle": _shingle_hash("words", "place"), "is_first": is_first}
    )


def _prefixes(
    shingles: DataFrame, counts: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """The rarest shingles of each window: one more than a stretch may lack, less those that the corpus lacks."""
    window = Window.partitionBy("window")
    rank = row_number().over(
        window.orderBy(asc_nulls_first("count"), "shingle", "offset")
    )
    size = F.count("*").over(window)
    ranked = attach(shingles, counts, "shingle", "left").withColumn(
        "is_prefix", rank <= size - rule.needed(size) + 1
    )
    return ranked.filter(col("is_prefix") & col("count").isNotNull()).select(
        *shingles.columns
    )


def _find_candidate_positions(
    shingled: DataFrame, prefixes: BloomFilter, longest: int, rule: ContainmentRule
) -> DataFrame:
    """Each row's first place, and each that may hold a prefix shingle, with the ``context`` that a window needs."""
    reach = when(
        col("width") == rule.shingle_words, max(longest - rule.shingle_words, 0)
    ).otherwise(0)
    first = greatest(col("place") - reach, lit(0))
    context = F.slice("words", first + 1, col("place") - first + col("width") + reach)
    kept = prefixes.marked(shingled, "shingle", "is_prefix").filter(
        col("is_prefix") | col("is_first")
    )
    around = {"context": when(col("is_prefix"), context), "context_start": first}
    return kept.withColumns({"n_words": F.size("words").cast("long"), **around}).drop(
        "words"
    )


def _bounded(candidates: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Each stretch from ``start`` to ``end`` that fits its text and has the shingle near its offset in the window."""
    size = F.size("wanted")
    aligned = col("place") - col("offset")
    earliest = greatest(
        aligned - rule.max_shift, col("place") + col("width") - size, "context_start"
    )
    latest = least(
        aligned + rule.max_shift, "place", (col("n_words") - size).cast("int")
    )
    fitting = candidates.filter((col("n_words") >= size) & (earliest <= latest))
    return fitting.withColumn("start", explode(sequence(earliest, latest))).withColumn(
        "end", col("start") + size
    )


def _verified(stretches: DataFrame, rule: ContainmentRule) -> DataFrame:
    """The stretches that hold enough of their window's shingles, compared as words."""
    last = _shingle_count() - 1

    def is_held(offset: Column) -> Column:
        near = sequence(
            greatest(offset - rule.max_shift, lit(0)),
            least(offset + rule.max_shift, last),
        )
        shingle = F.slice("wanted", offset + 1, "width")
        return exists(
            near, lambda place: F.slice("found", place + 1, "width") == shingle
        )

    held = F.size(F.filter(sequence(lit(0), last), is_held))
    found = F.slice(
        "context", col("start") - col("context_start") + 1, F.size("wanted")
    )
    is_enough = (col("found") == col("wanted")) | (
        held >= rule.needed(_shingle_count())
    )
    return (
        stretches.withColumn("found", found)
        .filter(is_enough)
        .select("doc", "window", "start", "end")
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Each leaking text's ``spans`` and ``n_hit``. A text has at most one row for each of its words in the window."""
    by_start = Window.partitionBy("doc").orderBy("start")
    longest = occurrences.groupBy("doc", "start").agg(F.max("end").alias("end"))
    covered = longest.withColumn(
        "covered",
        F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)),
    )
    numbered = covered.withColumn(
        "span", count_if(col("start") > col("covered")).over(by_start)
    )
    spans = numbered.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
