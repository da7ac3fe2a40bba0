"""Entry points that run each corpus operator on a directory of tables, as ``query(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset of
the documents, ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). The ``.sql`` files next to this module
express some of the results in DuckDB SQL. Rows with a null id are never held out.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    greatest,
    sha2,
    size,
    sort_array,
)

from shelftally.llm import recipe
from shelftally.llm.decontamination import find_leaks
from shelftally.llm.exact_dedup import exact_duplicate_groups
from shelftally.llm.joins import bloom_filtered_join, salted_join
from shelftally.llm.language_id import identify_languages, train_language_automata
from shelftally.llm.licenses import scan_licenses, standard_rules
from shelftally.llm.mixing import compute_mixing_decisions
from shelftally.llm.near_dedup import near_duplicate_clusters
from shelftally.llm.quality_classifier import score_quality, train_quality_classifier
from shelftally.llm.quality_rules import apply_quality_rules, log_likelihood_ratios
from shelftally.llm.tokens import resolve_tokenizer_path
from shelftally.llm.topics import fit_topic_model
from shelftally.llm.toxicity import score_toxicity, train_toxicity_model
from shelftally.llm.warc import read_archive, write_archive
from shelftally.llm.warc_records import RESPONSE, REVISIT
from shelftally.operators.frames import union_by_name
from shelftally.sources.files import saved, short_lived_folder, staged

# The license report counts every occurrence of these phrases, even those suppressed by a longer match.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on heuristic labels from the same corpus."""
    docs = _read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_classifier(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_clusters(_read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences with the same source mix, and return each piece's position and token id CRC."""
    pieces = recipe.pack(_read_table(spark, data_dir, "documents"))
    return recipe.with_checksums(pieces).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and mark the one to keep in each group."""
    return exact_duplicate_groups(_read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive, and resolve each revisit record to its original response."""
    with short_lived_folder(spark, "archive") as archive_dir:
        write_archive(_read_table(spark, data_dir, "pages"), archive_dir)
        records = saved(
            read_archive(spark, archive_dir).drop(
                "payload", "url", "date", "file", "offset"
            )
        )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    ).distinct()
    resolved = union_by_name(
        responses, salted_join(revisits, originals, "refers_to_record", "left")
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the ids are ``held_out`` from training as a test set."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the count, first and last start, and labels of ``BASE_PHRASES`` matches."""
    rules = standard_rules()
    base_rule_ids = [
        index for index, rule in enumerate(rules) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(_read_table(spark, data_dir, "documents"), rules)
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        greatest("score", array_max("base.confidence")).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` from training as a test set."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_automata(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio and filter result. Documents labelled good are the trusted corpus."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    with staged(
        _read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
        .distinct()
    ) as trusted_ids:
        log_ratios = log_likelihood_ratios(
            bloom_filtered_join(docs, trusted_ids, "doc_id"), docs
        )
    return apply_quality_rules(docs, log_ratios)


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision, flattening the source, language and topic distributions."""
    docs = _read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(recipe.TOKENIZER_FILE)
    return compute_mixing_decisions(
        docs,
        fit_topic_model(docs),
        recipe.MIXTURE_TARGETS,
        recipe.KEEP_SHARE,
        tokenizer=tokenizer_path,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matching item ids."""
    leaks = find_leaks(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def load_sql(query_name: str) -> str:
    """Return the DuckDB statement in ``<query_name>.sql``."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
