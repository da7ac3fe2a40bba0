"""Pipeline from raw documents to packed training sequences, built on the operators in ``shelftally.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on its own input. All but the last only filter
rows and leave columns unchanged, including extra ones. The first stage drops null and empty texts and the second drops
duplicate rows; null ids, languages and sources are allowed. Empty input produces empty output at every stage.
Texts are never truncated. A score equal to the threshold passes, and deduplication keeps the row with the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftally.llm import recipe
from shelftally.llm.exact_dedup import drop_exact_duplicates
from shelftally.llm.joins import scratch_tables
from shelftally.llm.mixing import mix_documents
from shelftally.llm.near_dedup import drop_near_duplicates
from shelftally.llm.quality_classifier import drop_low_quality, train_quality_classifier
from shelftally.llm.tokens import resolve_tokenizer_path
from shelftally.llm.topics import fit_topic_model
from shelftally.sources.files import discarding_saved, materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels from the input and keep the documents it accepts."""
    return drop_low_quality(docs, train_quality_classifier(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that the packed tokens match the target mix of sources, languages and topics."""
    tokenizer = resolve_tokenizer_path(recipe.TOKENIZER_FILE)
    return mix_documents(
        docs,
        fit_topic_model(docs),
        recipe.MIXTURE_TARGETS,
        recipe.KEEP_SHARE,
        tokenizer=tokenizer,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the sequence segments with their token ids."""
    return recipe.with_checksums(recipe.pack(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory.

    A stage's intermediate tables are deleted as soon as its output is written. Only the final output is retained.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_tables() as materialize:
        for _, stage in filter_stages:
            with discarding_saved(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_with_cleanup(spark, lambda: final_stage(spark, docs, sf_dir))
