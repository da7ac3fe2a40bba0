"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased word or a short prefix of one, so unseen inflections of a known word still match. Each term has
a linear weight and a few latent factors that model pairwise interactions. The model can therefore learn that an insult
is toxic only when it co-occurs with the mention of a group, which a linear model cannot express.

Most terms would only cause overfitting, so their parameters stay at 0. Feature selection tests every term, with no cap
on their number: first individually against the labels, then in pairs against the residuals of the linear model.

Features are binary (term presence), so a long text doesn't dilute the signal. A text without words is scored by the
bias alone. Rows are scored independently, regardless of id or extra columns, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, log, when, xxhash64

from shelftally.llm.columns import deterministic_uniform, text_or_empty
from shelftally.llm.interactions import find_interacting_terms
from shelftally.llm.joins import bloom_filtered_join, scratch_tables
from shelftally.llm.learning import (
    FEATURE_SCHEMA,
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from shelftally.llm.tasks import sizes_to_offsets, map_batches, map_texts, make_text_udf
from shelftally.llm.words import DIGIT, LETTER, Words
from shelftally.sources.files import staged

STEM_LENGTHS = range(3, 8)
DEFAULT_TRAINING = TrainingConfig(
    rank=4, passes=3, l1=1e-5, factor_l2=1e-3, dropout=0.2
)

# Minimum G statistic against the label for a term to be selected on its own.
_MIN_G_STATISTIC = 12.0

# Prior fraction of toxic texts, assumed before any labels are seen.
_BASELINE_SHARE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of term hashes, in feature order."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(
            _select_known_terms(_hash_terms(texts), self.terms)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 40_000,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to about ``sample_size`` texts are sampled per class and then deduplicated. Null labels and ids are ignored,
    and an id with conflicting labels is treated as toxic. With no labels, the model predicts no text as toxic.
    Scores are calibrated to the toxic fraction of the full label set rather than that of the sample.
    """
    with scratch_tables() as store:
        labels_df = labels.filter(
            col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
        )
        labels_df = store(
            labels_df.groupBy("doc_id").agg(
                F.max("toxic").cast("double").alias("label")
            )
        )
        toxic_count, total_count = labels_df.agg(
            count_if(col("label") == 1), F.count("*")
        ).first()
        class_size = when(col("label") == 1, toxic_count).otherwise(
            total_count - toxic_count
        )
        sampled_df = store(
            labels_df.filter(
                deterministic_uniform("toxicity", "doc_id") * class_size < sample_size
            )
        )

        texts_df = bloom_filtered_join(
            docs.select("doc_id", text_or_empty().alias("text")), sampled_df, "doc_id"
        ).drop("doc_id")
        hashed_df = map_texts(
            texts_df,
            lambda texts: _hash_terms(texts).to_arrow()[:1],
            "terms array<int>",
        )
        hashed_df = store(hashed_df.distinct())
        toxic_fraction = (
            hashed_df.filter(col("label") == 1).count() + _BASELINE_SHARE
        ) / (hashed_df.count() + 1)
        bias = float(np.log(toxic_fraction / (1 - toxic_fraction)))
        linear_config = replace(training, rank=0, passes=1, dropout=0.0)
        linear_model = _fit_model(
            hashed_df,
            _collect_sorted_terms(_select_associated_terms(hashed_df, toxic_fraction)),
            bias,
            linear_config,
        )
        interacting_terms = _collect_sorted_terms(
            find_interacting_terms(_compute_errors(hashed_df, linear_model), store)
        )
        model = _fit_model(
            hashed_df, np.union1d(linear_model.terms, interacting_terms), bias, training
        )
    # Correct the bias for downsampling, which multiplied the odds by the ratio of the two classes' sampling rates.
    toxic_rate, clean_rate = (
        sample_size / max(count, sample_size)
        for count in (toxic_count, total_count - toxic_count)
    )
    model.machine.parameters[0, -1] -= np.log(toxic_rate / clean_rate)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for every row."""
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    scored_df = docs.select("doc_id", score_udf(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_terms(texts: list[str]) -> SparseRows:
    words = Words(texts, LETTER | DIGIT)
    row_indices = [words.texts]
    hashes = [words.hashes()]
    for length in STEM_LENGTHS:
        is_longer = words.lengths > length
        row_indices.append(words.texts[is_longer])
        hashes.append(words.hashes(length)[is_longer])
    return SparseRows.counted(
        np.concatenate(row_indices), np.concatenate(hashes) >> np.uint64(33), len(texts)
    )


def _select_known_terms(hashed_rows: SparseRows, terms: np.ndarray) -> SparseRows:
    term_indices = (
        pc.index_in(pa.array(hashed_rows.features), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
    )
    is_known = term_indices >= 0
    return SparseRows(
        sizes_to_offsets(is_known)[hashed_rows.bounds],
        term_indices[is_known],
        np.ones(is_known.sum(), np.float32),
    )


def _fit_model(
    hashed_df: DataFrame, terms: np.ndarray, bias: float, training: TrainingConfig
) -> ToxicityModel:
    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["label"],
                batch["hash"],
                *_select_known_terms(
                    SparseRows.of_sets(batch["terms"]), terms
                ).to_arrow(),
            ]

    keyed_df = hashed_df.withColumn("hash", xxhash64("terms"))
    with staged(
        map_batches(
            keyed_df, build_examples, f"label double, hash long, {FEATURE_SCHEMA}"
        )
    ) as examples_df:
        return ToxicityModel(terms, fit(examples_df, len(terms), bias, training))


def _compute_errors(hashed_df: DataFrame, model: ToxicityModel) -> DataFrame:
    def compute_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            scores = model.machine.probabilities(
                _select_known_terms(SparseRows.of_sets(batch["terms"]), model.terms)
            )
            yield [batch["terms"], scores - batch["label"].to_numpy()]

    return map_batches(hashed_df, compute_residuals, "terms array<int>, error double")


def _select_associated_terms(hashed_df: DataFrame, toxic_fraction: float) -> DataFrame:
    occurrences_df = hashed_df.select("label", explode("terms").alias("term"))
    counts_df = occurrences_df.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    return counts_df.filter(
        (col("texts") > 1) & (_g_statistic(toxic_fraction) >= _MIN_G_STATISTIC)
    )


def _collect_sorted_terms(terms_df: DataFrame) -> np.ndarray:
    """Collect the sorted distinct terms to the driver. They are a small subset of the sample's terms, so bounded."""
    return np.unique(terms_df.select("term").toArrow()["term"].to_numpy())


def _g_statistic(toxic_fraction: float) -> Column:
    """Return the G statistic comparing a term's toxic and non-toxic counts with the overall class distribution."""

    def class_contribution(observed: Column, class_fraction: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * class_fraction))
        ).otherwise(0)

    return 2 * (
        class_contribution(col("toxic"), toxic_fraction)
        + class_contribution(col("texts") - col("toxic"), 1 - toxic_fraction)
    )
