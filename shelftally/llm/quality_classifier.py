"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on every text. Expectation-maximisation estimates each function's accuracy from the
vote pattern counts over the whole corpus. The resulting posterior labels train a linear scorer over hashed words and
word shapes, which can also score texts on which the labelling functions abstain or disagree.

A text without words scores 0 and is rejected.
Rows are scored independently of each other, their ids and extra columns. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from shelftally.llm.columns import wrap_rows, deterministic_uniform, text_or_empty
from shelftally.llm.labellers import (
    SMOOTHING_PSEUDOCOUNT,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordRepetitionFeatures,
    votes,
)
from shelftally.llm.learning import (
    FEATURE_SCHEMA,
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from shelftally.llm.tasks import map_texts, make_text_udf
from shelftally.llm.words import VISIBLE, splitmix64
from shelftally.sources.files import staged

_BUCKET_BITS = 16


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the scorer trained on its probabilistic labels."""

    labels: LabelModel
    scorer: FactorizationMachine

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        words = WordRepetitionFeatures(texts)
        return np.where(
            words.counts > 0, self.scorer.probabilities(_extract_features(words)), 0.0
        )


def train_quality_classifier(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 20_000,
) -> QualityClassifier:
    """Fit the label model on all texts, then train the scorer on a hash-based sample of about ``sample_size`` texts."""
    texts = docs.select(text_or_empty().alias("text"))
    votes_df = map_texts(
        texts,
        lambda batch: [
            list(map(bytes, votes(WordRepetitionFeatures(batch), labelling_functions)))
        ],
        "votes binary",
    )
    # Safe to collect: there are at most 3 ** len(labelling_functions) distinct vote patterns.
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array(
        [list(pattern) for pattern, _ in pattern_counts], np.uint8
    ).reshape(-1, len(labelling_functions))
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = LabelModel.estimate(patterns, counts)

    def build_examples(batch: list[str]) -> list:
        words = WordRepetitionFeatures(batch)
        return [
            label_model.posterior(votes(words, labelling_functions)),
            *_extract_features(words).to_arrow(),
        ]

    sample = texts.filter(
        deterministic_uniform("quality", "text") * float(counts.sum()) < sample_size
    ).distinct()
    with staged(
        map_texts(sample, build_examples, f"label double, {FEATURE_SCHEMA}")
    ) as examples:
        scorer = fit(
            examples.filter(size("features") > 0),
            1 << _BUCKET_BITS,
            0.0,
            TrainingConfig(passes=2),
        )
    return QualityClassifier(label_model, scorer)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``kept`` (whether it meets ``threshold``) for every row."""
    score_udf = make_text_udf(docs.sparkSession, classifier.scores, "double")
    return docs.select("doc_id", score_udf(text_or_empty()).alias("score")).withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``threshold``. Does not shuffle."""
    score_udf = make_text_udf(docs.sparkSession, classifier.scores, "double")
    return (
        wrap_rows(docs, score=score_udf(text_or_empty()))
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _extract_features(words: WordRepetitionFeatures) -> SparseRows:
    """Build hashed features: the square root of each word's and word shape's smoothed relative frequency in a text."""
    shape_flags = np.stack(
        [words.echoes, words.ends_seen_run, words.lengths > 30], axis=1
    ) @ np.array([256, 512, 1024])
    feature_ids = np.concatenate(
        [words.hash, splitmix64(shape_flags | words.kinds & VISIBLE)]
    ) >> np.uint64(64 - _BUCKET_BITS)
    feature_counts = SparseRows.counted(
        np.tile(words.texts, 2), feature_ids, len(words.counts)
    )
    frequencies = (
        feature_counts.amounts
        / (words.counts + SMOOTHING_PSEUDOCOUNT)[feature_counts.rows]
    )
    return feature_counts._replace(amounts=np.sqrt(frequencies, dtype=np.float32))
