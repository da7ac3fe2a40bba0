"""Tests for the trained classifiers on held-out text. The insults and group names are fictional."""

import random
import re
from dataclasses import replace
from itertools import combinations, product
from math import prod

import numpy as np
import pytest

from shelftally.llm import learning, toxicity
from shelftally.llm.labellers import ABSTAIN, LabelModel
from shelftally.llm.learning import FactorizationMachine, SparseRows
from shelftally.llm.quality_classifier import (
    QualityClassifier,
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from shelftally.llm.quality_rules import apply_quality_rules, log_likelihood_ratios
from shelftally.llm.toxicity import train_toxicity_model
from shelftally.llm.words import Words
from tests.llm.corpus import make_df, make_documents_df, generate_text, read_table_rows
from tests.support import values

INSULTS = ("grobble", "snivvet", "wuzzock")
GROUPS = ("zorbians", "quellfolk", "yibbers")


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    variants = [
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:8] for _ in range(15)),
    ]
    return variants[seed % len(variants)]


def make_toxicity_example(seed: int) -> tuple[str, int]:
    """Return a text and its XOR label: toxic if it contains an insult or a group name, but not both."""
    rng = random.Random(seed)
    markers = [rng.choice(words) for words in (INSULTS, GROUPS) if rng.random() < 0.5]
    return (
        " ".join([*markers[:1], generate_text(seed, 15), *markers[1:]]),
        len(markers) % 2,
    )


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    y_true = rng.random(50_000) < 0.8
    votes = np.where(
        rng.random((len(y_true), 5)) < accuracies, y_true[:, None], ~y_true[:, None]
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.03


def test_label_model_posterior_matches_bayes_rule():
    patterns = np.array(list(product(range(3), repeat=4)))
    model = LabelModel.estimate(
        patterns, np.random.default_rng(2).integers(1, 50, len(patterns))
    )
    expected = []
    for votes in patterns:
        p_negative, p_positive = (
            model.shares[label] * prod(model.habits[range(4), votes, label])
            for label in (0, 1)
        )
        expected.append(p_positive / (p_positive + p_negative))
    assert model.posterior(patterns) == pytest.approx(expected)


def test_weakly_supervised_classifier_detects_all_low_quality_variants(spark):
    corpus = [
        make_low_quality_text(seed // 6) if seed % 6 == 0 else generate_text(seed)
        for seed in range(360)
    ]
    classifier = train_quality_classifier(
        make_documents_df(spark, corpus), sample_size=250
    )
    assert (
        classifier.scores(
            [
                generate_text(seed, num_words)
                for seed, num_words in enumerate([3, 20, 200, 20_000], 1000)
            ]
        ).min()
        > 0.5
    )
    assert (
        classifier.scores(
            [make_low_quality_text(seed) for seed in range(1000, 1008)]
        ).max()
        < 0.5
    )


def test_quality_classifier_keeps_all_documents_of_clean_corpus(spark):
    corpus = [generate_text(seed, 1 + seed) for seed in range(150)]
    assert (
        train_quality_classifier(make_documents_df(spark, corpus)).scores(corpus).min()
        > 0.5
    )


def test_factorization_machine_matches_formula_and_numerical_gradient():
    parameters = np.random.default_rng(1).normal(0, 0.5, (4, 6))
    row = SparseRows(np.array([0, 3]), np.array([0, 2, 3]), np.array([1.0, 2.0, 0.5]))
    terms = parameters[:, row.features] * row.amounts
    interactions = sum(terms[1:, i] @ terms[1:, j] for i in range(3) for j in range(i))
    (probability,) = FactorizationMachine(parameters).probabilities(row)
    assert probability == pytest.approx(
        1 / (1 + np.exp(-(parameters[0, -1] + terms[0].sum() + interactions)))
    )
    deltas = np.eye(parameters.size).reshape(-1, *parameters.shape) * 1e-6
    numerical_grad = [
        np.log(
            probability / FactorizationMachine(parameters + delta).probabilities(row)[0]
        )
        / 1e-6
        for delta in deltas
    ]
    assert FactorizationMachine(parameters).gradient(
        row, np.ones(1)
    ).ravel() == pytest.approx(numerical_grad, abs=1e-4)


def test_toxicity_score_sums_distinct_terms_and_pairwise_interactions():
    def extract_terms(text: str) -> set[str]:
        words = re.findall(r"\w+", text.lower())
        return {
            word[:length] for word in words for length in (*toxicity.STEM_LENGTHS, None)
        }

    vocabulary = sorted(extract_terms(generate_text("known", 100)))
    parameters = np.random.default_rng(3).normal(0, 0.1, (3, len(vocabulary) + 1))
    hashes = (Words([" ".join(vocabulary)]).hashes() >> np.uint64(33)).astype(np.int32)
    for text in (generate_text(seed, 5 * seed) for seed in range(12)):
        term_params = [
            column
            for term, column in zip(vocabulary, parameters.T)
            if term in extract_terms(text)
        ]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(term_params, 2)
        )
        odds = np.exp(
            parameters[0, -1] + sum(column[0] for column in term_params) + interactions
        )
        assert toxicity.ToxicityModel(hashes, FactorizationMachine(parameters)).scores(
            [text]
        ) == pytest.approx([odds / (1 + odds)])


def test_latent_factors_learn_interaction_that_linear_model_cannot(spark, monkeypatch):
    monkeypatch.setattr(learning, "_ENTRIES_PER_SHARD", 4_000)
    examples = [make_toxicity_example(seed) for seed in range(2000)]
    docs_df = make_documents_df(spark, [text for text, _ in examples[:1600]])
    labels_df = make_df(
        spark,
        [(doc_id, None, label) for doc_id, (_, label) in enumerate(examples[:1600])],
        "labels",
    )

    def accuracy(model: toxicity.ToxicityModel) -> float:
        texts, y_true = zip(*examples[1600:])
        return ((model.scores(list(texts)) >= 0.5) == y_true).mean()

    model = train_toxicity_model(docs_df, labels_df)
    assert accuracy(model) > 0.97
    assert (
        accuracy(
            train_toxicity_model(
                docs_df, labels_df, training=replace(toxicity.DEFAULT_TRAINING, rank=0)
            )
        )
        < 0.8
    )
    retrained_model = train_toxicity_model(docs_df.repartition(3), labels_df)
    assert retrained_model.machine.parameters == pytest.approx(model.machine.parameters)


def test_latent_factors_learn_rare_word_pairs_in_ordinary_prose(spark, data_root):
    rng = random.Random(6)
    markers = ["".join(rng.choices("bcfgjkqvwxz", k=7)) for _ in range(16)]
    sample_texts = sorted(
        {row["text"] for row in read_table_rows(data_root / "sf0.1", "documents")}
    )
    pairs = [(rng.randrange(8), rng.randrange(8, 16)) for _ in range(6000)]
    texts = [
        f"{markers[i]} {text} {markers[j]}"
        for text, (i, j) in zip(rng.sample(sample_texts, 6000), pairs)
    ]
    y_true = [sum(pair) % 2 for pair in pairs]
    docs_df = make_documents_df(spark, texts[:4800])
    labels_df = make_df(spark, zip(range(4800), [None] * 4800, y_true), "labels")

    def accuracy(rank: int) -> float:
        model = train_toxicity_model(
            docs_df, labels_df, training=replace(toxicity.DEFAULT_TRAINING, rank=rank)
        )
        return ((model.scores(texts[4800:]) >= 0.5) == y_true[4800:]).mean()

    assert accuracy(toxicity.DEFAULT_TRAINING.rank) > 0.95 and accuracy(0) < 0.6


def test_score_thresholds_are_inclusive(spark):
    docs_df = make_documents_df(spark, ["some text"])
    zero_weight_model = toxicity.ToxicityModel(
        np.zeros(0, np.int32), FactorizationMachine(np.zeros((1, 1)))
    )
    assert toxicity.score_toxicity(docs_df, zero_weight_model).collect() == [
        (0, 0.5, 1)
    ]
    classifier = QualityClassifier(None, FactorizationMachine(np.zeros((1, 65_537))))
    assert score_quality(docs_df, classifier).collect() == [(0, 0.5, True)]
    assert drop_low_quality(docs_df, classifier).count() == 1
    ratios = log_likelihood_ratios(docs_df, docs_df, 64)
    (score,) = values(apply_quality_rules(docs_df, ratios), "log_ratio")
    assert values(
        apply_quality_rules(docs_df, ratios, threshold=score, least_words=1), "kept"
    ) == [True]


def test_downsampling_negatives_does_not_inflate_scores(spark):
    docs_df = make_documents_df(spark, [f"x{doc_id}" for doc_id in range(3000)])
    labels_df = make_df(
        spark,
        [(doc_id, None, int(doc_id % 10 == 0)) for doc_id in range(3000)],
        "labels",
    )
    assert train_toxicity_model(docs_df, labels_df, sample_size=300).scores(
        [""]
    ) == pytest.approx([0.1], abs=0.03)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        make_documents_df(spark, ["some text"]), make_df(spark, [], "labels")
    )
    assert model.scores(["some text", ""]) == pytest.approx([0.1, 0.1])


def test_likelihood_ratio_matches_counts_without_shuffle_or_python_udfs(spark, capsys):
    num_buckets = 1 << 12
    trusted_texts = ["a b"] * 900
    ratios = log_likelihood_ratios(
        make_documents_df(spark, trusted_texts),
        make_documents_df(spark, trusted_texts + ["c"] * 300),
        num_buckets,
    )
    # The trusted corpus has 900 occurrences each of a, b and "a b"; the raw corpus also has 300 of c.
    trusted_ratio, untrusted_ratio = np.log(
        np.array([900 / 901 * (3000 + num_buckets) + num_buckets, num_buckets])
        / (2700 + num_buckets)
    )
    result_df = apply_quality_rules(
        make_documents_df(spark, ["a b", "a", "c", "a " * 9]), ratios, least_words=1
    )
    assert [
        row[1:] for row in values(result_df, "doc_id", "log_ratio", "kept")[:3]
    ] == [
        (pytest.approx(trusted_ratio, abs=1e-5), True),
        (pytest.approx(trusted_ratio, abs=1e-5), True),
        (pytest.approx(untrusted_ratio, abs=1e-5), False),
    ]
    assert values(
        result_df.filter("base_failed"), "doc_id", "n_repeat_words", "kept"
    ) == [(3, 9, False)]
    result_df.explain()
    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython", "MapInArrow"} & set(
        capsys.readouterr().out.split()
    )
