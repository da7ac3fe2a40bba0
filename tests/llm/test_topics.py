"""Tests that the topic model is fitted on all documents, even when its initial centroids come from a small sample."""

from dataclasses import replace

import numpy as np
import pytest

from shelftally.llm import topics
from shelftally.llm.topics import fit_topic_model
from tests.llm.corpus import make_df, make_documents_df, generate_text
from tests.support import values


def test_centroid_is_mean_of_all_documents(spark):
    common_text = "harbour lights"
    rare_text = "glacier " * 300 + "valley"
    single_doc_centroids = [
        fit_topic_model(make_documents_df(spark, [text]), count=1).centres
        for text in (common_text, rare_text)
    ]
    docs = make_documents_df(
        spark, [*(f"{common_text} {i}" for i in range(499)), rare_text]
    )
    centroids = fit_topic_model(docs, count=1, sample_size=20).centres
    assert centroids == pytest.approx(
        0.998 * single_doc_centroids[0] + 0.002 * single_doc_centroids[1], abs=1e-6
    )
    assert np.abs(single_doc_centroids[1]).max() == pytest.approx((300 / 301) ** 0.5)


def test_topics_are_independent_of_language_and_partitioning(spark, monkeypatch):
    def make_text(doc_id: int) -> str:
        return (
            f"{('harbour', 'engine')[doc_id % 2]} {generate_text(doc_id, 2)} "
            + f"tongue{doc_id // 20} speech{doc_id // 400} " * 20
        )

    docs = make_df(
        spark,
        [
            (doc_id, make_text(doc_id), f"language {doc_id // 20}")
            for doc_id in range(2001)
        ],
    )
    topic_model = fit_topic_model(docs, count=2, sample_size=300)
    assigned_topics = [
        topic for _, topic in values(topic_model.assign(docs), "doc_id", "topic")
    ]
    assert abs(np.corrcoef(assigned_topics, np.arange(2001) % 2)[0, 1]) > 0.95
    monkeypatch.setattr(topics, "MOST_SENT_SHIFTS", 3)
    assert np.array_equal(
        fit_topic_model(docs.repartition(3), count=2, sample_size=300).centres,
        topic_model.centres,
    )


def test_ties_resolve_to_first_topic(spark):
    tied_model = replace(
        fit_topic_model(make_df(spark, [])), centres=np.ones((3, 512), np.float32)
    )
    assert values(
        tied_model.assign(make_documents_df(spark, ["harbour lights", None])),
        "topic",
        "words",
    ) == [(0, 0), (0, 2)]
