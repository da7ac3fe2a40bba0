"""Tests for multi-target raking, mixture sampling and the topic assignments they use."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelftally.llm import mixing, raking, recipe
from shelftally.llm.mixing import (
    TemperedTarget,
    UnmetTargetError,
    calibrate,
    mix_documents,
    compute_mixing_decisions,
)
from shelftally.llm.tokens import resolve_tokenizer_path
from shelftally.llm.topics import fit_topic_model
from tests.llm.corpus import make_df, generate_text
from tests.support import values

COLUMNS = "source string, lang string, tokens long"
CELLS = [
    ("web", "en", 8000),
    ("web", "de", 1000),
    ("books", "en", 600),
    ("books", "de", 400),
    (None, "en", 500),
]


def compute_retained_tokens(
    spark, cells: list[tuple], targets: dict, keep_share: float, **options
) -> tuple[list[float], bool]:
    cells_df = spark.createDataFrame(cells, COLUMNS)
    calibration = calibrate(cells_df, targets, keep_share, **options)
    retained_by_cell = {
        row[:2]: row.tokens * row.p
        for row in cells_df.withColumn("p", calibration.probability()).collect()
    }
    return [retained_by_cell[cell[:2]] for cell in cells], calibration.converged


def test_raking_matches_all_marginals_and_preserves_odds_ratio(spark):
    targets = {
        "source": {"web": 3, "books": 1, "absent": 9},
        "lang": {"en": 0.6, "de": 0.4},
    }
    (web_en, web_de, books_en, books_de, null_source), converged = (
        compute_retained_tokens(spark, CELLS, targets, 0.1)
    )
    assert converged and null_source == 0
    assert (web_en + web_de, web_en + books_en, web_de + books_de) == pytest.approx(
        (787.5, 630, 420)
    )
    assert web_en * books_de / (web_de * books_en) == pytest.approx(
        8000 * 400 / (1000 * 600)
    )


def test_probabilities_match_reference_raking(spark):
    targets = {
        "source": {"web": 0.7, "books": 0.2, None: 0.1},
        "lang": {"en": 0.75, "de": 0.25},
    }
    scales = dict.fromkeys(CELLS, 1.0)
    for _ in range(500):
        for dimension_index, shares in enumerate(targets.values()):
            for value, share in shares.items():
                cells = [cell for cell in CELLS if cell[dimension_index] == value]
                factor = (
                    share
                    * 0.4
                    * 10_500
                    / sum(cell[2] * min(scales[cell], 1) for cell in cells)
                )
                scales |= {cell: scales[cell] * factor for cell in cells}
    expected = [cell[2] * min(scale, 1) for cell, scale in scales.items()]
    assert compute_retained_tokens(spark, CELLS, targets, 0.4) == (
        pytest.approx(expected),
        True,
    )


@pytest.mark.parametrize("strays", [0, 100, 1000])
def test_monolingual_sources_meet_keep_share_and_report_relaxed_targets(spark, strays):
    languages = ["en"] * 16 + ["de", "de", "fr", "es"]
    sizes = [1_000_000, *[100_000] * 19]
    cells = [(str(i), languages[i], size) for i, size in enumerate(sizes)]
    cells += [
        (str(i), lang, strays)
        for i in range(20)
        for lang in set(languages) - {languages[i]}
    ]
    cells_df = spark.createDataFrame(cells, COLUMNS)
    calibration = calibrate(
        cells_df,
        {name: recipe.MIXTURE_TARGETS[name] for name in ("source", "lang")},
        0.6,
    )
    rows = calibration.with_probability(cells_df).collect()
    assert sum(row.tokens * row.probability for row in rows) == pytest.approx(
        0.6 * sum(row.tokens for row in rows)
    )
    assert (
        calibration.unmet == ["source", "lang"]
        and min(row.probability for row in rows) > 0.1
    )
    assert (
        0.001
        < max(abs(row.target - row.achieved) for row in calibration.shares().collect())
        < 0.05
    )


def test_explicit_target_overrides_tempered_target_in_local_and_distributed_raking(
    spark, monkeypatch
):
    monkeypatch.setattr(raking, "_PATIENCE", 1)
    monkeypatch.setattr(raking, "_RELAXED_SWEEPS", 2)
    cells = [("web", "en", 900), ("news", "en", 100), ("books", "de", 500)]
    targets = {"lang": {"en": 1, "de": 1}, "source": TemperedTarget(0)}
    local_tokens, converged = compute_retained_tokens(spark, cells, targets, 0.2)
    assert (
        not converged
        and (sum(local_tokens), local_tokens[2]) == pytest.approx((300, 150))
        and local_tokens[1] > 15
    )
    monkeypatch.setattr(mixing, "MOST_LOCAL_CELLS", 1)
    assert compute_retained_tokens(spark, cells, targets, 0.2) == (
        pytest.approx(local_tokens),
        False,
    )


def test_sampling_warns_on_relaxed_targets_and_raises_on_unmet_explicit_targets(spark):
    docs = make_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 12), *[str(doc_id % 4 == 0)] * 2)
            for doc_id in range(800)
        ],
    )
    topic_model = fit_topic_model(docs, count=1)
    with pytest.warns(UserWarning, match="source, lang conflict"):
        sample_df = mix_documents(
            docs,
            topic_model,
            {"source": TemperedTarget(0), "lang": TemperedTarget(1)},
            0.4,
        )
    assert sample_df.count() == pytest.approx(320, abs=40)
    with pytest.raises(UnmetTargetError, match="target for source"):
        mix_documents(
            docs,
            topic_model,
            {"source": {"True": 1, "False": 3}, "lang": {"True": 1, "False": 1}},
            0.4,
        )


def test_with_probability_preserves_cell_column_and_overwrites_probability(spark):
    cells_df = spark.createDataFrame(CELLS, COLUMNS).withColumns(
        {"cell": lit("own"), "probability": lit(7)}
    )
    result_df = calibrate(cells_df, {"lang": TemperedTarget(1)}, 0.5).with_probability(
        cells_df
    )
    assert (
        result_df.columns == cells_df.columns
        and values(result_df, "cell", "probability")
        == [("own", pytest.approx(0.5))] * 5
    )


def test_scarce_value_shrinks_sample_only_for_explicit_targets_with_shrink_enabled(
    spark,
):
    with pytest.raises(UnmetTargetError, match="only 9.52%"):
        compute_retained_tokens(spark, CELLS, {"source": {"web": 1, None: 1}}, 0.9)
    explicit, converged = compute_retained_tokens(
        spark, CELLS, {"source": {"web": 1, None: 1}}, 0.9, shrink=True
    )
    assert converged and (explicit[0] + explicit[1], explicit[4]) == pytest.approx(
        (500, 500)
    )
    tempered, converged = compute_retained_tokens(
        spark, CELLS, {"source": TemperedTarget(0)}, 0.5
    )
    assert converged and (tempered[0] + tempered[1], *tempered[2:]) == pytest.approx(
        (3750, 600, 400, 500)
    )


def test_conflicting_targets_do_not_converge(spark):
    cells = [("web", "en", 100), ("books", "de", 100)]
    assert not compute_retained_tokens(
        spark,
        cells,
        {"source": {"web": 9, "books": 1}, "lang": {"en": 1, "de": 9}},
        0.2,
    )[1]


def test_each_long_tail_source_has_its_own_target(spark):
    cells = [(f"source{i}", "en", 3500 if i < 200 else 30) for i in range(10_200)]
    retained, converged = compute_retained_tokens(
        spark, cells, {"source": TemperedTarget(0.5)}, 0.6
    )
    assert converged and (
        sum(retained[:200]) / 700_000,
        sum(retained[200:]) / 300_000,
    ) == pytest.approx((3 / 7, 1))


def test_convergence_check_accumulates_small_errors_across_sources(spark):
    cells = [(f"source{i}", "en" if i % 2 else "de", 10) for i in range(4000)]
    targets = {"source": TemperedTarget(1), "lang": {"en": 6, "de": 4}}
    assert not calibrate(spark.createDataFrame(cells, COLUMNS), targets, 0.2).converged


def test_distributed_raking_matches_local_raking(spark, monkeypatch):
    cells = [
        (str(i) if i else None, "en", 9000 + i if i < 50 else 2) for i in range(250)
    ]
    cells += [(source, "de", tokens + 1) for source, _, tokens in cells]
    targets = {"lang": {"en": 1, "de": 1}, "source": TemperedTarget(0.5)}
    local_tokens, _ = compute_retained_tokens(spark, cells, targets, 0.3)
    monkeypatch.setattr(mixing, "MOST_LOCAL_CELLS", 10)
    assert compute_retained_tokens(spark, cells, targets, 0.3) == (
        pytest.approx(local_tokens, rel=1e-9),
        True,
    )


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    topic_words = ("sea salt wave tide", "iron gear bolt rust")
    rows = [
        (
            doc_id,
            generate_text(doc_id, 25, topic_words[doc_id % 5 == 0])
            + f" {lang}word{lang}" * 12,
            lang,
            "hot" if doc_id % 7 < 5 else None,
        )
        for doc_id in range(6000)
        for lang in ["en" if doc_id % 3 else "de"]
    ]
    docs = make_df(spark, rows)
    topic_model = fit_topic_model(docs, count=2, sample_size=500)
    targets = {
        "source": TemperedTarget(0),
        "lang": {"en": 1, "de": 1},
        "topic": TemperedTarget(0),
    }
    decisions_df = compute_mixing_decisions(docs, topic_model, targets, 0.15).cache()
    assigned_topics = np.array(
        [topic for _, topic in values(decisions_df, "doc_id", "topic")]
    )
    assert abs(np.corrcoef(assigned_topics, np.arange(6000) % 5 == 0)[0, 1]) > 0.9

    sample_df = decisions_df.filter("kept")
    for dimension in targets:
        first, second = values(
            sample_df.groupBy(dimension).agg(F.sum("tokens").alias("tokens")), "tokens"
        )
        assert first / (first + second) == pytest.approx(0.5, abs=0.05)
    assert values(
        mix_documents(docs.repartition(3), topic_model, targets, 0.15), "doc_id"
    ) == values(sample_df, "doc_id")
    decisions_df.unpersist()


def test_tokenizer_weights_documents_by_packed_token_count(spark, corpora):
    docs = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    path = resolve_tokenizer_path(recipe.TOKENIZER_FILE)
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in values(docs, "text")
    ]
    decisions_df = compute_mixing_decisions(
        docs,
        fit_topic_model(docs, count=1),
        {"source": TemperedTarget(0.5)},
        0.6,
        tokenizer=path,
    )
    assert values(decisions_df, "tokens") == sorted(expected)


def test_packed_tokens_meet_targets_regardless_of_word_length(spark):
    syllables = {"short": "a", "long": "zqx vkj wfp"}
    docs = make_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 20, syllables[source]), "aa", source)
            for doc_id in range(1500)
            for source in syllables
        ],
    )
    topic_model = fit_topic_model(docs, count=1)
    uniform_targets = {"source": dict.fromkeys(syllables, 1)}

    def compute_min_source_share(tokenizer_path: str | None) -> float:
        pieces_df = recipe.pack(
            mix_documents(
                docs, topic_model, uniform_targets, 0.3, tokenizer=tokenizer_path
            )
        )
        smaller, larger = values(
            pieces_df.groupBy("source").agg(F.sum("length").alias("tokens")), "tokens"
        )
        return smaller / (smaller + larger)

    assert (
        compute_min_source_share(None)
        < 0.3
        < 0.47
        < compute_min_source_share(resolve_tokenizer_path(recipe.TOKENIZER_FILE))
    )


def test_high_cardinality_cell_probabilities_are_joined_without_broadcast(
    spark, as_if_huge
):
    docs = make_df(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 10),
                "en",
                str(doc_id) if doc_id < 300 else None,
            )
            for doc_id in range(1000)
        ],
    )
    sampled_ids = values(
        mix_documents(
            docs, fit_topic_model(docs, count=1), {"source": TemperedTarget(0.5)}, 0.6
        ),
        "doc_id",
    )
    assert sampled_ids[:300] == list(range(300)) and len(sampled_ids) == len(
        set(sampled_ids)
    ) == pytest.approx(600, abs=40)
