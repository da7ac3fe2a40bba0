"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from shelftally.sources.files import saved
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.llm.test_classifiers import make_low_quality_text
from tests.llm.test_packing import assert_packed
from tests.support import values


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_texts = [generate_text(seed) for seed in range(150)]
    near_duplicates = [replace_words(text, [30, 90]) for text in clean_texts[:10]]
    duplicates = [text.replace(" ", "", 1) for text in clean_texts[10:20]]
    texts = (
        clean_texts
        + near_duplicates
        + duplicates
        + [make_low_quality_text(seed) for seed in range(500, 524)]
        + [None]
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "aa", str(doc_id % 3)) for doc_id, text in enumerate(texts)
        ],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, corpus_dir))
        ids_by_stage.append(values(docs, "doc_id"))
    assert ids_by_stage[:3] == [list(range(170)), list(range(160)), list(range(150))]
    assert 70 < len(ids_by_stage[3]) < 110
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert_packed(
        corpus_pipeline.run(spark, corpus_dir).collect(), docs.collect(), 2048
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_all_stages_import_without_the_tokenizers_package():
    import_script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline, shelftally.llm.queries"
    subprocess.run(
        [sys.executable, "-c", import_script],
        cwd=Path(corpus_pipeline.__file__).parent,
        check=True,
    )


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_stages_handle_edge_case_input_and_preserve_schema(spark, corpora, kind):
    docs = spark.read.parquet(f"{corpora[kind]}/documents.parquet")
    input_rows = docs.collect()
    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(corpus_pipeline.run, spark, corpora[kind])
        *filtered_dfs, pieces_df = pool.map(
            lambda stage: saved(stage[1](spark, docs, corpora[kind])),
            corpus_pipeline.STAGES,
        )
    assert_packed(pieces_df.collect(), input_rows, 2048)
    packed_ids = set(values(pipeline_future.result(), "doc_id"))
    assert bool(packed_ids) == bool(input_rows) and packed_ids <= {
        row.doc_id for row in input_rows
    } - {1, 2, 3}
    for result_df in filtered_dfs:
        assert result_df.dtypes == docs.dtypes and set(COLLIDING_COLUMNS) < set(
            result_df.columns
        )
        assert set(result_df.collect()) <= set(input_rows)
    if kind == "odd":
        exact_dedup_ids, near_dedup_ids = (
            values(result_df, "doc_id") for result_df in filtered_dfs[1:3]
        )
        assert exact_dedup_ids == [
            None,
            -(2**63),
            3,
            4,
            5,
            6,
            7,
            8,
            9,
            9,
            *range(101, 130),
            2**63 - 1,
        ]
        assert near_dedup_ids == [
            None,
            -(2**63),
            1,
            4,
            5,
            6,
            7,
            8,
            9,
            9,
            *range(101, 130),
        ]
