"""Tests for the corpus pipeline: per-stage output on the sample tables and end-to-end edge cases."""

from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallylake.llm.queries import piece_model_path
from tallylake.sources.inputs import read_input
from tallylake.storage.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


def run_stages(spark, docs_df, data_dir) -> list:
    """Run all stages and return the input followed by each stage's materialized output."""
    scratch, stage_dfs = Scratch(spark), [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


@pytest.fixture(scope="module")
def stages(spark, tiny_dir) -> list[list]:
    return [
        df.collect()
        for df in run_stages(spark, read_input(spark, tiny_dir, "documents"), tiny_dir)
    ]


def test_drops_toxic_documents_and_keeps_clean_ones(spark, tiny_dir, stages):
    retained_ids = {row.doc_id for row in stages[1]}
    confusion_matrix = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in read_input(spark, tiny_dir, "labels").collect()
    )
    assert (
        confusion_matrix[1, False] > confusion_matrix[1, True]
        and not confusion_matrix[0, False]
    )


def test_deduplication_keeps_one_document_per_group(stages):
    groups = brute.near_duplicates(
        [(row.doc_id, row.text) for row in stages[1]], size=5
    )
    assert_same_rows(
        stages[2],
        [row for row, (*_, is_retained) in zip(stages[1], groups) if is_retained],
    )
    assert len(stages[2]) < len(stages[1])


def test_removes_duplicate_passages(stages):
    encoded = [(row.doc_id, row.text.encode()) for row in stages[2]]
    expected = []
    for (doc_id, text), mask in zip(encoded, brute.compute_removal_masks(encoded, 50)):
        retained_spans = brute.runs([not is_removed for is_removed in mask])
        retained_text = "".join(
            text[start:end].decode(errors="ignore") for start, end in retained_spans
        )
        expected += [(doc_id, retained_text, len(retained_text))] * bool(retained_spans)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in stages[3]], expected
    )


def test_sources_meet_mixing_targets(stages):
    before, after = Counter(), Counter()
    for source_sizes, rows in ((before, stages[3]), (after, stages[4])):
        for row in rows:
            source_sizes[row.source] += len(brute.words(row.text))
    assert after == pytest.approx(brute.compute_mixing_targets(before), abs=0.5)


def test_pipeline_tokenizes_all_mixed_documents(spark, tiny_dir, stages):
    tokenizer = SentencePieceProcessor(model_file=piece_model_path())
    actual = [
        (row.doc_id, tuple(row.ids), row.lossless)
        for row in corpus_pipeline.run(spark, tiny_dir).collect()
    ]
    assert_same_rows(
        actual,
        [(row.doc_id, tuple(tokenizer.encode(row.text)), True) for row in stages[4]],
    )


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, tiny_dir):
    rng = Random(1)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *generate_edge_case_rows(rng),
            (20, prose(rng, 50_000, 50)),
        ]
    ]
    stage_dfs = run_stages(
        spark, with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)), tiny_dir
    )
    for df in stage_dfs[1:-1]:
        assert_conflicting_columns_preserved(df)
    assert {(1, None), (2, ""), (None, None)} <= set(
        map(tuple, stage_dfs[3].select("doc_id", "text").collect())
    )
    assert stage_dfs[5].filter("lossless").count() == stage_dfs[4].count() > 0


def test_all_stages_handle_empty_input(spark, tiny_dir):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, make_df(spark, DOCUMENT_SCHEMA, []), tiny_dir)
    )
