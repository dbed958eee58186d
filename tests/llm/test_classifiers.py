"""Tests for the toxicity severity and line quality models on held-out data. The insults and junk text are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm.line_quality import fit_line_model, forward_backward, score_quality
from tallylake.llm.toxicity import fit_severity, score_toxicity
from tallylake.llm.training import sample_labelled_documents, minimize
from tallylake.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import make_df

INSULTS = {0: "", 1: "Zyxpuk", 2: "wqjkvy!", 5: "wqjkvy kzzvyxq"}


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


def junk(random: Random, n_words: int) -> str:
    return prose(random, n_words).replace(" ", "$$ ")


@pytest.fixture(scope="module")
def severity_model(spark):
    random = Random(1)
    grades = random.choices(list(INSULTS), [5, 1, 1, 1], k=400)
    docs = texts(
        spark,
        [
            (n, f"{prose(random, 30)} {INSULTS[grade]}")
            for n, grade in enumerate(grades)
        ],
    )
    return fit_severity(docs, labels(spark, list(enumerate(grades))), "grade")


@pytest.fixture(scope="module")
def line_model(spark):
    random = Random(2)
    quality_labels = [random.random() < 0.7 for _ in range(200)]
    docs = texts(
        spark,
        [
            (n, (prose if is_good else junk)(random, 150))
            for n, is_good in enumerate(quality_labels)
        ],
    )
    return fit_line_model(
        docs,
        labels(spark, [(n, int(is_good)) for n, is_good in enumerate(quality_labels)]),
        "grade",
    )


def test_expected_severity_recovers_four_grades_with_shared_weights(
    spark, severity_model
):
    random = Random(3)
    docs = texts(
        spark,
        [
            (grade, f"{insult.upper()} {prose(random, 30)}")
            for grade, insult in INSULTS.items()
        ]
        * 5,
    )
    assert severity_model.grades.tolist() == list(INSULTS) and np.all(
        np.diff(severity_model.thresholds) > 0
    )
    for row in score_toxicity(docs, severity_model).collect():
        assert row.severity == pytest.approx(row.doc_id, abs=0.3) and row.toxic == (
            row.doc_id > 0
        )


def test_detects_insult_when_inflected_or_at_end_of_long_text(spark, severity_model):
    long_text = prose(Random(4), 100_000)
    docs = texts(
        spark, [(1, long_text), (2, f"{long_text} wqjkvy"), (3, "some wqjkvyish words")]
    )
    predictions = dict(
        score_toxicity(docs, severity_model).select("doc_id", "toxic").collect()
    )
    assert predictions == {1: False, 2: True, 3: True}


def test_severity_trained_on_binary_labels_increases_with_insult_count(spark):
    random = Random(12)
    insult_counts = random.choices([0, 1, 3, 6], [4, 1, 1, 1], k=400)
    docs = texts(
        spark,
        [
            (n, prose(random, 200) + " zyxpuk" * count)
            for n, count in enumerate(insult_counts)
        ],
    )
    labels_df = labels(
        spark, [(n, int(count > 0)) for n, count in enumerate(insult_counts)]
    )
    model = fit_severity(docs, labels_df, "grade", top_steps=3)
    test_docs = texts(
        spark,
        [(count, prose(random, 200) + " zyxpuk" * count) for count in (0, 1, 3, 9)],
    )
    severities = [
        row.severity
        for row in score_toxicity(test_docs, model).orderBy("doc_id").collect()
    ]
    assert severities == pytest.approx([0, 1, 2, 3], abs=0.4)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, full_dir):
    docs = read_input(spark, full_dir, "documents")
    labels_df = read_input(spark, full_dir, "labels")
    model = fit_severity(docs, labels_df.filter("doc_id % 4 > 0"), "toxic", top_steps=3)
    test_docs = docs.join(
        labels_df.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth"), "doc_id"
    )
    positive_rates = dict(
        score_toxicity(test_docs, model)
        .groupBy("truth")
        .agg(F.avg(F.col("toxic").cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_score_toxicity_handles_edge_cases_and_conflicting_columns(
    spark, severity_model
):
    rows = generate_edge_case_rows(Random(5))
    scored = score_toxicity(
        with_conflicting_columns(texts(spark, rows)), severity_model
    )
    assert_same_rows(
        scored.select("doc_id", "toxic"), [(doc_id, False) for doc_id, _ in rows]
    )
    assert_conflicting_columns_preserved(scored)


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0), ([(1, None), (None, 1)], 0), ([(1, 3), (4, 3)], 3)]
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, known, expected):
    docs = texts(spark, generate_edge_case_rows(Random(6)))
    model = fit_severity(docs, labels(spark, known), "grade")
    assert {row.severity for row in score_toxicity(docs, model).collect()} == {expected}


def test_forward_backward_marginals_match_brute_force():
    random = np.random.default_rng(7)
    emissions = random.normal(0, 3, 12)
    transitions = random.normal(0, 2, (2, 2))
    offsets = np.array([0, 1, 1, 8, 12])
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in filter(len, np.split(emissions, offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    posterior = forward_backward(emissions, transitions, offsets)
    assert posterior.good == pytest.approx(
        marginals
    ) and posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_total == pytest.approx(log_partition)


def test_low_quality_lines_reduce_score_in_proportion_to_length(spark, line_model):
    random = Random(8)
    generators = [prose] * 4 + [junk] * 3 + [prose] * 3
    lines = [generator(random, 40).replace("\n", " ") for generator in generators]
    row = score_quality(texts(spark, [(1, "\n\n".join(lines))]), line_model).first()
    assert [score > 0.5 for score in row.line_scores] == [
        generator is prose for generator in generators
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.encode()) for line in lines])
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, line_model):
    random = Random(9)
    context_lines = [
        generator(random, 40).replace("\n", " ") for generator in (prose, junk)
    ]
    docs = texts(
        spark,
        [
            (n, f"{line}\nhello$$ there, dear friend.\n{line}")
            for n, line in enumerate(context_lines)
        ],
    )
    score_in_prose, score_in_junk = (
        row.line_scores[1]
        for row in score_quality(docs, line_model).orderBy("doc_id").collect()
    )
    assert score_in_prose > 0.5 > score_in_junk


def test_score_quality_handles_edge_cases_long_texts_and_conflicting_columns(
    spark, line_model
):
    random = Random(10)
    rows = [
        *generate_edge_case_rows(random),
        (20, f"{prose(random, 12)}\n" * 30_000),
        (21, junk(random, 50_000)),
    ]
    scored = score_quality(with_conflicting_columns(texts(spark, rows)), line_model)
    results = scored.select("text", "score", F.size("line_scores")).collect()
    assert len(results) == len(rows)
    for text, score, n_lines in results:
        assert n_lines == sum(
            bool(brute.words(line)) for line in (text or "").split("\n")
        )
        assert 0 <= score <= 1 and (n_lines or score == 0)
    assert_conflicting_columns_preserved(scored, replaced=("score",))


def test_models_trained_on_edge_cases_or_empty_input_return_valid_scores(spark):
    edge_case_docs = texts(spark, generate_edge_case_rows(Random(11)))
    empty_docs = texts(spark, [])
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(12)])
    for docs in (
        edge_case_docs,
        edge_case_docs.filter("doc_id BETWEEN 1 AND 3"),
        empty_docs,
    ):
        scored = score_quality(docs, fit_line_model(docs, labels_df, "grade"))
        results = score_toxicity(
            scored, fit_severity(docs, labels_df, "grade")
        ).collect()
        assert len(results) == docs.count() and all(
            0 <= row.score <= 1 and 0 <= row.severity <= 1 for row in results
        )


def test_training_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs = texts(spark, [(n // 2, f"text {n % 2}") for n in range(200)])
    label_rows = [(n // 2, n % 2) for n in range(200)]
    sample = sample_labelled_documents(docs, labels(spark, label_rows), "grade", 10)
    assert_same_rows(sample.select("text", "label"), [("text 1", 1.0)] * 10)
    assert_same_rows(
        sample,
        sample_labelled_documents(docs, labels(spark, label_rows[::-1]), "grade", 10),
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 1000.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        max_steps=60,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
