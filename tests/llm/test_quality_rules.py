"""Tests for text quality metrics and adaptive outlier thresholds per language and source."""

from random import Random

from pyspark.sql import functions as F

from tallylake.llm.quality_rules import (
    fit_fences,
    apply_quality_rules,
    add_quality_metrics,
)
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

GROUPED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_quality_metrics_match_brute_force(spark):
    rng = Random(1)
    distinct_words = [f"w{n}" for n in range(75)]
    corpus = [
        "".join(rng.choices("ab#😀 \n\n\r\t", k=rng.randrange(60))) for _ in range(200)
    ]
    corpus += [
        "a b",
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n ",
        "<>|&%$*#!",
        prose(rng, 50_000, vocabulary=40),
    ]
    corpus += [
        " ".join(distinct_words[:n_distinct] + distinct_words[:n_repeated])
        for n_distinct, n_repeated in ((49, 0), (50, 0), (75, 25), (74, 25))
    ]
    rows = [*enumerate(corpus), *generate_edge_case_rows(rng)]
    metrics_df = add_quality_metrics(texts(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        metrics_df, [(doc_id, *brute.text_counts(text)) for doc_id, text in rows]
    )


def test_outlier_thresholds_adapt_to_each_group(either):
    rng = Random(2)

    def make_code_like_text() -> str:
        return prose(rng, 80).replace(" ", " &", 40)

    rows = [
        (0, prose(rng, 80), lang, "news") for lang in ("en", None) for _ in range(150)
    ]
    rows += [(0, make_code_like_text(), "en", None) for _ in range(40)] + [
        (0, make_code_like_text(), "c", f"repo {n % 8}") for n in range(40)
    ]
    groups = [
        ("en", "news"),
        (None, "news"),
        ("en", None),
        ("c", "new repo"),
        ("rare", "rare"),
    ]
    rows += [(n, make_code_like_text(), *group) for n, group in enumerate(groups, 1)]
    result_df = apply_quality_rules(
        add_quality_metrics(make_df(either, GROUPED_DOCUMENT_SCHEMA, rows))
    ).select("doc_id", "kept", F.array_join("outliers", ","))
    rejected = [(n, False, "symbols") for n in (1, 2, 5)]
    assert_same_rows(
        result_df.distinct(), [(0, True, ""), (3, True, ""), (4, True, ""), *rejected]
    )


def test_applies_fitted_thresholds_to_new_data(spark):
    rng = Random(3)
    thresholds = fit_fences(
        add_quality_metrics(
            make_df(
                spark,
                GROUPED_DOCUMENT_SCHEMA,
                [(n, prose(rng, 80), "en", "web") for n in range(40)],
            )
        )
    )
    uppercase_text = prose(rng, 80).upper()
    new_metrics_df = add_quality_metrics(
        make_df(
            spark,
            GROUPED_DOCUMENT_SCHEMA,
            [(1, uppercase_text, "en", "web"), (2, uppercase_text, "en", "unseen")],
        )
    )
    assert dict(
        apply_quality_rules(new_metrics_df, thresholds)
        .select("doc_id", "outliers")
        .collect()
    ) == {1: ["capitals"], 2: []}


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    rng = Random(4)
    rows = [(*row, None, None) for row in generate_edge_case_rows(rng)] + [
        (20, prose(rng, 80), "en", "copies")
    ] * 40
    result_df = apply_quality_rules(
        add_quality_metrics(
            with_conflicting_columns(make_df(spark, GROUPED_DOCUMENT_SCHEMA, rows))
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], not brute.text_counts(row[1])[-1]) for row in rows],
    )
    assert_conflicting_columns_preserved(result_df, replaced=("kept",))


def test_empty_input_returns_empty_result(spark):
    assert not apply_quality_rules(
        add_quality_metrics(make_df(spark, GROUPED_DOCUMENT_SCHEMA, []))
    ).collect()
