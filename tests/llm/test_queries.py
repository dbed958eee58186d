"""Validate queries on the sample tables against SQL, brute force, the SentencePiece library and held-out labels."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tallylake.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.llm import brute


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple[int, str]]:
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name",
    [
        "repeated_word_runs",
        "repeated_byte_runs",
        "near_duplicate_groups",
        "nearest_embeddings",
    ],
)
def test_exact_queries_match_reference_sql(spark, tiny_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tiny_dir),
        connect(tiny_dir),
        getattr(queries_sql, name.upper()),
    )


def test_repeated_word_runs(spark, sample_dir, docs):
    tokenized = [(doc_id, tuple(brute.words(text))) for doc_id, text in docs]
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            sha256(" ".join(brute.drop_masked(words, mask))),
        )
        for (doc_id, words), mask in zip(
            tokenized, brute.compute_removal_masks(tokenized, 50)
        )
    ]
    assert_same_rows(queries.repeated_word_runs(spark, sample_dir), expected)


def test_repeated_byte_runs(spark, sample_dir, docs):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (
            doc_id,
            len(text),
            sum(mask),
            len(brute.runs(mask)),
            sha256(bytes(brute.drop_masked(text, mask))),
        )
        for (doc_id, text), mask in zip(
            encoded, brute.compute_removal_masks(encoded, 50)
        )
    ]
    assert_same_rows(queries.repeated_byte_runs(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, docs):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute.near_duplicates(docs, size=2),
    )


def test_source_mix(spark, sample_dir, docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(brute.words(text)) for doc_id, text in docs
    }
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = brute.compute_mixing_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_counts[row.source] - row.target) <= 0.5
            and row.taken <= 2 * row.size
        )


def test_adaptive_quality_rules(spark, sample_dir, docs):
    rows = queries.adaptive_quality_rules(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *brute.text_counts(text)) for doc_id, text in docs],
    )
    quality_labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert not any(row.kept for row in rows if row.base_failed)


def test_line_quality_scores(spark, sample_dir, docs):
    rows = queries.line_quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in docs
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    quality_labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in rows
        if row.held_out and quality_labels.get(row.doc_id) is not None
    ]
    assert sum(
        row.predicted == quality_labels[row.doc_id] for row in held_out_rows
    ) >= 0.96 * len(held_out_rows)


def test_toxicity_severity(spark, sample_dir, docs):
    predictions = {
        row.doc_id: row.toxic
        for row in queries.toxicity_severity(spark, sample_dir).collect()
    }
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in table(sample_dir, "labels", "doc_id", "toxic")
        if toxic is not None
    ]
    assert len(predictions) == len(docs)
    assert sum(predictions[doc_id] == toxic for doc_id, toxic in labels) >= 0.98 * len(
        labels
    )


def test_nearest_embeddings(spark, sample_dir):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in table(sample_dir, "embeddings", "vec_id", "embedding")
        if embedding is not None
    ]
    expected = brute.top_k_by_dot_product(
        vectors, [row for row in vectors if row[0] % 50 == 0], k=5
    )
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, expected)


def test_piece_round_trip(spark, sample_dir, docs):
    tokenizer = SentencePieceProcessor(model_file=queries.piece_model_path())
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_page_main_text(spark, sample_dir):
    def extract_article(page: str | None) -> str:
        article_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1|br)>", article_html)
        )
        return "\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = table(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_main_text(spark, sample_dir), expected)
