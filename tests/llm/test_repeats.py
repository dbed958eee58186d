"""Tests for word- and byte-level substring deduplication and the underlying suffix automaton and suffix array."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import automaton, bwt, passages
from tallylake.llm.arrays import Strings
from tallylake.llm.passages import WindowConfig, shard_passages
from tallylake.llm.staging import Staging
from tallylake.llm.substring_dedup import remove_repeated_words
from tallylake.llm.suffix_dedup import remove_repeated_bytes
from tallylake.llm.symbols import ByteBatch, WordBatch
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
short_byte_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=14).map(bytes)
short_word_lists = st.lists(st.sampled_from(["a", "b", "cc"]), min_size=1, max_size=12)


def make_strings(values: list) -> Strings:
    return Strings.of(pa.array(values, pa.binary()))


def assert_words_removed(result, rows, length):
    tokenized = [(doc_id, tuple(brute.words(text))) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            tuple(brute.runs(mask)),
            " ".join(brute.drop_masked(words, mask)),
        )
        for (doc_id, words), mask in zip(
            tokenized, brute.compute_removal_masks(tokenized, length)
        )
    ]
    actual = result.select(
        "doc_id", "n_words", "n_removed", "spans", "kept_text"
    ).collect()
    assert_same_rows(
        [(*row[:3], tuple(map(tuple, row.spans)), row.kept_text) for row in actual],
        expected,
    )


def assert_bytes_removed(result, rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = []
    for (doc_id, text), mask in zip(
        encoded, brute.compute_removal_masks(encoded, length)
    ):
        retained_chunks = [
            text[start:end]
            for start, end in brute.runs([not is_removed for is_removed in mask])
        ]
        retained_text = "".join(
            chunk.decode(errors="ignore") for chunk in retained_chunks
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                tuple(brute.runs(mask)),
                b"".join(retained_chunks),
                retained_text,
            )
        )
    actual = result.select(
        "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes", "kept_text"
    ).collect()
    assert_same_rows(
        [
            (*row[:3], tuple(map(tuple, row.spans)), bytes(row[4]), row[5])
            for row in actual
        ],
        expected,
    )


OPERATORS = {
    "words, broadcast": (remove_repeated_words, {}, assert_words_removed),
    "words, in shards": (
        remove_repeated_words,
        {"broadcast_bytes": 0},
        assert_words_removed,
    ),
    "bytes": (remove_repeated_bytes, {}, assert_bytes_removed),
}
parametrize_operators = pytest.mark.parametrize(
    ("remove", "options", "check"), OPERATORS.values(), ids=OPERATORS
)


@hypothesis_settings
@given(
    st.lists(short_byte_strings, min_size=1, max_size=8), st.sampled_from([1, 5, 1000])
)
def test_suffix_array_matches_naive_suffix_sort(tmp_path_factory, values, block_rows):
    index_dir = tmp_path_factory.mktemp("index")
    with bwt.IndexFile(f"file:{index_dir}", block_rows) as index:
        suffixes = bwt.build_suffix_array(make_strings(values), index)
        bwt_symbols = np.concatenate([block.symbol for block in index]).tolist()
        assert max(len(block.symbol) for block in index) <= block_rows

    rows = sorted(
        (text[offset:], -len(text), n, offset)
        for n, text in enumerate(values)
        for offset in range(len(text) + 1)
    )
    assert list(zip(suffixes.string, suffixes.offset)) == [row[2:] for row in rows]
    assert bwt_symbols == [
        values[n][offset - 1] if offset else 0 for *_, n, offset in rows
    ]
    assert suffixes.common.tolist() == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(rows, rows[1:])),
    ]
    assert not list(index_dir.iterdir())


@hypothesis_settings
@given(st.lists(short_word_lists, max_size=6), short_word_lists, st.integers(0, 6))
def test_matching_statistics_returns_longest_matches_in_earlier_documents(
    reference_docs, query_words, doc_id
):
    def make_word_batch(word_lists: list[list[str]]) -> WordBatch:
        return WordBatch(
            make_strings([" ".join(words).encode() for words in word_lists])
        )

    def occurs_in_earlier_doc(ngram: list[str]) -> bool:
        return not ngram or any(
            f" {' '.join(ngram)} " in f" {' '.join(doc)} "
            for doc in reference_docs[:doc_id]
        )

    row = automaton.build_automaton(
        make_word_batch(reference_docs), np.arange(len(reference_docs))
    )
    match_lengths = automaton.SuffixAutomaton(row).matching_statistics(
        make_word_batch([query_words]), np.array([doc_id])
    )
    ends = range(1, len(query_words) + 1)
    assert match_lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if occurs_in_earlier_doc(query_words[end - size : end])
        )
        for end in ends
    ]


@hypothesis_settings
@given(
    st.lists(short_byte_strings, min_size=1, max_size=6),
    st.integers(1, 6),
    st.integers(0, 5),
)
def test_each_window_maps_to_one_passage_and_equal_windows_share_anchor(
    values, ngram_size, extra_length
):
    window_config = WindowConfig(
        ByteBatch, ngram_size + extra_length, ngram_size, symbol_bytes=1
    )
    symbols = ByteBatch(make_strings(values))
    positions, anchors = [], {}
    for row, start, size, anchor in zip(*window_config.cuts(symbols)):
        for offset in (
            start - symbols.offsets[row] + np.arange(size - window_config.length + 1)
        ):
            positions.append((row, offset))
            assert (
                anchors.setdefault(
                    values[row][offset : offset + window_config.length], anchor
                )
                == anchor
            )
    assert positions == [
        (row, offset)
        for row, text in enumerate(values)
        for offset in range(len(text) - window_config.length + 1)
    ]


@parametrize_operators
def test_handles_edge_cases_and_conflicting_columns(either, remove, options, check):
    rows = generate_edge_case_rows(Random(1))
    result = remove(with_conflicting_columns(texts(either, rows)), **options)
    check(result, rows, 50)
    assert_conflicting_columns_preserved(result, replaced=("spans",))


@parametrize_operators
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, remove, options, check, rows):
    check(remove(texts(spark, rows), **options), rows, 50)


@parametrize_operators
def test_dense_overlaps_across_many_shards_with_hot_anchors(
    large, monkeypatch, remove, options, check
):
    monkeypatch.setattr(passages, "HOT_PASSAGES", 12)
    rng = Random(2)
    rows = [
        (n * 37 % 101, " ".join(rng.choices("aé", k=rng.randrange(70))))
        for n in range(100)
    ]
    length = 11 if remove is remove_repeated_words else 27
    check(
        remove(texts(large, rows).repartition(3), length, shard_bytes=4000, **options),
        rows,
        length,
    )


@parametrize_operators
def test_searches_long_text_without_truncation(spark, remove, options, check):
    rng = Random(3)
    long_text = prose(rng, 60_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(rng, long_text, 300)),
        (3, long_text[-500:]),
    ]
    check(remove(texts(spark, rows), **options), rows, 50)


def test_match_must_reach_min_length_within_one_document(spark):
    text = "".join(Random(4).choices("abcdefgh", k=100))
    rows = [(1, text[:50]), (2, text[50:]), (3, text[1:99]), (4, text[:51])]
    assert (
        dict(
            remove_repeated_bytes(texts(spark, rows))
            .select("doc_id", "n_removed")
            .collect()
        )[3]
        == 0
    )
    assert_bytes_removed(remove_repeated_bytes(texts(spark, rows)), rows, 50)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "HOT_PASSAGES", 50)
    rng = Random(5)
    boilerplate = prose(rng, 40)
    docs_df = texts(
        spark,
        [(n, f"{prose(rng, 10)} {boilerplate} {prose(rng, 10)}") for n in range(1500)],
    )
    with Staging(spark) as staging:
        shards = shard_passages(
            docs_df, WindowConfig(ByteBatch, 50, 24, symbol_bytes=1), 20_000, staging
        )
        shard_sizes = (
            shards.passages.selectExpr("shard", "length(passage) AS size")
            .groupBy("shard")
            .sum("size")
            .collect()
        )
    assert max(size for _, size in shard_sizes) < 2 * 20_000
