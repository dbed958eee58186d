"""Parity tests against the SentencePiece library. The built-in check is disabled so the tests do the comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallylake.llm import merges, pieces
from tallylake.llm.queries import piece_model_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def encoder(library):
    return pieces.Encoder(library.serialized_model_proto())


@pytest.fixture(scope="module")
def decoder(library):
    return pieces.Decoder(library.serialized_model_proto())


@hypothesis_settings
@given(
    st.lists(st.text() | st.text("  ▁\n=-aeth<s>", max_size=90), min_size=1, max_size=5)
)
def test_encode_matches_sentencepiece(library, encoder, batch):
    assert encoder.encode(pa.array(batch), check=False).to_pylist() == library.encode(
        batch
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(library, decoder, batch):
    decoded = decoder.decode(pa.array(batch, pa.list_(pa.int32())), check=False)
    assert decoded.to_pylist() == [library.decode(ids) for ids in batch]


def test_tie_breaking_on_repeated_patterns_matches_sentencepiece(library, encoder):
    batch = [
        pattern * repeats
        for pattern in (" ", "a", "=", "ab", "the")
        for repeats in (*range(1, 70), 1000)
    ]
    assert encoder.encode(pa.array(batch), check=False).to_pylist() == library.encode(
        batch
    )


@pytest.mark.parametrize(
    "max_tabular", [1, merges.MAX_TABULAR_SYMBOLS], ids=["heap", "table"]
)
def test_merges_by_highest_score_then_leftmost_position(monkeypatch, max_tabular):
    monkeypatch.setattr(merges, "MAX_TABULAR_SYMBOLS", max_tabular)
    vocab = ["a", "b", "c", "bc", "ab", "aa"]
    merge_table = merges.MergeTable(
        {piece: piece_id for piece_id, piece in enumerate(vocab)}, -np.arange(6.0)
    )
    merged, offsets = merge_table.apply(
        np.array([vocab.index(symbol) for symbol in "abcaaa"]), np.array([0, 3, 6])
    )
    assert [vocab[piece_id] for piece_id in merged] == [
        "a",
        "bc",
        "aa",
        "a",
    ] and offsets.tolist() == [0, 2, 4]


def test_builtin_check_detects_incorrect_merge(encoder, monkeypatch):
    monkeypatch.setattr(
        merges.MergeTable, "apply", lambda self, symbols, offsets: (symbols, offsets)
    )
    with pytest.raises(ValueError, match="differently"):
        encoder.encode(pa.array(["the"]), check=True)


def test_decode_skips_null_ids_and_rejects_unknown_ids(library, decoder):
    ids = pa.array([None, [None, *library.encode("to be")]], pa.list_(pa.int32()))
    assert decoder.decode(ids, check=True).to_pylist() == ["", "to be"]
    with pytest.raises(ValueError, match="not in the model"):
        decoder.decode(pa.array([[library.vocab_size()]]), check=False)


def test_round_trip_handles_edge_cases_long_texts_and_conflicting_columns(
    spark, library
):
    rng, model_path = Random(1), piece_model_path()
    rows = [
        *generate_edge_case_rows(rng),
        (20, prose(rng, 60_000)),
        (21, "there" * 20_000),
    ]
    result_df = pieces.decode(
        pieces.encode(with_conflicting_columns(texts(spark, rows)), model_path),
        model_path,
    )
    actual = result_df.select("text", "ids", "decoded").collect()
    assert len(actual) == len(rows)
    assert all(
        ids == library.encode(text or "") and decoded == (text or "")
        for text, ids, decoded in actual
    )
    assert_conflicting_columns_preserved(result_df, replaced=("ids",))


def test_round_trip_handles_invalid_utf8_and_empty_input(spark):
    model_path = piece_model_path()
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        pieces.round_trip(invalid_utf8_df, model_path).select("decoded").first()[0]
        == "a�"
    )
    assert not pieces.round_trip(texts(spark, []), model_path).collect()
