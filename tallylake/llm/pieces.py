"""SentencePiece encoding and decoding for BPE models with byte fallback.

The sentencepiece library loads the model and normalises the text. Texts are then split into segments
between adjacent characters that never appear together in a piece, since no merge can cross such a
boundary. Segments are deduplicated within a batch so that merges are applied once per unique segment
(see ``merges``), and each batch's token ids are validated against the library's output.
"""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallylake.llm.arrays import (
    Strings,
    slice_by_size,
    lists,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tallylake.llm.merges import MergeTable
from tallylake.llm.staging import temp_column_name

SPACE_MARK = "▁"

# Larger batches have a higher share of duplicate words, so they gain more from deduplication.
_BATCH_BYTES = 2 << 20
_BATCH_IDS = 1 << 18


def encode(docs: DataFrame, model_path: str, *, check: bool = True) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, without BOS/EOS tokens or sampling.

    The model is read once on the driver and shipped with the tasks. With ``check``, a task fails if its
    output differs from the sentencepiece library's, as it would with a non-BPE model.

    Rows are encoded independently, without a shuffle, so null or duplicate document ids have no effect.
    Null or empty text produces no tokens, invalid UTF-8 bytes are treated as U+FFFD, and empty input
    returns an empty result.
    """
    model_proto = Path(model_path).read_bytes()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(model_proto, batches, check)

    return docs.withColumn("ids", _apply_text_udf(encode_batches, "array<int>"))


def decode(df: DataFrame, model_path: str, *, check: bool = True) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, validated against the library if ``check`` is set.

    A null list is treated as empty and null ids are skipped. Each invalid UTF-8 byte is replaced with
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    model_proto = Path(model_path).read_bytes()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model_proto)
        for ids in batches:
            for chunk_slice in slice_by_size(pc.list_value_length(ids), _BATCH_IDS):
                yield decoder.decode(ids[chunk_slice], check)

    return df.withColumn(
        "decoded",
        F.arrow_udf(decode_batches, "string")(F.col("ids").cast("array<int>")),
    )


def round_trip(docs: DataFrame, model_path: str, *, check: bool = True) -> DataFrame:
    """Encode and then decode in a single UDF, so each task needs one Python worker instead of two."""
    model_proto = Path(model_path).read_bytes()
    result_col = temp_column_name("round_trip")

    def encode_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model_proto)
        for ids in _encode_batches(model_proto, batches, check):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids, check)], ["ids", "decoded"]
            )

    result_df = docs.withColumn(
        result_col,
        _apply_text_udf(encode_decode, "struct<ids: array<int>, decoded: string>"),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in ("ids", "decoded")}
    ).drop(result_col)


def _apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, marked nondeterministic to avoid re-evaluation per reference."""
    return F.arrow_udf(func, return_type).asNondeterministic()(
        F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )


def _encode_batches(
    model_proto: bytes, batches: Iterator[pa.Array], check: bool
) -> Iterator[pa.ListArray]:
    encoder = Encoder(model_proto)
    return (
        encoder.encode(chunk, check)
        for texts in batches
        for chunk in iter_text_chunks(texts, _BATCH_BYTES)
    )


class Encoder:
    """Encodes batches of text into token ids."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(processor.vocab_size()))
        special_predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any(
            [predicate(all_ids) for predicate in special_predicates], axis=0
        )
        vocab = {
            piece: i
            for i, piece in enumerate(processor.id_to_piece(all_ids))
            if not is_special[i]
        }
        self._merges = MergeTable(vocab, np.array(processor.get_score(all_ids)))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError("the model has no byte fallback")

        self._character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        characters = [piece for piece in vocab if len(piece) == 1]
        self._character_ids[list(map(ord, characters))] = [
            vocab[character] for character in characters
        ]
        # Give characters that are adjacent in any piece a dense index from 1, to keep the pair lookup table small.
        pairs = np.array(
            [
                (ord(a), ord(b))
                for a, b in {pair for piece in vocab for pair in pairwise(piece)}
            ]
        )
        self._numbers = np.zeros(sys.maxunicode + 1, np.int32)
        self._numbers[np.unique(pairs)] = np.arange(len(np.unique(pairs))) + 1
        self._joinable = np.zeros((self._numbers.max() + 1,) * 2, bool)
        self._joinable[tuple(self._numbers[pairs].T)] = True

    def encode(self, texts: pa.Array, check: bool) -> pa.ListArray:
        texts = texts.to_pylist()
        normalised = self._library.normalize(texts)
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets(np.array([len(text) for text in normalised]))

        char_indices = self._numbers.take(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            char_indices[:-1] * len(self._joinable) + char_indices[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            Strings(code_points.view(np.uint8), 4 * boundaries)
            .to_arrow()
            .dictionary_encode()
        )
        distinct = Strings.of(segments.dictionary)
        pieces, piece_offsets = self._merges.apply(
            *self._symbols(distinct.data.view("<u4"), distinct.offsets // 4)
        )

        segment_indices = segments.indices.to_numpy()
        counts = np.diff(piece_offsets).take(segment_indices)
        ids = pieces.take(concat_ranges(piece_offsets.take(segment_indices), counts))
        encoded = lists(
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)], ids
        )
        if check:
            expected = self._library.encode(texts, num_threads=1)
            expected_ids = np.fromiter(chain.from_iterable(expected), np.int32)
            if not encoded.equals(
                lists(
                    counts_to_offsets(np.array(list(map(len, expected)))), expected_ids
                )
            ):
                raise ValueError(
                    "the sentencepiece library encodes a text differently; is this a plain BPE model?"
                )
        return encoded

    def _symbols(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map characters to token ids with byte fallback, and return the ids with adjusted ``offsets``."""
        char_ids = self._character_ids.take(code_points)
        oov_chars = Strings.of(
            pa.array(
                list(code_points[char_ids < 0].tobytes().decode("utf-32-le")),
                pa.string(),
            )
        )
        counts = np.ones(len(code_points), np.int64)
        counts[char_ids < 0] = oov_chars.lengths
        symbols = np.repeat(char_ids, counts)
        symbols[symbols < 0] = self._byte_ids[oov_chars.data]
        return symbols, counts_to_offsets(counts)[offsets]


class Decoder:
    """Decodes batches of token ids into text."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(all_ids)
        self._is_control = np.array(processor.is_control(all_ids))
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(pieces, processor.is_byte(all_ids))
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = Strings.of(pa.array(surfaces, pa.binary()))
        # If the normaliser prepends a space (the dummy prefix), it must be stripped from the first piece.
        has_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._added_space = np.array(
            [has_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces]
        )

    def decode(self, id_lists: pa.Array, check: bool) -> pa.StringArray:
        flat_ids = pc.list_flatten(id_lists)
        ids = flat_ids.fill_null(0).to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._is_control):
            raise ValueError("an id is not in the model")
        is_text = flat_ids.is_valid().to_numpy(
            zero_copy_only=False
        ) & ~self._is_control.take(ids)
        offsets = counts_to_offsets(is_text)[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids, first_indices = ids[is_text], offsets[:-1][np.diff(offsets) > 0]

        starts = self._surfaces.offsets.take(ids)
        ends = self._surfaces.offsets.take(ids + 1)
        starts[first_indices] += self._added_space[ids[first_indices]]
        token_bytes = self._surfaces.cut(starts, ends - starts)
        texts = _decode_utf8(
            Strings(token_bytes.data, token_bytes.offsets[offsets]).to_arrow()
        )
        if check:
            expected = [
                self._library.decode(ids[start:end].tolist())
                for start, end in pairwise(offsets)
            ]
            if texts.to_pylist() != expected:
                raise ValueError("the sentencepiece library decodes a text differently")
        return texts


def _decode_utf8(binary: pa.BinaryArray) -> pa.StringArray:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return binary.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode("utf-8", "surrogateescape") for value in binary.to_pylist()
        )
        return pa.array(
            [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped], pa.string()
        )
