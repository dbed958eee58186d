"""Tokenization of texts into sequences of symbols (words or bytes)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Strings,
    counts_to_offsets,
    concat_ranges,
)

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def split_words(text: Column | str) -> Column:
    """Split text into words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


class WordBatch:
    """The flattened words of a batch of texts: text i spans word indices ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: Strings, word_byte_mask: np.ndarray = WORD_BYTE_MASK):
        in_word = np.concatenate([[False], word_byte_mask.take(texts.data), [False]])
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        self.texts = texts
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.lengths = np.flatnonzero(in_word[:-1] & ~continues_word) - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @staticmethod
    def count(text: Column | str) -> Column:
        """Return the word count of each value in a text column."""
        return F.size(split_words(text))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.lengths)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words at each position, ignoring text boundaries."""
        return _polynomial_hash(self.hashes(), range(size), len(self.starts) - size + 1)

    def cut(self, starts: np.ndarray, counts: np.ndarray) -> Strings:
        """Extract word ranges as strings, with a single space after each word."""
        word_idx = concat_ranges(starts, counts)
        lengths = self.lengths[word_idx] + 1
        data = self.texts.data.take(
            concat_ranges(self.starts[word_idx], lengths), mode="clip"
        )
        byte_offsets = counts_to_offsets(lengths)
        data[byte_offsets[1:] - 1] = ord(" ")
        return Strings(data, byte_offsets[counts_to_offsets(counts)])

    def to_arrow(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return self.texts.cut(self.starts, self.lengths).to_arrow()


class ByteBatch:
    """The bytes of a batch of texts, exposed through the ``WordBatch`` interface."""

    def __init__(self, texts: Strings):
        self.texts = texts
        self.offsets = texts.offsets

    @staticmethod
    def count(text: Column | str) -> Column:
        """Return the byte length of each value in a text column."""
        return F.zeroifnull(F.octet_length(text))

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` bytes at each position, ignoring text boundaries."""
        octets = (self.texts.octets() & LOW_BYTE_MASKS[min(size, 8)]) * GOLDEN_RATIO_64
        octets ^= octets >> 32
        return _polynomial_hash(
            octets, [*range(0, size - 8, 8), max(0, size - 8)], len(octets) - size + 1
        )

    def cut(self, starts: np.ndarray, counts: np.ndarray) -> Strings:
        """Extract byte ranges as strings."""
        return self.texts.cut(starts, counts)


def _polynomial_hash(
    values: np.ndarray, shifts: range | list[int], count: int
) -> np.ndarray:
    """Compute a polynomial hash of ``values[i + shift]`` over all shifts, for each i in ``range(count)``."""
    hashes = np.zeros(max(0, count), np.uint64)
    for shift in shifts:
        hashes += values[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes
