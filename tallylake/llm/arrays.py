"""NumPy and Arrow helpers for the work inside tasks, which handles a whole batch of rows at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# The arrays made from this much text stay in a core's cache.
CHUNK_BYTES = 1 << 18

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ..., start + count - 1 of every pair, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    cuts = np.zeros(len(columns[0]) + 1, bool)
    cuts[[0, -1]] = True
    for column in columns:
        cuts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(cuts)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each piece, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    firsts = run_offsets(values, counts_to_segment_ids(np.diff(offsets)))[:-1]
    return values[firsts], np.searchsorted(firsts, offsets)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive pieces of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of a list column, end to end."""
    return pc.list_flatten(column).to_numpy()


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows, each with ``sizes`` of at most ``limit`` besides its first row."""
    totals = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + 1)
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(totals // limit).tolist())
    )


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``limit`` bytes. A text is never divided."""
    return (texts[cut] for cut in slice_by_size(pc.binary_length(texts), limit))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices that have about ``limit`` bytes in ``column``."""
    return (
        batch[cut]
        for batch in batches
        for cut in slice_by_size(pc.binary_length(batch[column]), limit)
    )


@dataclass(frozen=True)
class Strings:
    """Byte strings laid end to end: string i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Strings":
        """The bytes of a text or binary column; a null is empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Strings":
        """Ranges of ``data`` as new strings."""
        return Strings(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )

    def octets(self) -> np.ndarray:
        """For each place in ``data``, the eight bytes from there as one number."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each of some non-empty ranges of ``data``."""
        blocks = (lengths + 7) >> 3
        within = 8 * concat_ranges(0, blocks)
        values = self.octets()[np.repeat(starts, blocks) + within]
        left = np.repeat(lengths, blocks) - within
        values = (values & LOW_BYTE_MASKS[np.minimum(left, 8)]) + left.astype(
            np.uint64
        ) * GOLDEN_RATIO_64
        return np.add.reduceat(mix64(values), counts_to_offsets(blocks)[:-1])

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())
