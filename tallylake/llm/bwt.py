"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the BCR algorithm (Bauer, Cox and Rosone, 2013) with the longest common prefix (LCP)
extension of Cox et al. (2016). Index rows are the sorted suffixes of all strings. Each iteration
inserts one suffix per string, one symbol longer than the previous one. The index is stored in a file
and loaded one block at a time. Each iteration scans it twice: once to compute the insert positions
of the new suffixes, and once to merge them into the next file.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallylake.llm.arrays import Strings, counts_to_offsets

BLOCK_ROWS = 1 << 18

_ALPHABET_SIZE = 256


class Block(NamedTuple):
    """Consecutive index rows: the ``symbol`` preceding each suffix and its LCP with the previous row (``common``)."""

    symbol: np.ndarray
    common: np.ndarray


class SuffixArray(NamedTuple):
    """Sorted suffixes, identified by ``string`` index and ``offset``, with their rows' LCP values in ``common``."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class IndexFile:
    """File-backed index, stored in a temporary directory under ``parent_uri`` that is deleted on context exit."""

    def __init__(self, parent_uri: str, block_rows: int = BLOCK_ROWS):
        self._files, path = FileSystem.from_uri(
            quote(parent_uri.replace("s3a://", "s3://", 1), safe="/:@")
        )
        self._folder = f"{path}/{uuid4().hex}"
        self._paths = (f"{self._folder}/{generation}.arrows" for generation in count())
        self._block_rows = block_rows
        self._path: str | None = None

    def __enter__(self) -> "IndexFile":
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete_dir(self._folder)

    def __iter__(self) -> Iterator[Block]:
        with self._files.open_input_stream(self._path) as source:
            for batch in pa.ipc.open_stream(source):
                yield Block(*(column.to_numpy() for column in batch.columns))

    def replace(self, blocks: Iterable[Block], lcp_dtype: np.dtype) -> None:
        """Replace the index with ``blocks``. The current file stays readable until the new one is written."""
        path = next(self._paths)
        schema = pa.schema(
            {"symbol": pa.uint8(), "common": pa.from_numpy_dtype(lcp_dtype)}
        )
        with self._files.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as writer:
            for block in blocks:
                n_chunks = -(-len(block.symbol) // self._block_rows)
                chunk_size = -(-len(block.symbol) // n_chunks)
                writer.write_table(
                    pa.table(list(block), schema=schema), max_chunksize=chunk_size
                )
        if self._path:
            self._files.delete_file(self._path)
        self._path = path


def build_suffix_array(
    strings: Strings, index: IndexFile, shortest: int = 0
) -> SuffixArray:
    """Index a non-empty string collection and return the suffix array for suffixes of at least ``shortest`` bytes.

    Iterates from the largest offset down to 0, adding each string's empty suffix when the offset
    reaches its length. All strings therefore finish in the last iteration, so no sentinel byte is
    needed; full-length suffixes get the symbol 0. Equal suffixes are ordered longest string first.
    """
    length_order = np.argsort(-strings.lengths, kind="stable")
    lengths = strings.lengths[length_order]
    starts = strings.offsets[length_order]
    lcp_dtype = np.min_scalar_type(lengths[0] + 1)
    active_rows = active_ids = rows = string_ids = offsets = np.zeros(0, np.int64)
    symbols = np.zeros(0, np.uint8)
    for offset in range(lengths[0], -1, -1):
        new_ids = np.arange(len(active_ids), np.count_nonzero(lengths >= offset))
        active_ids = np.concatenate(
            [new_ids, active_ids[np.argsort(symbols, kind="stable")]]
        )
        symbols = (
            strings.data[starts[active_ids] + (offset - 1)]
            if offset
            else np.zeros(len(active_ids), np.uint8)
        )
        if offset == lengths[0]:
            active_rows = new_ids
            index.replace(
                [Block(symbols, np.zeros(len(active_ids), lcp_dtype))], lcp_dtype
            )
        else:
            updated_rows, lcp, is_new = _extend_suffixes(
                index, active_rows, first_row=len(active_ids)
            )
            active_rows = np.concatenate([new_ids, updated_rows[is_new]])
            index.replace(
                _merge_rows(index, active_rows, symbols, updated_rows, lcp), lcp_dtype
            )

        rows = rows + np.searchsorted(
            active_rows - np.arange(len(active_rows)), rows, "right"
        )
        meets_min_length = active_ids < np.count_nonzero(lengths >= offset + shortest)
        rows, string_ids = np.concatenate(
            [rows, active_rows[meets_min_length]]
        ), np.concatenate([string_ids, active_ids[meets_min_length]])
        offsets = np.concatenate(
            [offsets, np.full(np.count_nonzero(meets_min_length), offset)]
        )

    order = np.argsort(rows)
    rows = rows[order]
    lcp = [
        block.common[local_rows]
        for block, local_rows in _iter_blocks_with_rows(index, rows)
    ]
    return SuffixArray(
        length_order[string_ids[order]], offsets[order], np.concatenate(lcp)
    )


def _extend_suffixes(
    index: IndexFile, active_rows: np.ndarray, first_row: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the index to extend each suffix at ``active_rows`` by prepending its BWT symbol.

    Uses LF mapping: the k-th row with symbol c maps to the k-th row starting with c. The LCP of two
    adjacent mapped rows is one plus the minimum LCP between their source rows. Only inserted rows
    and their immediate successors can change. Returns the sorted positions of these rows in the next
    generation, their LCP values, and a mask of the inserted rows.
    """
    symbol_counts = np.zeros(_ALPHABET_SIZE, np.int64)
    # Minimum LCP since each symbol's last occurrence; -1 for symbols not yet seen.
    running_min_lcp = np.full(_ALPHABET_SIZE, -1)
    block_results = []
    for block, local_rows in _iter_blocks_with_rows(index, active_rows):
        size = len(block.symbol)
        order = np.argsort(block.symbol, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(
                block.symbol, np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=order
            ),
            size,
        )
        present_symbols = np.flatnonzero(np.diff(bucket_offsets))
        is_active = np.zeros(size, bool)
        is_active[local_rows] = True
        is_active = is_active.take(order)
        # A symbol's first row in this block may follow an active row in an earlier block.
        may_change = is_active | np.roll(is_active, 1)
        may_change[bucket_offsets[present_symbols]] = True
        candidates = np.flatnonzero(may_change)
        first_in_bucket = np.searchsorted(candidates, bucket_offsets[present_symbols])

        padded_lcp = np.append(
            block.common,
            np.full(2, np.iinfo(block.common.dtype).max, block.common.dtype),
        )
        source_rows = order.take(candidates)
        range_starts = order.take(candidates - 1) + 1
        range_starts[first_in_bucket] = 0
        new_lcp = _range_minima(padded_lcp, range_starts, source_rows + 1) + 1
        new_lcp[first_in_bucket] = np.minimum(
            new_lcp[first_in_bucket], running_min_lcp[present_symbols] + 1
        )
        running_min_lcp = np.minimum(running_min_lcp, block.common.min())
        running_min_lcp[present_symbols] = _range_minima(
            padded_lcp,
            order[bucket_offsets[present_symbols + 1] - 1] + 1,
            np.full(len(present_symbols), size + 1),
        )

        symbols = block.symbol.take(source_rows)
        block_results.append(
            (
                symbols,
                candidates + (symbol_counts - bucket_offsets[:-1]).take(symbols),
                new_lcp,
                is_active.take(candidates),
            )
        )
        symbol_counts += np.diff(bucket_offsets)
    symbols, ranks, new_lcp, is_new = map(np.concatenate, zip(*block_results))
    order = np.argsort(symbols, kind="stable")
    return (
        (ranks + (first_row + counts_to_offsets(symbol_counts)).take(symbols)).take(
            order
        ),
        new_lcp.take(order),
        is_new.take(order),
    )


def _merge_rows(
    index: IndexFile,
    new_rows: np.ndarray,
    symbols: np.ndarray,
    updated_rows: np.ndarray,
    lcp: np.ndarray,
) -> Iterator[Block]:
    """Yield the blocks of ``index`` with ``new_rows`` inserted and the ``lcp`` values of ``updated_rows`` applied."""
    insert_positions = new_rows - np.arange(len(new_rows))
    n_read = n_inserted = 0
    for block in index:
        block_start = n_read + n_inserted
        n_read += len(block.symbol)
        inserts = slice(
            n_inserted, n_inserted := np.searchsorted(insert_positions, n_read, "right")
        )
        size = n_read + n_inserted - block_start
        is_existing = np.ones(size, bool)
        is_existing[new_rows[inserts] - block_start] = False
        merged = Block(np.empty(size, np.uint8), np.zeros(size, lcp.dtype))
        merged.symbol[is_existing], merged.common[is_existing] = block
        merged.symbol[new_rows[inserts] - block_start] = symbols[inserts]
        updates = slice(
            *np.searchsorted(updated_rows, [block_start, block_start + size])
        )
        merged.common[updated_rows[updates] - block_start] = lcp[updates]
        yield merged


def _iter_blocks_with_rows(
    index: IndexFile, rows: np.ndarray
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield each block with the block-relative positions of the ``rows`` it contains. ``rows`` must be sorted."""
    block_start = 0
    for block in index:
        block_end = block_start + len(block.symbol)
        yield block, rows[
            slice(*np.searchsorted(rows, [block_start, block_end]))
        ] - block_start
        block_start = block_end


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are reversed so that ``reduceat`` skips the gaps between them."""
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts[::-1], ends[::-1]
    return np.minimum.reduceat(values, bounds)[-2::-2]
