"""Exact substring deduplication at the byte level using suffix arrays.

The corpus is split into shards of passages (see ``passages``), and one task builds each shard's suffix
array column by column (see ``bwt``). Construction takes one iteration per byte of the longest string, so
we index short passages rather than whole documents: about 75 iterations per shard, regardless of text length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import bwt
from tallylake.llm.arrays import (
    CHUNK_BYTES,
    Strings,
    slice_by_size,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from tallylake.llm.passages import WindowConfig, shard_passages
from tallylake.llm.spans import (
    MATCH_SCHEMA,
    count_covered_symbols,
    find_gaps,
    build_match_rows,
    with_spans,
)
from tallylake.llm.staging import Staging
from tallylake.llm.symbols import ByteBatch

_ANCHOR_BYTES = 24


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, *, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller doc_id.

    Matches are computed on the original input and never cross document boundaries. Adds ``n_bytes``,
    ``spans`` (start and end byte offsets of the maximal removed ranges), ``n_removed``, ``kept_bytes``
    (the exact remaining bytes) and ``kept_text`` (the same, minus partial characters at span boundaries).

    Index files are written to the session's checkpoint directory, which must be accessible to PyArrow
    on the executors. A retried task writes new files.

    Null text is treated as empty. Rows sharing a doc_id are not deduplicated against each other, and each
    gets its own result. Rows with a null doc_id neither lose bytes nor cause removals from other rows.
    Texts are never truncated, and empty input produces an empty result.
    """
    window_config = WindowConfig(
        ByteBatch, min_bytes, min(_ANCHOR_BYTES, (min_bytes + 1) // 2), symbol_bytes=1
    )
    with Staging(docs.sparkSession) as staging:
        shards = shard_passages(docs, window_config, shard_bytes, staging)
        index_dir = staging.url()
        matches_df = shards.passages.groupBy("shard").applyInArrow(
            lambda shard: _find_repeats(shard, min_bytes, index_dir), MATCH_SCHEMA
        )
        spans_df = with_spans(docs, shards, matches_df)

    def remove_spans(drop_partial_chars: bool) -> Column:
        remove_udf = F.arrow_udf(
            lambda texts, spans: _remove_byte_spans(texts, spans, drop_partial_chars),
            "binary",
        )
        return remove_udf(F.col("text").cast("string"), "spans")

    return spans_df.withColumns(
        {
            "n_bytes": ByteBatch.count("text").cast("long"),
            "n_removed": count_covered_symbols("spans"),
            "kept_bytes": remove_spans(drop_partial_chars=False),
            "kept_text": remove_spans(drop_partial_chars=True).cast("string"),
        }
    )


def _find_repeats(shard: pa.Table, min_bytes: int, index_dir: str) -> pa.Table:
    """Find runs of consecutive windows in a shard's passages that also occur in an earlier document.

    Identical passages are indexed once, under their minimum doc_id. A distinct passage that shares its
    anchor with no other passage has nothing to match against, so it is not indexed.
    """
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    passages = encoded.dictionary
    passage_by_row = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    min_doc_by_passage, anchor_by_passage = np.full((2, len(passages)), doc_ids.max())
    np.minimum.at(min_doc_by_passage, passage_by_row, doc_ids)
    anchor_by_passage[passage_by_row] = shard["anchor"].to_numpy()
    n_windows = Strings.of(passages).lengths - min_bytes + 1
    window_offsets = counts_to_offsets(n_windows)
    min_doc_by_window = np.repeat(min_doc_by_passage, n_windows)

    _, anchor_idx, anchor_counts = np.unique(
        anchor_by_passage, return_inverse=True, return_counts=True
    )
    if len(candidates := np.flatnonzero(anchor_counts[anchor_idx] > 1)):
        with bwt.IndexFile(index_dir) as index:
            suffixes = bwt.build_suffix_array(
                Strings.of(passages.take(candidates)), index, shortest=min_bytes
            )
        # Suffixes starting with the same window are adjacent, with a common prefix of at least min_bytes.
        passage_idx = candidates[suffixes.string]
        is_group_start = suffixes.common < min_bytes
        min_doc_by_group = np.minimum.reduceat(
            min_doc_by_passage[passage_idx], np.flatnonzero(is_group_start)
        )
        min_doc_by_window[window_offsets[passage_idx] + suffixes.offset] = (
            min_doc_by_group[np.cumsum(is_group_start) - 1]
        )

    row_idx = counts_to_segment_ids(n_windows[passage_by_row])
    offset = concat_ranges(0, n_windows[passage_by_row])
    is_duplicate = (
        min_doc_by_window[window_offsets[passage_by_row][row_idx] + offset]
        < doc_ids[row_idx]
    )
    row_idx = row_idx[is_duplicate]
    offset = offset[is_duplicate]
    runs = run_offsets(row_idx, offset - np.arange(len(offset)))
    return build_match_rows(
        shard, row_idx[runs[:-1]], offset[runs[:-1]], offset[runs[1:] - 1] + min_bytes
    )


def _remove_byte_spans(
    texts: pa.Array, spans: pa.Array, drop_partial_chars: bool
) -> pa.Array:
    output_chunks = []
    for chunk_slice in slice_by_size(pc.binary_length(texts), CHUNK_BYTES):
        strings = Strings.of(texts[chunk_slice])
        starts, ends, gap_offsets = find_gaps(spans[chunk_slice], strings.offsets)
        if drop_partial_chars:
            is_continuation = np.append(strings.data >> 6 == 0b10, False)
            is_continuation[strings.offsets] = False
            # A UTF-8 character has at most three continuation bytes.
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]
        segments = strings.cut(starts, np.maximum(0, ends - starts))
        output_chunks.append(
            Strings(segments.data, segments.offsets[gap_offsets]).to_arrow()
        )
    return pa.concat_arrays(output_chunks)
