"""Convert duplicate windows found in sharded passages into the spans to remove from each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    lists,
    counts_to_offsets,
    counts_to_segment_ids,
    run_offsets,
)
from tallylake.llm.passages import Shards
from tallylake.llm.staging import Staging, prevent_broadcast, temp_column_name, text_key
from tallylake.operators.incremental import sparse_join

# A duplicate symbol range [``first``, ``last``) within a passage that occurs at the offsets in ``starts``.
MATCH_SCHEMA = "doc_id long, text_key long, starts array<long>, first long, last long"

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def build_match_rows(
    passages: pa.Table, row_idx: np.ndarray, first: np.ndarray, last: np.ndarray
) -> pa.Table:
    """Build ``MATCH_SCHEMA`` rows for symbol ranges in the given rows of ``passages``."""
    matches = passages.select(["doc_id", "text_key", "starts"]).take(row_idx)
    return matches.append_column("first", pa.array(first, pa.int64())).append_column(
        "last", pa.array(last, pa.int64())
    )


def with_spans(docs: DataFrame, shards: Shards, matches: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the sorted, merged symbol ranges (start, end) covered by ``matches``."""
    intervals = (
        matches.withColumn("at", F.explode("starts"))
        .selectExpr("doc_id", "text_key", "at + first AS start", "at + last AS end")
        .unionByName(shards.repeats)
    )
    id_col = temp_column_name("doc_id")
    key_col = temp_column_name("text_key")
    spans_col = temp_column_name("spans")
    merged_spans = F.arrow_udf(_merge_intervals, _SPANS_SCHEMA)(
        F.sort_array(F.collect_set(F.struct("start", "end")))
    )
    spans_df = (
        intervals.groupBy("doc_id", "text_key")
        .agg(merged_spans)
        .toDF(id_col, key_col, spans_col)
    )
    spans_df = Staging(docs.sparkSession).keep(spans_df)
    keyed_df = docs.withColumns(
        {id_col: F.col("doc_id").cast("long"), key_col: text_key()}
    )
    joined_df = sparse_join(
        keyed_df, prevent_broadcast(spans_df), [id_col, key_col], "left"
    )
    return joined_df.withColumn(
        "spans", F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    ).drop(id_col, key_col, spans_col)


def count_covered_symbols(spans: Column | str) -> Column:
    """Count the symbols covered by ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def find_gaps(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ranges not covered by ``spans`` in the texts at ``offsets``: (starts, ends, per-text gap offsets)."""
    row_idx, start, end = _unpack_spans(spans)
    span_offsets = counts_to_offsets(np.bincount(row_idx, minlength=len(spans)))
    gap_starts = np.insert(end + offsets[row_idx], span_offsets[:-1], offsets[:-1])
    gap_ends = np.insert(start + offsets[row_idx], span_offsets[1:], offsets[1:])
    return gap_starts, gap_ends, span_offsets + np.arange(len(span_offsets))


def _merge_intervals(stretches: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent intervals in each row. The intervals must already be sorted."""
    row_idx, start, end = _unpack_spans(stretches)
    row_base = row_idx * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(row_base + end)
    offsets = run_offsets(
        np.cumsum(row_base + start > np.concatenate([[-1], running_max_end[:-1]]))
    )
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [start[first_idx], (running_max_end - row_base)[last_idx]], ["start", "end"]
    )
    return lists(
        counts_to_offsets(np.bincount(row_idx[first_idx], minlength=len(stretches))),
        spans,
    )


def _unpack_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, end = spans.flatten().flatten()
    return (
        counts_to_segment_ids(pc.list_value_length(spans).to_numpy()),
        start.to_numpy(),
        end.to_numpy(),
    )
