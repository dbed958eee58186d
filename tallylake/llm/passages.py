"""Partition a corpus into independent shards for exact detection of duplicate symbol windows.

A window's *anchor* is its minimum n-gram hash (a minimizer; Roberts et al., 2004), so identical
windows have the same anchor. Consecutive windows with the same anchor form a *passage*. Partitioning
passages by anchor puts every window in exactly one shard, together with all its duplicates, so each
shard can be indexed independently. Passages whose anchor occurs in only one document cannot contain a
cross-document duplicate; they are filtered out by hash first, and their text is never sent to a shard.

Texts with the same SHA-256 digest are deduplicated to the first occurrence. Otherwise, hashes are used
only to route text, and windows are compared on their actual symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    Strings,
    flatten_to_numpy,
    lists,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    iter_row_chunks,
    run_offsets,
)
from tallylake.llm.staging import (
    Staging,
    select_keyed_texts,
    estimate_num_partitions,
    prevent_broadcast,
)
from tallylake.llm.symbols import ByteBatch, WordBatch
from tallylake.operators.incremental import sparse_join, bloom_prefilter
from tallylake.operators.skew import skew_join

# Anchors with more passages than this are hot keys. Their passages are split into individual windows,
# which are sharded by their own hashes.
HOT_PASSAGES = 2000

_ANCHORS_PER_BUCKET = 500_000
_ANCHORS_PER_FLUSH = 500_000
_REMEMBERED_PASSAGES = 100_000

_ANCHOR_LISTS = "bucket long, digest array<int>, owner array<long>, number array<int>, known array<boolean>"
_PASSAGE = (
    "anchor long, doc_id long, text_key long, start long, size long, passage binary"
)


class PassageBounds(NamedTuple):
    """Passage boundaries in a batch: ``row`` is the text's row index, ``first`` the batch-wide symbol offset."""

    row: np.ndarray
    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``length`` symbols, anchored by n-grams of ``gram`` symbols.

    ``symbol_bytes`` is the approximate size of one symbol in bytes.
    """

    symbols: type[WordBatch] | type[ByteBatch]
    length: int
    gram: int
    symbol_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length:
            raise ValueError("a window needs at least one symbol")

    @property
    def reach(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per passage."""
        return self.length - self.gram + 1

    def cuts(self, symbols: WordBatch | ByteBatch) -> PassageBounds:
        """Return the bounds of all passages in a batch, in order. Each text is split independently."""
        anchors = _sliding_minima(symbols.gram_hashes(self.gram), self.reach)
        start_limits = np.maximum(
            symbols.offsets[:-1], symbols.offsets[1:] - self.length + 1
        )
        is_boundary = np.zeros(symbols.offsets[-1] + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[symbols.offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_ids = counts_to_segment_ids(
            np.diff(np.searchsorted(boundaries, symbols.offsets))
        )
        # Runs past a text's start limit contain no complete window. Only periodic text has runs longer than ``reach``.
        passages_per_run = np.where(
            boundaries[:-1] < start_limits[row_ids],
            -(-np.diff(boundaries) // self.reach),
            0,
        )
        run_ids = counts_to_segment_ids(passages_per_run)
        starts = boundaries[run_ids] + self.reach * concat_ranges(0, passages_per_run)
        sizes = (
            np.minimum(boundaries[run_ids + 1] - starts, self.reach) + self.length - 1
        )
        return PassageBounds(row_ids[run_ids], starts, sizes, mix64(anchors[starts]))


@dataclass(frozen=True)
class Shards:
    """Candidate passages that may contain duplicates, with their total ``n_bytes`` and ``n_symbols``.

    ``passages`` has shard, anchor, doc_id, text_key, passage and ``starts``, the offsets at which the
    passage occurs in the text. ``repeats`` (doc_id, text_key, start, end) holds the duplicates of whole
    texts and frequent passages that were already matched to an earlier copy before the shuffle.
    """

    passages: DataFrame
    repeats: DataFrame
    n_bytes: int
    n_symbols: int


def shard_passages(
    docs: DataFrame, windows: WindowConfig, shard_bytes: int, staging: Staging
) -> Shards:
    """Partition the passages of ``docs`` (doc_id, text) that share an anchor into shards of about ``shard_bytes``."""
    texts = select_keyed_texts(docs).dropna()
    duplicate_texts, text_bytes = _find_duplicate_texts(texts, windows, staging)
    unique_texts = sparse_join(
        texts, prevent_broadcast(duplicate_texts), ["doc_id", "text_key"], "left_anti"
    )
    full_texts = unique_texts.withColumns(
        {"owner": F.col("doc_id"), "start": F.expr("0L")}
    )
    candidates, duplicate_runs = _find_shared_passages(
        full_texts, text_bytes, windows, staging
    )

    frequent_anchors = (
        candidates.groupBy("anchor")
        .count()
        .filter(F.col("count") > HOT_PASSAGES)
        .select("anchor")
    )
    hot_anchors, n_hot = staging.keep_and_count(frequent_anchors)
    key_cols = ["anchor", "doc_id", "text_key", "size", "passage"]
    passages = candidates.select(*key_cols, F.array("start").alias("starts"))
    if n_hot:
        hot_windows, hot_duplicate_runs = _find_shared_windows(
            candidates.join(hot_anchors, "anchor", "left_semi"), windows, staging
        )
        hot_windows = hot_windows.groupBy(key_cols).agg(
            F.collect_set("start").alias("starts")
        )
        passages = passages.join(hot_anchors, "anchor", "left_anti").unionByName(
            hot_windows
        )
        duplicate_runs = duplicate_runs.union(hot_duplicate_runs)

    n_bytes, n_symbols = (
        n or 0
        for n in passages.agg(F.sum(F.octet_length("passage")), F.sum("size")).first()
    )
    shard = F.pmod(
        "anchor",
        F.lit(estimate_num_partitions(docs.sparkSession, n_bytes, shard_bytes)),
    )
    repeats = duplicate_runs.selectExpr(
        "doc_id", "text_key", "start", "start + size AS end"
    ).union(duplicate_texts)
    return Shards(
        passages.withColumn("shard", shard).drop("size"), repeats, n_bytes, n_symbols
    )


def _find_duplicate_texts(
    texts: DataFrame, windows: WindowConfig, staging: Staging
) -> tuple[DataFrame, int]:
    """Find texts of at least one window that also occur under a smaller doc_id.

    Return their spans (doc_id, text_key, start, end) and the total size of all input texts in bytes.
    """
    size_cols = {
        "end": windows.symbols.count("text").cast("long"),
        "n_bytes": F.octet_length("text"),
    }
    digests = staging.keep(
        texts.withColumns({**size_cols, "digest": F.unhex(F.sha2("text", 256))}).drop(
            "text"
        )
    )
    repeated = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    eligible = digests.filter(F.col("end") >= windows.length)
    duplicates = skew_join(
        eligible, repeated, ["digest"], "left_semi", where="doc_id > first"
    )
    duplicates = staging.keep(
        duplicates.selectExpr("doc_id", "text_key", "0L AS start", "end")
    )
    return duplicates, digests.agg(F.sum("n_bytes")).first()[0] or 0


def _find_shared_windows(
    passages: DataFrame, windows: WindowConfig, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Run ``_find_shared_passages`` on the individual windows of ``passages``, each anchored by its own hash."""
    texts = passages.withColumnRenamed("passage", "text").withColumn(
        "owner", F.monotonically_increasing_id()
    )
    texts = staging.keep(texts.drop("anchor", "size"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    return _find_shared_passages(
        texts, n_bytes, replace(windows, gram=windows.length), staging
    )


def _find_shared_passages(
    texts: DataFrame, n_bytes: int, windows: WindowConfig, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return the passages that share an anchor with another ``owner`` and, separately, the collapsed duplicate runs."""
    expected_anchors = 2 * n_bytes / windows.symbol_bytes / (windows.reach + 1)
    buckets = estimate_num_partitions(
        texts.sparkSession, expected_anchors, _ANCHORS_PER_BUCKET
    )
    shared_indices = staging.keep(
        texts.select("owner", "text")
        .mapInArrow(partial(_partition_anchors, windows, buckets), _ANCHOR_LISTS)
        .groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, "owner long, number int")
        .groupBy("owner")
        .agg(F.collect_set("number").alias("numbers"))
    )
    with_indices = bloom_prefilter(texts, shared_indices.select("owner")).join(
        prevent_broadcast(shared_indices), "owner"
    )
    passages = staging.keep(
        with_indices.mapInArrow(
            lambda batches: _collapse_duplicate_runs(
                _extract_numbered_passages(windows, batches)
            ),
            _PASSAGE,
        )
    )
    return passages.filter(F.isnotnull("anchor")), passages.filter(F.isnull("anchor"))


def _partition_anchors(
    windows: WindowConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passage anchors as one row of arrays per bucket. One row per anchor would be larger than the text."""
    buffer, n_buffered = [], 0
    for chunk in iter_row_chunks(batches, "text"):
        bounds = windows.cuts(windows.symbols(Strings.of(chunk["text"])))
        passage_indices = concat_ranges(0, np.bincount(bounds.row)).astype(np.int32)
        buffer.append(
            (bounds.anchor, chunk["owner"].to_numpy()[bounds.row], passage_indices)
        )
        n_buffered += len(passage_indices)
        if n_buffered >= _ANCHORS_PER_FLUSH:
            yield _group_anchors_by_bucket(buckets, *map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_anchors_by_bucket(buckets, *map(np.concatenate, zip(*buffer)))


def _group_anchors_by_bucket(
    buckets: int, anchor: np.ndarray, owner: np.ndarray, number: np.ndarray
) -> pa.RecordBatch:
    """Group anchors by bucket, salting all but the first occurrence of each anchor already known to be shared."""
    is_shared, is_first = _shared(anchor, owner, np.zeros(len(anchor), bool))
    to_salt = np.flatnonzero(is_shared & ~is_first)
    anchor[to_salt] = mix64(
        anchor[to_salt]
        ^ mix64(owner[to_salt].view(np.uint64))
        ^ to_salt.view(np.uint64)
    )
    bucket_ids = ((anchor >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    columns = {
        "digest": anchor.astype(np.int32),
        "owner": owner,
        "number": number,
        "known": is_shared,
    }
    grouped = {name: lists(offsets, values[order]) for name, values in columns.items()}
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **grouped}
    )


def _find_shared_in_bucket(rows: pa.Table) -> pa.Table:
    owner = flatten_to_numpy(rows["owner"])
    is_shared, _ = _shared(
        flatten_to_numpy(rows["digest"]), owner, flatten_to_numpy(rows["known"])
    )
    return pa.table(
        {
            "owner": owner[is_shared],
            "number": flatten_to_numpy(rows["number"])[is_shared],
        }
    )


def _shared(
    key: np.ndarray, owner: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for shared keys (multiple owners, or flagged in ``known``) and for each key's first occurrence."""
    order = np.argsort(key)
    offsets = run_offsets(key[order])
    group_starts = offsets[:-1]
    counts = np.diff(offsets)
    implies_shared = known[order] | (
        owner[order] != np.repeat(owner[order[group_starts]], counts)
    )
    is_shared, is_first = np.zeros((2, len(key)), bool)
    is_shared[order] = np.repeat(
        np.diff(counts_to_offsets(implies_shared)[offsets]) > 0, counts
    )
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return is_shared, is_first


def _extract_numbered_passages(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the passages indexed by the ``numbers`` column. Input ``start`` is the text's offset in its document."""
    for chunk in iter_row_chunks(batches, "text"):
        symbols = windows.symbols(Strings.of(chunk["text"]))
        bounds = windows.cuts(symbols)
        counts = np.bincount(bounds.row, minlength=len(chunk))
        row_ids = counts_to_segment_ids(
            pc.list_value_length(chunk["numbers"]).to_numpy()
        )
        passage_indices = flatten_to_numpy(chunk["numbers"])
        # An index can be out of range if it refers to another text with the same doc_id.
        selected = np.sort(
            (counts_to_offsets(counts)[row_ids] + passage_indices)[
                passage_indices < counts[row_ids]
            ]
        )
        row_ids, starts, sizes, anchors = (values[selected] for values in bounds)
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "doc_id": chunk["doc_id"].take(row_ids),
                "text_key": chunk["text_key"].take(row_ids),
                "start": starts
                + (chunk["start"].to_numpy() - symbols.offsets[:-1])[row_ids],
                "size": sizes,
                "passage": symbols.cut(starts, sizes).to_arrow(),
            }
        )


def _collapse_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse each run of passages this task has already seen under a smaller doc_id into one null-anchor row."""
    min_doc_ids: dict[bytes, int] = {}
    for batch in batches:
        if len(min_doc_ids) > _REMEMBERED_PASSAGES:
            min_doc_ids.clear()
        is_duplicate = np.zeros(len(batch), bool)
        for i, (passage, doc_id) in enumerate(
            zip(np.asarray(batch["passage"]), np.asarray(batch["doc_id"]).tolist())
        ):
            if min_doc_ids.get(passage, doc_id) < doc_id:
                is_duplicate[i] = True
            else:
                min_doc_ids[passage] = doc_id
        yield batch.filter(~is_duplicate)

        doc_id, key, start, size = (
            column.to_numpy()[is_duplicate] for column in batch.columns[1:-1]
        )
        end = start + size
        extends_previous = (
            (np.roll(start, 1) <= start)
            & (start <= np.roll(end, 1))
            & (np.roll(end, 1) <= end)
        )
        offsets = run_offsets(doc_id, key, np.cumsum(~extends_previous))
        first, last = offsets[:-1], offsets[1:] - 1
        merged = [
            pa.nulls(len(first), pa.int64()),
            doc_id[first],
            key[first],
            start[first],
            end[last] - start[first],
        ]
        yield pa.record_batch(
            [*merged, pa.nulls(len(first), pa.binary())], batch.column_names
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, doubling the covered span on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
