"""Word-level substring deduplication using suffix automata.

The corpus is partitioned into shards of passages (see ``passages``). A shard's reference set contains the
passages that a later document could duplicate. A suffix automaton is built from each reference set, and
passages are streamed through their shard's automaton to compute matching statistics.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm import automaton
from tallylake.llm.arrays import (
    CHUNK_BYTES,
    Strings,
    slice_by_size,
    counts_to_segment_ids,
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
from tallylake.llm.symbols import WordBatch

_ANCHOR_WORDS = 8


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_bytes: int = 1 << 20,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller doc_id.

    Spans are matched against the original input, so a passage is kept in the first document and removed
    from all later ones. Adds ``n_words``, ``spans`` (start and end word offsets of the removed spans),
    ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).

    The automata are broadcast if their worst-case size fits in ``broadcast_bytes``. Otherwise, passages
    are shuffled to the task that builds their shard's automaton. Both strategies give the same result.

    Null text has no words. Rows with the same doc_id are never deduplicated against each other, and each
    gets its own result. Rows with a null doc_id are excluded from matching. Texts are never truncated,
    and empty input returns an empty result.
    """
    window_config = WindowConfig(
        WordBatch, min_words, min(min_words, _ANCHOR_WORDS), symbol_bytes=5
    )
    with Staging(docs.sparkSession) as staging:
        shards = shard_passages(docs, window_config, shard_bytes, staging)
        by_shard = shards.passages.groupBy("shard")
        n_symbols_with_separators = shards.n_symbols + shards.n_symbols // min_words
        if (
            shards.n_bytes + n_symbols_with_separators * automaton.MAX_BYTES_PER_SYMBOL
            <= broadcast_bytes
        ):
            automata_df = by_shard.applyInArrow(
                _build_reference_automaton, f"{automaton.SCHEMA}, shard long"
            )
            automata = docs.sparkSession.sparkContext.broadcast(automata_df.toArrow())
            annotated_df = with_spans(
                docs,
                shards,
                shards.passages.mapInArrow(
                    partial(_match_batches, automata, min_words), MATCH_SCHEMA
                ),
            )
            automata.destroy()
        else:
            matches = by_shard.applyInArrow(
                lambda shard: _build_and_match(shard, min_words), MATCH_SCHEMA
            )
            annotated_df = with_spans(docs, shards, matches)
    return annotated_df.withColumns(
        {
            "n_words": WordBatch.count("text").cast("long"),
            "n_removed": count_covered_symbols("spans"),
            "kept_text": F.arrow_udf(_remove_word_spans, "binary")(
                F.col("text").cast("string"), "spans"
            ).cast("string"),
        }
    )


def _build_reference_automaton(shard: pa.Table) -> pa.Table:
    """Build an automaton from the first occurrence of each passage whose anchor also occurs in a later document."""
    first_docs = shard.group_by(["anchor", "passage"], use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    last_docs = shard.group_by("anchor", use_threads=False).aggregate(
        [("doc_id", "max")]
    )
    last_doc_ids = last_docs["doc_id_max"].take(
        pc.index_in(first_docs["anchor"], last_docs["anchor"])
    )
    reference = first_docs.filter(
        pc.less(first_docs["doc_id_min"], last_doc_ids)
    ).sort_by("doc_id_min")
    table = automaton.build_automaton(
        WordBatch(Strings.of(reference["passage"])), reference["doc_id_min"].to_numpy()
    )
    return table.append_column("shard", shard["shard"][:1])


def _match_batches(
    automata: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = automata.value
    by_shard = {
        shard: automaton.SuffixAutomaton(table[i : i + 1])
        for i, shard in enumerate(table["shard"].to_pylist())
    }
    for batch in batches:
        for shard in batch["shard"].unique().to_pylist():
            passages = pa.Table.from_batches(
                [batch.filter(pc.equal(batch["shard"], shard))]
            )
            yield from _find_maximal_matches(
                by_shard[shard], passages, min_words
            ).to_batches()


def _build_and_match(shard: pa.Table, min_words: int) -> pa.Table:
    return _find_maximal_matches(
        automaton.SuffixAutomaton(_build_reference_automaton(shard)), shard, min_words
    )


def _find_maximal_matches(
    reference: automaton.SuffixAutomaton, passages: pa.Table, min_words: int
) -> pa.Table:
    """Find matches of at least ``min_words`` words that cannot be extended by the next word."""
    words = WordBatch(Strings.of(passages["passage"]))
    match_lengths = reference.matching_statistics(words, passages["doc_id"].to_numpy())
    ends = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    row_idx = counts_to_segment_ids(np.diff(words.offsets))[ends]
    relative_ends = ends + 1 - words.offsets[row_idx]
    return build_match_rows(
        passages, row_idx, relative_ends - match_lengths[ends], relative_ends
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    output_chunks = []
    for chunk_slice in slice_by_size(pc.binary_length(texts), CHUNK_BYTES):
        words = WordBatch(Strings.of(texts[chunk_slice]))
        starts, ends, gap_offsets = find_gaps(spans[chunk_slice], words.offsets)
        segments = words.cut(starts, ends - starts)
        output_chunks.append(
            pc.binary_slice(
                Strings(segments.data, segments.offsets[gap_offsets]).to_arrow(), 0, -1
            )
        )
    return pa.concat_arrays(output_chunks)
