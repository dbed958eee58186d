"""Word-level suffix automaton for a shard of passages (Blumer et al., 1985)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.arrays import flatten_to_numpy, lists
from tallylake.llm.symbols import WordBatch

# Schema of an automaton serialized as one row. Edge keys are state * (vocabulary size + 1) + word id.
SCHEMA = (
    "words array<binary>, longest array<int>, link array<int>, first_doc array<long>, "
    "edge_key array<long>, edge_target array<int>"
)

# n symbols produce at most 2n states of 16 bytes, 3n edges of 12 bytes and n offsets of 4 bytes.
MAX_BYTES_PER_SYMBOL = 72


def build_automaton(passages: WordBatch, doc_ids: np.ndarray) -> pa.Table:
    """Build the suffix automaton of ``passages``, which must be sorted by ``doc_ids``.

    This ordering ensures that each state records the lowest id of any document containing its substrings.
    """
    encoded = passages.to_arrow().dictionary_encode()
    separator = len(encoded.dictionary)
    symbols = np.insert(encoded.indices.to_numpy(), passages.offsets[1:], separator)
    symbol_doc_ids = np.repeat(doc_ids, np.diff(passages.offsets) + 1)

    edges: list[dict[int, int]] = [{}]
    max_length = [0]
    suffix_link = [-1]
    first_doc = [0]
    last = 0
    for symbol, doc_id in zip(symbols.tolist(), symbol_doc_ids.tolist()):
        state, last = last, len(edges)
        edges.append({})
        max_length.append(max_length[state] + 1)
        suffix_link.append(0)
        first_doc.append(doc_id)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = suffix_link[state]
        if state < 0:
            continue
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        max_length.append(max_length[state] + 1)
        suffix_link.append(suffix_link[target])
        first_doc.append(first_doc[target])
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_link[state]

    columns = {
        "words": encoded.dictionary,
        "longest": pa.array(max_length, pa.int32()),
        "link": pa.array(suffix_link, pa.int32()),
        "first_doc": pa.array(first_doc, pa.int64()),
        "edge_key": pa.array(
            [i * (separator + 1) + word for i, out in enumerate(edges) for word in out],
            pa.int64(),
        ),
        "edge_target": pa.array(
            [target for out in edges for target in out.values()], pa.int32()
        ),
    }
    return pa.table(
        {
            name: lists(np.array([0, len(values)]), values)
            for name, values in columns.items()
        }
    )


class SuffixAutomaton:
    """Passage matcher deserialized from a ``build_automaton`` row."""

    def __init__(self, row: pa.Table):
        self._words = pc.list_flatten(row["words"]).combine_chunks()
        self._longest = flatten_to_numpy(row["longest"])
        self._link = flatten_to_numpy(row["link"])
        self._first_doc = flatten_to_numpy(row["first_doc"])
        self._targets = flatten_to_numpy(row["edge_target"])
        self._edges = pd.Index(flatten_to_numpy(row["edge_key"]))

    def matching_statistics(
        self, passages: WordBatch, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest word sequence ending at each word that occurs in a lower-id document.

        Matching is vectorized across passages, one word per step. When no edge leads to a state from an
        earlier document, the passage falls back along the suffix links.
        """
        symbols = pc.index_in(passages.to_arrow(), self._words).fill_null(-1).to_numpy()
        passage_lengths = np.diff(passages.offsets)
        statistics = np.zeros(len(symbols), np.int64)
        state, match_length = np.zeros((2, len(passage_lengths)), np.int64)
        for step in range(passage_lengths.max(initial=0)):
            active = np.flatnonzero(passage_lengths > step)
            positions = passages.offsets[:-1] + step
            in_vocab = symbols[positions[active]] >= 0
            state[active[~in_vocab]] = match_length[active[~in_vocab]] = 0
            pending = active[in_vocab]
            while len(pending):
                edge = self._edges.get_indexer(
                    state[pending] * (len(self._words) + 1)
                    + symbols[positions[pending]]
                )
                target = self._targets[edge]
                can_advance = (edge >= 0) & (self._first_doc[target] < doc_ids[pending])
                state[pending[can_advance]] = target[can_advance]
                match_length[pending[can_advance]] += 1
                pending = pending[~can_advance & (state[pending] > 0)]
                state[pending] = self._link[state[pending]]
                match_length[pending] = self._longest[state[pending]]
            statistics[positions[active]] = match_length[active]
        return statistics
