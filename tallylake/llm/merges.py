"""Byte pair encoding (BPE) merges: the highest-scoring adjacent pair is merged first, leftmost on ties."""

import heapq

import numpy as np
import pandas as pd

from tallylake.llm.arrays import counts_to_offsets

# Longer sequences each use a heap, since scanning all candidate pairs for every merge would take quadratic time.
MAX_TABULAR_SYMBOLS = 48

_GONE = -1


class MergeTable:
    """BPE merge rules: two tokens merge if their concatenation is in the vocabulary, using that token's score."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        self._by_pair = {
            ids[token[:split]] * self._size + ids[token[split:]]: merged_id
            for token, merged_id in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._pairs = pd.Index(list(self._by_pair), dtype=np.int64)
        # Both arrays end with a "no merge" sentinel, which a lookup miss (index -1) resolves to.
        self._merged = np.array([*self._by_pair.values(), _GONE], np.int32)
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], len(scores)
        ).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence delimited by ``offsets`` until no rule applies. Return the token ids and their offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        token_ids = np.full(len(symbols), _GONE, np.int32)
        for start, length in zip(
            starts[lengths > MAX_TABULAR_SYMBOLS],
            lengths[lengths > MAX_TABULAR_SYMBOLS],
        ):
            merged = self._with_heap(symbols[start : start + length].tolist())
            token_ids[start : start + len(merged)] = merged
        self._side_by_side(symbols, starts, lengths, token_ids)
        return (
            token_ids[token_ids != _GONE],
            counts_to_offsets(token_ids != _GONE)[offsets],
        )

    def _side_by_side(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_ids: np.ndarray,
    ) -> None:
        """Merge the short sequences in a vectorised batch, writing the results to ``token_ids`` in place.

        Equal-length sequences form the columns of one matrix, and their candidate merges those of another.
        Each step merges the best pair in every column, then batches the results with the sequences that
        are one symbol shorter.
        """
        max_length = min(MAX_TABULAR_SYMBOLS, lengths.max(initial=1))
        batch_starts = starts[:0]
        batch = np.zeros((max_length, 0), np.int32)
        candidates = np.zeros((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            rows = np.arange(length)[:, None]
            new_sequences = symbols[starts[lengths == length] + rows]
            batch_starts = np.concatenate([batch_starts, starts[lengths == length]])
            batch = np.hstack([batch, new_sequences])
            candidates = np.hstack(
                [candidates, self._lookup(new_sequences[:-1], new_sequences[1:])]
            )
            can_merge = (candidates != _GONE).any(axis=0)
            token_ids[batch_starts[~can_merge] + rows] = batch.compress(
                ~can_merge, axis=1
            )
            if length == 1:
                break
            batch_starts = batch_starts[can_merge]
            batch = batch.compress(can_merge, axis=1)
            candidates = candidates.compress(can_merge, axis=1)

            best_rows = self._ranks.take(candidates).argmin(axis=0)
            columns = np.arange(len(batch_starts))
            batch = np.where(rows[:-1] < best_rows, batch[:-1], batch[1:])
            batch[best_rows, columns] = candidates[best_rows, columns]
            candidates = np.where(
                rows[:-2] < best_rows, candidates[:-1], candidates[1:]
            )
            for row in (best_rows - 1, best_rows):
                in_bounds = (row >= 0) & (row < length - 2)
                row, column = row[in_bounds], columns[in_bounds]
                candidates[row, column] = self._lookup(
                    batch[row, column], batch[row + 1, column]
                )

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        return self._merged.take(self._pairs.get_indexer(pair_keys.ravel())).reshape(
            pair_keys.shape
        )

    def _with_heap(self, symbols: list[int]) -> list[int]:
        """Merge one sequence using a linked list and a heap of candidate merges. Stale heap entries are skipped."""
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int]] = []

        def get_merged_id(left: int) -> int | None:
            if left < 0 or symbols[left] == _GONE or next_idx[left] == len(symbols):
                return None
            return self._by_pair.get(
                symbols[left] * self._size + symbols[next_idx[left]]
            )

        def push_candidate(left: int) -> None:
            if (merged_id := get_merged_id(left)) is not None:
                heapq.heappush(heap, (self._ranks.item(merged_id), left, merged_id))

        for left in range(len(symbols)):
            push_candidate(left)
        while heap:
            _, left, merged_id = heapq.heappop(heap)
            if get_merged_id(left) == merged_id:
                right = next_idx[left]
                symbols[left], symbols[right] = merged_id, _GONE
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _GONE]
