"""Exact maximum inner product search within one shard, using a ball tree (Ram and Gray, 2012)."""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 64
LOWEST_SCORE = -(1 << 63)
HIGHEST_SCORE = (1 << 63) - 1

# Doubles represent all integers below this limit, so sums of products that stay below it are exact.
_EXACT_FLOAT_LIMIT = 2.0**52
# Upper bounds are padded by this fraction of their maximum magnitude, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """Ball tree over integer ``vectors`` and their ``ids``, both stored in tree order.

    Node i covers the row range ``spans[i]``, whose vectors lie within ``radii[i]`` of ``centres[i]``. Its
    children are nodes ``children[i]`` and ``children[i] + 1``; ``children[i]`` is 0 for a leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class TopKCandidates:
    """Running top-``k`` candidates for each query, with the minimum score needed to qualify (``floors``)."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), LOWEST_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.filled = np.zeros((len(min_scores), k), bool)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the ``scores`` selected by ``mask`` into the top k. Rows correspond to queries and columns to ids."""
        mask = mask & (scores >= self.floors[query_indices, None])
        has_candidates = mask.any(axis=1)
        if not has_candidates.any():
            return
        query_indices = query_indices[has_candidates]
        k = self.ids.shape[1]
        scores = np.hstack([self.scores[query_indices], scores[has_candidates]])
        ids = np.hstack(
            [self.ids[query_indices], np.tile(ids, (len(query_indices), 1))]
        )
        filled = np.hstack([self.filled[query_indices], mask[has_candidates]])
        order = np.lexsort((ids, ~scores, ~filled), axis=1)[:, :k]
        for top_k, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.filled, filled),
        ):
            top_k[query_indices] = np.take_along_axis(merged, order, axis=1)
        full_indices = query_indices[self.filled[query_indices, -1]]
        self.floors[full_indices] = self.scores[full_indices, -1]


def build_ball_tree(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
    """Build a ball tree by repeated median splits along the axis between two distant pivots."""
    points = vectors.astype(float)
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    children = []
    centres = []
    radii = []
    for start, end in spans:
        node_points = points[order[start:end]]
        centres.append(node_points.mean(axis=0))
        distances = np.linalg.norm(node_points - centres[-1], axis=1)
        radii.append(distances.max())
        children.append(len(spans) if end - start > LEAF_ROWS else 0)
        if children[-1]:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            order[start:end] = order[start:end][
                np.argsort(node_points @ (pivot_a - pivot_b))
            ]
            spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
    return BallTree(
        ids[order], vectors[order], *map(np.array, (spans, children, centres, radii))
    )


def search(
    tree: BallTree,
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    top_k: TopKCandidates,
) -> int:
    """Update ``top_k`` by branch-and-bound search, skipping each query's entry in ``excluded_ids``.

    Scores within a ball are bounded above by q . centre + |q| * radius. Queries traverse the tree as a
    batch, highest bound first, and a node is pruned for any query whose current k-th score exceeds
    the bound. Return the number of query-vector inner products computed.
    """
    points = queries.astype(float)
    norms = np.linalg.norm(points, axis=1)
    padded_radii = tree.radii + _ROUNDING_TOLERANCE * (
        np.linalg.norm(tree.centres, axis=1) + tree.radii
    )
    heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []

    def push_node(node: int, active: np.ndarray) -> None:
        bounds = np.maximum(
            points[active] @ tree.centres[node] + norms[active] * padded_radii[node],
            LOWEST_SCORE,
        )
        heapq.heappush(heap, (-bounds.max(), node, active, bounds))

    push_node(0, np.arange(len(queries)))
    n_products = 0
    while heap:
        _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.floors[active]]
        if not len(active):
            continue
        if child := tree.children[node]:
            push_node(child, active)
            push_node(child + 1, active)
            continue
        rows = slice(*tree.spans[node])
        scores = _inner_products(queries[active], tree.vectors[rows])
        mask = (
            np.True_
            if excluded_ids is None
            else excluded_ids[active, None] != tree.ids[rows]
        )
        top_k.offer(active, tree.ids[rows], scores, mask)
        n_products += scores.size
    return n_products


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max()
        < _EXACT_FLOAT_LIMIT
    ):
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(LOWEST_SCORE, HIGHEST_SCORE)
        .astype(np.int64)
    )
