"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_removal_masks(
    docs: list[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Return a mask per (doc_id, tokens), flagging tokens in any window that also occurs under a smaller doc_id."""
    min_doc_id_by_window: dict[Sequence, int] = {}
    for doc_id, tokens in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(tokens) - window_size + 1):
            min_doc_id_by_window.setdefault(tokens[i : i + window_size], doc_id)
    masks = []
    for doc_id, tokens in docs:
        masks.append([False] * len(tokens))
        for i in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[tokens[i : i + window_size]] < doc_id
            ):
                masks[-1][i : i + window_size] = [True] * window_size
    return masks


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each run of True values."""
    index_groups = (
        list(indices)
        for is_masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(indices[0], indices[-1] + 1) for indices in index_groups]


def drop_masked(tokens: Sequence, mask: list[bool]) -> list:
    return [token for token, is_masked in zip(tokens, mask) if not is_masked]


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = root
                frontier += neighbours[node]
    return component_ids


def near_duplicates(
    docs: list[tuple[int | None, str | None]], size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingles(text, size)) for doc_id, text in docs]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y))
        if 100 * (overlap := len(x & y)) >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    component_ids = connected_components([doc_id for doc_id, _ in docs_with_id], edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id),
            doc_id == component_ids.get(doc_id),
        )
        for doc_id, shingle_set in doc_shingles
    ]


def text_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total size by weights 3, 1, 2, capping each source at 2x and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped: dict[str | None, float] = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def top_k_by_dot_product(
    vectors: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int
) -> list[tuple]:
    """Return the top ``k`` (query_id, rank, vec_id, score) rows per query, excluding self-matches by id."""
    results = []
    for query_id, query in queries:
        dot_products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results
