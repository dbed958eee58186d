"""Tests comparing graph algorithms and fuzzy string matching with brute-force implementations."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from random import Random
from unittest import mock

import pytest

from tallylake.operators.graph import (
    connected_components,
    earliest_arrivals,
    resolve_chains,
)
from tallylake.operators.similarity import BLOCK_LENGTH, find_one_edit_edges
from tallylake.storage.scratch import Scratch
from tests.compare import assert_same_rows
from tests.support import make_df


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


def compute_expected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, -node) for node in range(1, 200)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges), scratch
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )


def test_resolves_chains_to_terminal_nodes(spark, scratch):
    links = [(node, node + 1, f"v{node}") for node in range(100)] + [
        (100, None, "end"),
        (-1, 98, "side"),
    ]
    links_df = make_df(
        spark, "node int, next int, value string", [*links, (-2, None, None)]
    )
    expected = [(node, "end", 101 - node) for node in range(101)] + [
        (-1, "end", 4),
        (-2, None, 1),
    ]
    assert_same_rows(resolve_chains(links_df, scratch), expected)


@pytest.mark.parametrize("seed", [4, 5])
def test_earliest_arrivals_match_exhaustive_search(spark, scratch, seed):
    rng = Random(seed)
    departures = [
        (rng.randrange(25), rng.randrange(25), rng.randrange(30)) for _ in range(150)
    ]
    edges = [(*edge, edge[-1] + rng.randrange(3)) for edge in departures]

    arrivals, hops, frontier = {0: 2}, {0: 0}, {(0, 2)}
    for depth in range(1, 26):
        frontier = {
            (dst, end)
            for node, time in frontier
            for src, dst, start, end in edges
            if src == node and start >= time
        }
        for node, time in frontier:
            arrivals[node] = min(time, arrivals.get(node, time))
            hops.setdefault(node, depth)

    edges_df = make_df(spark, "node int, target int, departs int, arrives int", edges)
    arrivals_df = earliest_arrivals(
        edges_df, make_df(spark, "node int, arrival int", [(0, 2)]), scratch
    )
    assert max(hops.values()) > 2
    assert_same_rows(
        arrivals_df, [(node, arrivals[node], hops[node]) for node in arrivals]
    )


def test_long_chain_converges_quickly_and_late_shortcut_sets_min_hops(spark, scratch):
    edges = [(node, node + 1, node, node) for node in range(500)] + [
        (500, 501, 7, 7),
        (501, 502, 900, 900),
    ]
    edges += [
        (0, 400, 450, 450),
        (400, 600, 460, 460),
        (700, 701, 1, 1),
        (701, 702, 1, 1),
        (702, 700, 1, 1),
    ]
    edges_df = make_df(spark, "node int, target int, departs int, arrives int", edges)
    with mock.patch.object(scratch, "keep", side_effect=scratch.keep) as keep_spy:
        arrivals_df = earliest_arrivals(
            edges_df, make_df(spark, "node int, arrival int", [(0, 0)]), scratch
        )
    expected_chain_rows = [
        (node, node - 1, 1 if node == 400 else node) for node in range(1, 501)
    ]
    assert_same_rows(arrivals_df, [(0, 0, 0), *expected_chain_rows, (600, 460, 2)])
    assert keep_spy.call_count < 20


@pytest.mark.parametrize("block_length", [1, 3, BLOCK_LENGTH])
def test_one_edit_edges_match_brute_force_components(spark, block_length):
    rng = Random(6)
    texts = sorted(
        {"".join(rng.choices("ab😀é", k=rng.randrange(4, 8))) for _ in range(300)}
    )
    texts += ["x" * 3000, "x" * 1500 + "y" + "x" * 1500, "x" * 2998 + "zz"]

    def is_one_edit_apart(left: str, right: str) -> bool:
        shorter, longer = sorted([left, right], key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    expected_edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(left, right)
    ]
    texts_df = make_df(spark, "node int, text string", list(enumerate(texts)))
    edges_df = find_one_edit_edges(texts_df, "node", "text", block_length)
    assert len(compute_expected_components(expected_edges)) > 10
    assert compute_expected_components(
        edges_df.collect()
    ) == compute_expected_components(expected_edges)
