"""Tests for exact top-k inner product search."""

from random import Random

import numpy as np
import pytest

from tallylake.llm import ball_tree
from tallylake.llm.search import quantize_embedding, top_inner_products
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def search(spark, vectors, queries, k, **options):
    input_dfs = [
        with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
        for rows in (vectors, queries)
    ]
    return top_inner_products(*input_dfs, k, **options)


def test_matches_brute_force_with_many_shards_blocks_and_ties(large):
    rng = Random(1)
    vectors = [
        (n - 900, [2, 2, 2] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(1800)
    ]
    result_df = search(
        large,
        vectors,
        vectors[::40],
        5,
        skip_own_id=True,
        shard_rows=170,
        block_rows=20,
    )
    assert_same_rows(result_df, brute.top_k_by_dot_product(vectors, vectors[::40], 5))


def test_handles_ragged_large_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (1, []),
        (2, [5]),
        (3, [1, 2, 3]),
        (3, [1, 2, 3]),
        (4, [2**62, 1]),
        (5, [-(2**63)]),
        (6, [2**31 + 1] * 2),
    ]
    valid_rows += [(7, [2**31 - 1, 3]), (8, [1] * 3000)]
    rows = [*valid_rows, (None, [9]), (9, None), (10, [1, None])]
    expected = brute.top_k_by_dot_product(
        valid_rows, list(dict(valid_rows).items()), 20
    )
    assert_same_rows(
        search(spark, rows, rows, 20, skip_own_id=True, shard_rows=3), expected
    )


def test_includes_self_matches_by_default(spark):
    rows = [(1, [3]), (2, [1])]
    assert_same_rows(search(spark, rows, rows[:1], 1), [(1, 1, 1, 9)])


@pytest.mark.parametrize(
    ("vectors", "queries"), [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_input_returns_empty_result(spark, vectors, queries):
    assert not search(spark, vectors, queries, 3).collect()


def test_bounds_and_shared_score_threshold_prune_search():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-200, 200, (32, 8)), 256, axis=0) + rng.integers(
        -5, 5, (8192, 8)
    )
    tree = ball_tree.build_ball_tree(np.arange(8192), vectors)
    queries = vectors[::100]
    top_k = ball_tree.TopKCandidates(np.full(len(queries), ball_tree.LOWEST_SCORE), 5)
    baseline_cost = ball_tree.search(tree, queries, None, top_k)
    assert np.array_equal(top_k.scores, -np.sort(-queries @ vectors.T)[:, :5])
    assert baseline_cost < len(queries) * len(vectors) / 2
    assert (
        ball_tree.search(
            tree, queries, None, ball_tree.TopKCandidates(2 * top_k.floors, 5)
        )
        < baseline_cost / 2
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.001, 3e38],),
        ([1.0, float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
        ([],),
    ]
    actual = (
        make_df(spark, "embedding array<float>", rows)
        .select(quantize_embedding("embedding", 256))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [128, -1, 2**63 - 1],
        None,
        None,
        None,
        None,
        [],
    ]
