"""Tests for MinHash near-duplicate detection, tiled comparison and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import tiles
from tallylake.llm.components import star_components
from tallylake.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from tallylake.storage.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import make_df

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def assert_groups_match_brute_force(spark, rows, shingle_words):
    result_df = group_near_duplicates(texts(spark, rows), MinHash(shingle_words))
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute.near_duplicates(rows, shingle_words)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = generate_edge_case_rows(Random(1))
    result_df = group_near_duplicates(with_conflicting_columns(texts(spark, rows)))
    assert_same_rows(result_df.select(RESULT_COLUMNS), brute.near_duplicates(rows, 5))
    assert_conflicting_columns_preserved(result_df, replaced=("kept",))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "")]], ids=["no rows", "no text"]
)
def test_handles_empty_input(spark, rows):
    assert_groups_match_brute_force(spark, rows, 2)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    rows = [
        (1, make_text(0, 100)),
        (2, make_text(0, 80)),
        (3, make_text(1000, 1100)),
        (4, make_text(1000, 1079)),
    ]
    rows += [
        (5, make_text(10_000, 110_000)),
        (6, make_text(10_000, 89_000)),
        (7, make_text(25_000, 110_000)),
    ]
    result_df = group_near_duplicates(texts(spark, rows), MinHash(shingle_words=1))
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 5,
    }


def test_clusters_and_chains_spanning_multiple_blocks_match_brute_force(
    large, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    rng = Random(2)
    original = prose(rng, 120)
    chain = [prose(rng, 120)]
    for _ in range(150):
        chain.append(replace_random_words(rng, chain[-1], 6))
    corpus = [
        *[original] * 30,
        *(replace_random_words(rng, original, rng.randrange(1, 12)) for _ in range(70)),
        *chain,
    ]
    corpus += [replace_random_words(rng, text, 3) for text in corpus[30:100:3]]
    rng.shuffle(corpus)
    assert_groups_match_brute_force(large, list(enumerate(corpus)), 2)


def test_deduplication_keeps_one_row_per_group(either):
    text = prose(Random(3), 100)
    rows = [
        (2, text),
        (2, text),
        (3, text.upper().replace("É", "é")),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(texts(either, rows))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_signature_match_rate_approximates_jaccard_similarity():
    shifted_texts = [
        " ".join(map(str, range(start, start + 900))) for start in (0, 100, 300, 900)
    ]
    batch = pa.record_batch(
        {"doc_id": [0] * 4, "text_key": [0] * 4, "text": shifted_texts}
    )
    (signature_batch,) = MinHash(shingle_words=1).sign([batch])
    first, *others = (
        np.frombuffer(signature, np.uint8)
        for signature in signature_batch["signature"].to_pylist()
    )
    assert [np.mean(first == other) for other in others] == pytest.approx(
        [0.8, 0.5, 0.0], abs=0.08
    )


def test_large_group_uses_bounded_tiles_and_about_one_edge_per_member(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 100)

    def make_equality_matcher(values: pa.ChunkedArray):
        assert len(values) < 300
        tile_values = np.array(values.to_pylist())
        return lambda row, candidates: tile_values[candidates] == tile_values[row]

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id", "if(id % 500 = 1, 'rare', 'usual') AS value"
    )
    with Scratch(spark) as scratch:
        edges = tiles.find_spanning_edges(
            members_df, make_equality_matcher, scratch
        ).collect()
    assert len(edges) < 3300
    assert brute.connected_components(range(3000), edges) == {
        node: int(node % 500 == 1) for node in range(3000)
    }


def test_star_components_handles_paths_hubs_and_loops(large):
    rng = Random(4)
    path = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    with Scratch(large) as scratch:
        actual = star_components(
            make_df(large, "a bigint, b bigint", edges), scratch
        ).collect()
    assert_same_rows(
        actual,
        brute.connected_components(
            {node for edge in edges for node in edge} - {700}, edges
        ).items(),
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="unusable"):
        MinHash(percent=0)
