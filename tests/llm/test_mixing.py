"""Tests for mixing sources according to target weights."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallylake.llm.mixing import mix_sources, permute_index, compute_weighted_targets
from tallylake.llm.queries import rotating_recipe
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, make_session

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
BLOCK, SHARD = 8, 50


def make_numbered_documents() -> list[tuple]:
    """Generate documents skewed toward one source, with each word encoding its document ID and position."""
    rng = Random(1)
    sources = rng.choices(["b", "Z", "é", None, "tiny"], [30, 5, 5, 5, 1], k=150)
    return [
        (n, "\n".join(f"{n}:{pos}" for pos in range(rng.randrange(60))), sources[n])
        for n in range(150)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = make_df(spark, SOURCE_DOCUMENT_SCHEMA, make_numbered_documents())
    return mix_sources(docs_df, rotating_recipe, block_tokens=BLOCK, shard_blocks=SHARD)


def assert_targets_met(usage, rows):
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = brute.compute_mixing_targets(source_sizes)
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage],
        [(n, len(brute.words(text))) for n, text, _ in rows],
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        assert row.taken <= 2 * row.size and (
            row.taken >= row.size or row.target < row.source_size
        )


def test_sources_meet_targets_within_two_epochs(mix):
    assert_targets_met(mix.usage().collect(), make_numbered_documents())


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    sampled_counts = Counter(dict(mix.usage().select("doc_id", "taken").collect()))
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == word_counts
    )
    assert max(word_counts.values()) == 2
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != BLOCK
            ).values()
        )
        <= 2
    )


def test_shards_are_full_and_sample_sources_randomly(mix):
    slots = (
        mix.pieces.join(mix.rows, "row_id")
        .select("shard", "slot", "pool.source")
        .distinct()
        .collect()
    )
    leading_shards = range(len(slots) // SHARD // 2)
    assert all(
        sorted(row.slot for row in slots if row.shard == shard) == list(range(SHARD))
        for shard in leading_shards
    )
    source_fraction = sum(row.source == "b" for row in slots) / len(slots)
    counts = [
        sum(row.source == "b" for row in slots if row.shard == shard)
        for shard in leading_shards
    ]
    assert len(set(counts)) > 1 and all(
        abs(count - source_fraction * SHARD) < 14 for count in counts
    )


def test_all_shards_except_last_are_full_with_many_small_sources(spark):
    rows = [
        (n, " ".join(f"{n}:{pos}" for pos in range(BLOCK + n % 20)), f"site {n % 150}")
        for n in range(200)
    ]
    mixture = mix_sources(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        rotating_recipe,
        block_tokens=BLOCK,
        shard_blocks=10,
    )
    blocks = mixture.blocks().collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert_targets_met(mixture.usage().collect(), rows)


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix):
    other_session = make_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    docs_df = make_df(
        other_session, SOURCE_DOCUMENT_SCHEMA, make_numbered_documents()[::-1]
    ).repartition(5)
    assert_same_rows(
        mix_sources(
            docs_df, rotating_recipe, block_tokens=BLOCK, shard_blocks=SHARD
        ).usage(),
        mix.usage(),
    )


def test_handles_edge_cases_long_text_and_conflicting_columns(spark):
    rows = [
        (*row, [None, "a", ""][i % 3])
        for i, row in enumerate(generate_edge_case_rows(Random(2)))
    ]
    rows += [
        (20, None, "wordless"),
        (21, "word " * 200_000, "long"),
        *[(22, "same row", "a")] * 2,
    ]
    mixture = mix_sources(
        with_conflicting_columns(make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)),
        rotating_recipe,
    )
    assert_targets_met(mixture.usage().collect(), rows)
    assert_conflicting_columns_preserved(mixture.usage(), replaced=("size", "target"))
    assert_conflicting_columns_preserved(mixture.documents())


def test_empty_input_returns_empty_mix(spark):
    mixture = mix_sources(make_df(spark, SOURCE_DOCUMENT_SCHEMA, []), rotating_recipe)
    assert (
        not mixture.usage().collect()
        and not mixture.documents().collect()
        and not mixture.blocks().collect()
    )


def test_redistributes_source_shortfall_by_weight(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 100, 3.0),
        ("c", 890, 1.0),
        ("d", 0, 1.0),
        ("e", 50, None),
        ("f", 50, -1.0),
    ]
    targets_df = compute_weighted_targets(
        make_df(spark, "source string, source_size bigint, weight double", rows),
        1,
        max_epochs=2,
    )
    expected = {"a": 20, "b": 200, "c": 880, "d": 0, "e": 0, "f": 0}
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_indices_are_permuted_differently_for_each_key(spark, size):
    permuted_rows = (
        spark.range(size)
        .select([permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)])
        .collect()
    )
    first, second = zip(*permuted_rows)
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or sum(a == b for a, b in zip(first, second)) < 8
