"""Spanning edges between matching members of arbitrarily large groups, without materializing all pairs.

Each task processes a *tile*: one or two blocks of a group. It runs a breadth-first search that skips
comparisons between already connected members, and emits fewer edges than the tile has members.

Multi-block groups take two passes. The first replicates one member, the hub, to every block; the hub's
connected component is the group's core. The second compares blocks of the remaining members with each
other and with the core. This connects a large cluster of near-duplicates in linear time while still
testing every pair that could merge two components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.storage.scratch import Scratch

# Preprocesses a tile's values and returns a function mapping (row, candidate rows) to the candidates that match.
Matcher = Callable[[pa.ChunkedArray], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_ROWS = 1024
BLOCK_BYTES = 1 << 20


def find_spanning_edges(
    members_df: DataFrame, matcher: Matcher, scratch: Scratch
) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as all matching pairs within each group.

    ``members_df`` must have long ``group`` and ``id`` columns and a binary or string ``value`` column.
    """

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        grouped = tiles_df.select("group", "tile", "label", "value").groupBy(
            "group", "tile"
        )
        return grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, matcher), "group long, a long, b long"
        )

    members_df = scratch.keep(members_df)
    # A hub selected by hash most likely belongs to the dominant cluster, if there is one.
    group_sizes_df = members_df.groupBy("group").agg(
        _required_block_count().alias("blocks"),
        F.min_by("id", F.xxhash64("id")).alias("hub"),
    )
    large_groups_df, n_large_groups = scratch.keep_and_count(
        group_sizes_df.filter("blocks > 1")
    )
    labelled_df = members_df.withColumn("label", F.col("id"))
    if not n_large_groups:
        return find_edges(labelled_df.withColumn("tile", F.lit(0))).drop("group")

    tile_ids = F.when(
        F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tile_ids = tile_ids.otherwise(F.array(F.zeroifnull(_assign_block("blocks"))))
    first_pass_df = scratch.keep(
        find_edges(
            labelled_df.join(large_groups_df, "group", "left").withColumn(
                "tile", F.explode(tile_ids)
            )
        )
    )
    return first_pass_df.union(
        find_edges(
            _build_remaining_tiles(
                members_df.join(large_groups_df, "group"),
                first_pass_df,
                large_groups_df,
                scratch,
            )
        )
    ).drop("group")


def _build_remaining_tiles(
    members_df: DataFrame,
    edges_df: DataFrame,
    large_groups_df: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Build the second-pass tiles, pairing each non-core block with every other block in its group.

    Members connected by the first-pass ``edges_df`` share a label. The core's label is the hub id.
    """
    edges_df = edges_df.join(large_groups_df.select("group", "hub"), "group")
    roots_df = edges_df.filter("a != hub").selectExpr("group", "a AS id", "b AS root")
    hub_roots_df = (
        edges_df.filter("a = hub")
        .selectExpr("group", "b AS root", "hub AS label")
        .distinct()
    )
    labelled_df = scratch.keep(
        members_df.join(roots_df, ["group", "id"], "left")
        .withColumn("root", F.coalesce("root", "id"))
        .join(hub_roots_df, ["group", "root"], "left")
        .withColumn("label", F.coalesce("label", "root"))
    )
    in_core = F.col("label") == F.col("hub")
    # AQE can split the join on a skewed group only if both sides are read from storage.
    non_core_blocks_df = scratch.keep(
        labelled_df.filter(~in_core)
        .groupBy("group")
        .agg(_required_block_count().alias("outer"))
    )
    # Non-core blocks are numbered first.
    block_id = F.when(in_core, F.col("outer") + _assign_block("blocks")).otherwise(
        _assign_block("outer")
    )
    n_partner_blocks = F.when(in_core, F.col("outer")).otherwise(
        F.col("outer") + F.col("blocks")
    )
    return (
        labelled_df.join(non_core_blocks_df, "group")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .filter("partner != block")
        .withColumn(
            "tile",
            F.expr(
                "least(block, partner) * (outer + blocks) + greatest(block, partner)"
            ),
        )
    )


def _required_block_count() -> Column:
    """Return an aggregate expression for the number of blocks a group needs. An oversized value counts as one block."""
    n_bytes = F.sum(F.least(F.octet_length("value"), F.lit(BLOCK_BYTES)))
    return F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, n_bytes / BLOCK_BYTES))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "group"), block_count_col)


def _find_tile_edges(tile: pa.Table, matcher: Matcher) -> pa.Table:
    """Return an edge from each non-root label ``a`` to the smallest label ``b`` in its connected component of the tile."""
    labels = tile["label"].to_numpy()
    match_fn = matcher(tile["value"])
    edges: list[tuple[int, int]] = []
    unvisited = np.argsort(labels)
    while len(unvisited):
        root = labels[unvisited[0]]
        is_reached = labels[unvisited] == root
        frontier = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            if matched_labels := set(
                labels[unvisited[match_fn(frontier.pop(), unvisited)]].tolist()
            ):
                edges += [(label, root) for label in matched_labels]
                is_reached = np.isin(labels[unvisited], list(matched_labels))
                frontier = frontier + unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "group": np.full(len(edges), tile["group"][0].as_py(), np.int64),
            "a": a,
            "b": b,
        }
    )
