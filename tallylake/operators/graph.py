"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to scratch space, so query plans stay short and a lost executor costs
one iteration. All loops run until convergence, with no iteration limit.
"""

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.incremental import bloom_prefilter
from tallylake.operators.skew import skew_join, force_shuffle_join
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for every node of the undirected ``edges`` (a, b).

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): nodes merge towards the neighbour that comes first in a fresh pseudo-random
    order. The graph shrinks by a constant factor in each iteration, regardless of its diameter.
    """
    mappings = []
    edges, remaining = scratch.keep_and_count(edges.select("a", "b"))
    while remaining:
        mapping = _merge_neighbours(edges, len(mappings), scratch)
        mappings.append(mapping)
        contracted_edges, remaining = scratch.keep_and_count(
            _contract_edges(edges, mapping)
        )
        scratch.discard(edges)
        edges = contracted_edges

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.toDF("component", "_final"), ["component"]
        )
        components = joined.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return components


def resolve_chains(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each node of ``links`` (node, next, value) to the ``value`` at the end of its chain.

    ``next`` is another node, or null at the end; chains must be acyclic. ``hops`` counts the nodes on
    the path, and other columns pass through. Uses pointer jumping: each iteration advances unresolved
    nodes to their successor's pointer, so the iteration count is logarithmic in the longest chain.
    """
    has_next = F.isnotnull("next")
    jump_columns = {
        "next": F.col("_ahead.next"),
        "value": F.when(has_next, F.col("_ahead.value")).otherwise(F.col("value")),
        "hops": F.col("hops") + F.zeroifnull("_ahead.hops"),
    }
    current, remaining = scratch.keep_and_count(
        links.withColumn("hops", F.expr("1L")), has_next
    )
    resolved = current.filter(~has_next)
    while remaining:
        unresolved = current.filter(has_next)
        successors = resolved.union(unresolved).selectExpr(
            "node AS next", "struct(next, value, hops) AS _ahead"
        )
        advanced = (
            skew_join(unresolved, force_shuffle_join(successors), ["next"])
            .withColumns(jump_columns)
            .drop("_ahead")
        )
        current, remaining = scratch.keep_and_count(advanced, has_next)
        resolved = resolved.union(current.filter(~has_next))
    return resolved.drop("next")


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (node, arrival, hops) for each node reachable from ``origins`` (node, arrival) via temporal ``edges``.

    An edge (node, target, departs, arrives) can be traversed if its node is reached by the departure time.
    ``arrival`` and ``hops`` are each the minimum over all routes. Simple chains are first contracted
    into single edges. Each iteration then extends only the previous iteration's frontier, reads only
    the edges that depart late enough for it, and writes only non-dominated routes.
    """
    frontier = scratch.keep(origins.selectExpr("node", "arrival", "0L AS hops"))
    edges = scratch.keep(
        _contract_chains(edges, frontier, scratch).sortWithinPartitions("departs")
    )
    routes = KeyedTable(
        edges.sparkSession, "routes", f"{scratch.url()}/{uuid4().hex}", frontier.schema
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for iteration in count():
        # Collect the time as a string, since Python cannot represent every date that Spark can.
        earliest = frontier.agg(F.min("arrival").cast("string")).first()[0]
        if earliest is None:
            return (
                routes.read()
                .groupBy("node")
                .agg(F.min("arrival").alias("arrival"), F.min("hops").alias("hops"))
            )
        routes.append(frontier, str(iteration))
        usable_edges = edges.filter(
            F.col("departs") >= F.lit(earliest).cast(edges.schema["departs"].dataType)
        )
        new_routes = (
            skew_join(
                bloom_prefilter(usable_edges, frontier.select("node")),
                frontier,
                ["node"],
                "inner",
                like=usable_edges,
            )
            .filter("departs >= arrival")
            .selectExpr(
                "target AS node",
                "arrives AS arrival",
                "hops + length AS hops",
                "true AS is_new",
            )
        )
        frontier = scratch.keep(
            new_routes.union(
                routes.read(near=new_routes.select("node")).withColumn(
                    "is_new", F.lit(False)
                )
            )
            .groupBy("node", "arrival")
            .agg(F.min(F.struct("hops", "is_new")).alias("best"))
            .withColumn(
                "is_beaten",
                F.min("best.hops").over(preceding_window) <= F.col("best.hops"),
            )
            .filter("best.is_new AND is_beaten IS NOT TRUE")
            .select("node", "arrival", "best.hops")
        )


def _contract_chains(
    edges: DataFrame, origins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Contract ``edges`` so that none starts at a node of in-degree 1, and add their ``length``.

    Such a node is reached at a fixed time or never, so each outgoing edge is either never traversable or
    extends the incoming edge. Each iteration doubles the length of the pending edges. If an iteration
    resolves none of them, those remaining lie on an unreachable cycle.
    """
    # Origins are treated as having multiple incoming edges.
    in_counts = edges.selectExpr("target AS node", "1 AS ways").union(
        origins.selectExpr("node", "2")
    )
    chain_nodes = (
        in_counts.groupBy("node")
        .agg((F.sum("ways") == 1).alias("continues"))
        .filter("continues")
    )
    continues = F.col("continues")
    flagged = skew_join(edges.withColumn("length", F.expr("1L")), chain_nodes, ["node"])
    current, remaining = scratch.keep_and_count(flagged, continues)
    resolved = current.filter(F.isnull(continues))
    prev_remaining = None
    while remaining not in (0, prev_remaining):
        pending = current.filter(continues)
        incoming = resolved.union(pending).select(
            F.col("target").alias("node"), F.struct("*").alias("way_in")
        )
        joined = skew_join(
            pending, incoming, ["node"], "inner", where="departs >= way_in.arrives"
        )
        extended = {
            name: F.col("way_in")[name] for name in ("node", "departs", "continues")
        }
        extended = joined.withColumns(
            {**extended, "length": F.col("length") + F.col("way_in.length")}
        ).drop("way_in")
        prev_remaining, (current, remaining) = remaining, scratch.keep_and_count(
            extended, continues
        )
        resolved = resolved.union(current.filter(F.isnull(continues)))
    return resolved.drop("continues")


def _merge_neighbours(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Return (node, component), mapping each node to a connected representative its neighbours tend to share."""
    a_if_first = F.when(
        F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b"), F.col("a")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        a_if_first.otherwise(F.col("b")).alias("component"),
    )
    representative = F.min_by("component", F.xxhash64(F.lit(seed), "component")).alias(
        "component"
    )
    pointers = candidates.groupBy("node").agg(representative)
    advanced = skew_join(
        pointers, pointers.toDF("component", "_further"), ["component"], like=candidates
    )
    return scratch.keep(advanced.selectExpr("node", "_further AS component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicates."""
    a_mapped = skew_join(edges, mapping.toDF("a", "_a"), ["a"])
    both_mapped = skew_join(
        a_mapped, mapping.toDF("b", "_b"), ["b"], like=edges
    ).filter("_a != _b")
    return both_mapped.selectExpr(
        "least(_a, _b) AS a", "greatest(_a, _b) AS b"
    ).distinct()
