"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import HotKeys, skew_join
from tallylake.storage.scratch import Scratch


def star_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for the undirected ``input_edges`` (a, b). A component's id is its smallest node.

    Nodes with only self-loops are excluded. Adjacency lists are never collected: the minimum
    neighbour is aggregated and joined back, with salting for high-degree nodes. Each iteration is
    materialised to ``scratch``, and the loop runs until no edge changes.
    """
    canonical_edges = input_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).filter("high > low")
    edges, n_changed = scratch.keep_and_count(canonical_edges.distinct())
    while n_changed:
        low_hot_keys, high_hot_keys = HotKeys.of_each(edges, ["low"], ["high"])
        star_edges = _small_star(
            _large_star(edges.select("high", "low"), low_hot_keys), high_hot_keys
        )
        previous_edges, (edges, n_changed) = edges, scratch.keep_and_count(
            star_edges, F.col("moved")
        )
        scratch.discard(previous_edges)
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots)


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges).toDF("low", "least"), ["low"], like=hot_keys
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"], "inner", like=hot_keys)
    relinked = joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low > least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
