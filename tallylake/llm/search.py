"""Exact top-k maximum inner product search, using one ball tree per shard.

Queries are grouped into blocks, and each block searches every shard once. Shards are searched in waves
of increasing size. Results are merged after each wave, and each query's current k-th best score is used
as a lower bound to prune tree branches in the next wave.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm import ball_tree
from tallylake.llm.arrays import (
    flatten_to_numpy,
    lists,
    counts_to_segment_ids,
    concat_ranges,
)
from tallylake.llm.ball_tree import BallTree, TopKCandidates
from tallylake.llm.staging import Staging

_WAVE_GROWTH = 8
_TREE_SCHEMA = (
    "ids array<long>, vectors array<long>, spans array<long>, children array<long>, "
    "centres array<double>, radii array<double>, shard long"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embedding(embedding: Column | str, scale: float) -> Column:
    """Quantize each component to the int64 floor(``scale`` * x); return null if any is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and an integer array ``vector``. Ties are broken by ascending vec_id. Each
    task holds about ``shard_rows`` vectors and ``block_rows`` queries. With ``skip_own_id``, rows that
    have the query's own id are excluded.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Duplicate vectors are separate candidates, and queries with the same id
    share one ranking. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    with Staging(spark) as staging:
        vectors, n_vectors = staging.keep_and_count(_filter_valid_vectors(vectors))
        queries, n_queries = staging.keep_and_count(
            _filter_valid_vectors(queries).toDF("query_id", "vector").distinct()
        )
        n_shards = max(1, math.ceil(n_vectors / shard_rows))
        n_blocks = max(1, math.ceil(n_queries / block_rows))
        sharded_df = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        trees = staging.keep(
            sharded_df.groupBy("shard").applyInArrow(_build_tree_row, _TREE_SCHEMA)
        )
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )

        top_k, n_searched = (
            _rank_top_k(spark.createDataFrame([], _RESULT_SCHEMA), k).limit(0),
            0,
        )
        while n_searched < n_shards:
            wave = range(
                n_searched,
                n_searched := min(n_shards, max(1, n_searched * _WAVE_GROWTH)),
            )
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            probes = queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _shards_for_wave(wave, n_shards)
            )
            routes = (
                spark.range(n_blocks)
                .toDF("block")
                .withColumn("shard", _shards_for_wave(wave, n_shards))
            )
            cogrouped = probes.groupBy("shard", "block").cogroup(
                trees.join(routes, "shard").groupBy("shard", "block")
            )
            candidates = cogrouped.applyInArrow(
                lambda block, tree: _search_tree(block, tree, k, skip_own_id),
                _RESULT_SCHEMA,
            )
            result_staging = staging if n_searched < n_shards else Staging(spark)
            top_k = result_staging.keep(
                _rank_top_k(top_k.drop("rank").union(candidates), k)
            )
        return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.dropna().filter(F.forall("vector", F.isnotnull))


def _shards_for_wave(wave: range, n_shards: int) -> Column:
    """Explode the shard ids a block searches in ``wave``. Blocks start at different shards to balance the load."""
    positions = F.sequence(F.col("block") + wave[0], F.col("block") + wave[-1])
    return F.explode(F.transform(positions, lambda pos: pos % n_shards))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_tree_row(shard: pa.Table) -> pa.Table:
    n_dims = pc.max(pc.list_value_length(shard["vector"])).as_py()
    tree = ball_tree.build_ball_tree(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], max(1, n_dims))
    )
    columns = {
        name: lists(np.array([0, values.size]), values.ravel())
        for name, values in tree._asdict().items()
    }
    return pa.table({**columns, "shard": shard["shard"][:1]})


def _search_tree(
    block: pa.Table, tree_row: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    top_k = TopKCandidates(
        block["floor"].fill_null(ball_tree.LOWEST_SCORE).to_numpy(), k
    )
    if len(block) and len(tree_row):
        ids, vectors, spans, children, centres, radii = (
            flatten_to_numpy(tree_row[name]) for name in BallTree._fields
        )
        vectors = vectors.reshape(len(ids), -1)
        centres = centres.reshape(len(radii), -1)
        tree = BallTree(ids, vectors, spans.reshape(-1, 2), children, centres, radii)
        ball_tree.search(
            tree,
            _to_matrix(block["vector"], vectors.shape[1]),
            query_ids if skip_own_id else None,
            top_k,
        )
    query_idx = np.nonzero(top_k.filled)[0]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": top_k.ids[top_k.filled],
            "score": top_k.scores[top_k.filled],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``n_dims``. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row_idx = counts_to_segment_ids(lengths)
    col_idx = concat_ranges(0, lengths)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[row_idx[col_idx < n_dims], col_idx[col_idx < n_dims]] = flatten_to_numpy(
        vectors
    )[col_idx < n_dims]
    return matrix
