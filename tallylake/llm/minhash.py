"""Near-duplicate detection with MinHash (Broder, 1997) and locality-sensitive hashing (LSH).

1. Compute a signature per document: the minima of many universal hash functions over its shingles.
   Documents with identical shingle sets are linked immediately and reduced to one representative.
2. Assign documents that match on an entire signature band to the same LSH bucket.
3. Compare full signatures within each bucket. The connected components are candidate clusters.
4. Verify candidate pairs within each cluster using exact Jaccard similarity on the shingle sets.
5. Compute connected components of the verified edges with the large-star/small-star algorithm.

Bucket sizes are not capped and candidate pairs are never materialized (see ``tiles``). The only error
comes from MinHash itself: with the default settings, the false negative rate for a pair exactly at
the threshold is about one in a million.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm import tiles
from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    Strings,
    distinct_per_segment,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_row_chunks,
)
from tallylake.llm.components import star_components
from tallylake.llm.staging import (
    Staging,
    select_keyed_texts,
    prevent_broadcast,
    temp_column_name,
    text_key,
)
from tallylake.llm.symbols import WordBatch
from tallylake.operators.incremental import sparse_join, bloom_prefilter

_SIGNATURE_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_digest binary, signature binary"
)

# Number of standard deviations by which signature similarity may fall below the threshold and still pass.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """Match texts whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``percent``.

    Each signature has ``bands`` bands of ``band_size`` MinHash values, each truncated to one byte.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"unusable settings: {self}")

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        # Multiply-shift hashing, (a * x + b) >> 32 in 64 bits, is universal for 32-bit x (Dietzfelbinger, 1996).
        coeffs = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.bands * self.band_size, 2), dtype="u8"
        )
        for chunk in iter_row_chunks(batches, "text"):
            words, shingle_starts, sizes, offsets = self._shingles(chunk["text"])
            word_hashes, hashes = words.hashes(), np.zeros(
                len(shingle_starts), np.uint64
            )
            for shift in range(self.shingle_words):
                hashes = hashes * GOLDEN_RATIO_64 + word_hashes.take(
                    shingle_starts + shift, mode="clip"
                ) * (shift < sizes)
            hashes, offsets = distinct_per_segment(mix64(hashes), offsets)
            nonempty_rows = np.flatnonzero(np.diff(offsets))

            keys = hashes >> 32
            buffer = np.empty_like(hashes)
            row_starts = offsets[nonempty_rows]
            min_hashes = np.empty((len(coeffs), len(nonempty_rows)), np.uint64)
            for (a, b), row_minima in zip(coeffs, min_hashes):
                np.add(np.multiply(keys, a, out=buffer), b, out=buffer)
                np.minimum.reduceat(buffer, row_starts, out=row_minima)
            signatures = np.zeros((len(chunk), len(coeffs)), np.uint8)
            signatures[nonempty_rows] = (min_hashes.T >> 32).astype(np.uint8)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_key": chunk["text_key"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(map(bytes, signatures), pa.binary()),
                }
            )

    def similar_signatures(
        self, signatures: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a ``tiles.Matcher`` that accepts pairs whose signatures suggest they may meet the threshold."""
        n_hashes = self.bands * self.band_size
        threshold = self.percent / 100
        min_matches = (
            n_hashes * threshold
            - _TOLERANCE * math.sqrt(n_hashes * threshold * (1 - threshold))
            - 1
        )
        matrix = Strings.of(signatures).data.reshape(-1, n_hashes)
        return (
            lambda row, candidates: (matrix[candidates] == matrix[row]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def similar_sets(
        self, texts: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a ``tiles.Matcher`` that checks exact Jaccard similarity, comparing words rather than hashes."""
        words, shingle_starts, sizes, offsets = self._shingles(texts)
        encoded = words.cut(shingle_starts, sizes).to_arrow().dictionary_encode()
        shingle_ids, offsets = distinct_per_segment(encoded.indices.to_numpy(), offsets)
        counts = np.diff(offsets)

        def meets_threshold(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(encoded.dictionary), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            hits = in_row.take(
                shingle_ids.take(concat_ranges(offsets[candidates], counts[candidates]))
            )
            n_common = np.add.reduceat(
                hits, counts_to_offsets(counts[candidates])[:-1], dtype=np.int64
            )
            return 100 * n_common >= self.percent * (
                counts[row] + counts[candidates] - n_common
            )

        return meets_threshold

    def _shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[WordBatch, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, each shingle's start index and word count, and the offsets of each text's shingles."""
        words = WordBatch(Strings.of(pc.ascii_lower(texts)))
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        sizes = np.repeat(np.minimum(n_words, self.shingle_words), counts)
        return (
            words,
            concat_ranges(words.offsets[:-1], counts),
            sizes,
            counts_to_offsets(counts),
        )


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates into connected components, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest doc_id in the component, and ``kept`` is true for rows with that doc_id.

    Only ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle; a null
    text or one without words has no shingles and matches nothing. Rows sharing a doc_id are treated as
    one document that inherits the matches of all its texts. A row with a null doc_id matches nothing,
    has a null component and is kept. Texts are never truncated, and empty input returns an empty result.
    """
    id_col, key_col, size_col, component_col = temp_cols = [
        temp_column_name(name) for name in ("doc_id", "text_key", "size", "component")
    ]
    results = _compute_dedup_results(docs, minhash).drop("rows").toDF(*temp_cols)
    # Compute the join key as a column before the shuffle, so the text is pruned unless the caller selects it.
    join_key_col = temp_column_name("own_key")
    return (
        docs.withColumn(join_key_col, text_key())
        .join(
            results,
            F.equal_null("doc_id", id_col) & (F.col(join_key_col) == F.col(key_col)),
            "left",
        )
        .withColumns(
            {
                "n_shingles": F.zeroifnull(size_col),
                "component_id": F.coalesce(component_col, "doc_id"),
            }
        )
        .withColumn("kept", F.equal_null("doc_id", "component_id"))
        .drop(join_key_col, *temp_cols)
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first row of each component, ordered by doc_id then text, plus all rows with a null doc_id."""
    id_col = temp_column_name("doc_id")
    rank_col = temp_column_name("rank")
    is_duplicate = F.bool_or(F.col("component") < F.col("doc_id")).eqNullSafe(True)
    by_id = (
        _compute_dedup_results(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy(F.col("doc_id").alias(id_col))
    )
    affected_ids = by_id.agg(
        is_duplicate.alias("goes"), F.sum("rows").alias("rows")
    ).filter("goes OR rows > 1")
    affected_ids, n_repeated_ids = Staging(docs.sparkSession).keep_and_count(
        affected_ids, ~F.col("goes")
    )

    keyed_docs = docs.withColumn(id_col, F.col("doc_id").cast("long"))
    deduplicated = sparse_join(
        keyed_docs,
        prevent_broadcast(affected_ids.select(id_col)),
        [id_col],
        "left_anti",
    )
    if n_repeated_ids:
        repeated_id_rows = keyed_docs.join(
            affected_ids.filter("NOT goes").select(id_col), id_col, "left_semi"
        )
        ranked = repeated_id_rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(id_col).orderBy("text"))
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(id_col)


def _compute_dedup_results(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return n_shingles, the row count (``rows``) and ``component`` (null if unlinked) per doc_id and text_key."""
    texts = select_keyed_texts(docs)
    with Staging(docs.sparkSession) as staging:
        signatures = staging.keep(texts.mapInArrow(minhash.sign, _SIGNATURE_SCHEMA))
        eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        components = star_components(
            _find_verified_edges(eligible, texts, minhash, staging), staging
        ).toDF("doc_id", "component")
        row_counts = signatures.groupBy("doc_id", "text_key", "n_shingles").agg(
            F.count("*").alias("rows")
        )
        return Staging(docs.sparkSession).keep(
            row_counts.join(components, "doc_id", "left")
        )


def _find_verified_edges(
    signatures: DataFrame, texts: DataFrame, minhash: MinHash, staging: Staging
) -> DataFrame:
    """Return verified edges (a, b) that connect all near duplicates."""
    representative = F.min(F.struct("doc_id", "text_key", "signature")).alias("first")
    unique_sets = staging.keep(
        signatures.groupBy("set_digest")
        .agg(representative)
        .select("set_digest", "first.*")
    )
    unique_sets = unique_sets.withColumnRenamed("doc_id", "id")
    exact_edges = (
        signatures.select("set_digest", "doc_id")
        .join(unique_sets, "set_digest")
        .selectExpr("doc_id AS a", "id AS b")
    )

    buckets = staging.keep(_find_candidate_buckets(unique_sets, minhash))
    bucket_signatures = buckets.join(unique_sets, "id").selectExpr(
        "bucket AS group", "id", "signature AS value"
    )
    candidate_edges = tiles.find_spanning_edges(
        bucket_signatures, minhash.similar_signatures, staging
    )
    clusters = star_components(candidate_edges, staging).toDF("id", "cluster")

    candidates = _build_verification_groups(clusters, buckets, staging).join(
        unique_sets.select("id", "text_key"), "id"
    )
    candidates = staging.keep(
        candidates.groupBy("id", "text_key").agg(F.collect_set("group").alias("groups"))
    )
    prefiltered_texts = bloom_prefilter(
        texts.toDF("id", "text_key", "value"), candidates.select("id")
    )
    with_texts = prefiltered_texts.join(candidates, ["id", "text_key"])
    members = with_texts.dropDuplicates(["id", "text_key"]).select(
        F.explode("groups").alias("group"), "id", "value"
    )
    return exact_edges.union(
        tiles.find_spanning_edges(members, minhash.similar_sets, staging)
    )


def _find_candidate_buckets(unique_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (bucket, id) for LSH buckets with multiple members, deduplicating buckets with identical members."""
    starts = range(1, minhash.bands * minhash.band_size + 1, minhash.band_size)
    bands = F.array(
        [
            F.xxhash64(F.lit(start), F.substring("signature", start, minhash.band_size))
            for start in starts
        ]
    )
    bucketed = unique_sets.select(
        F.explode(bands).alias("bucket"), "id", F.xxhash64("set_digest").alias("member")
    )
    candidate_buckets = (
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("id").alias("least"),
            F.bit_xor("member").alias("members"),
        )
        .filter("size > 1")
        .groupBy("size", "least", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return bucketed.select("bucket", "id").join(
        candidate_buckets, "bucket", "left_semi"
    )


def _build_verification_groups(
    clusters: DataFrame, buckets: DataFrame, staging: Staging
) -> DataFrame:
    """Return (group, id) with one group per cluster, so each text is shuffled once rather than once per band.

    A long chain of edits produces a large, sparse cluster in which few pairs share a bucket. These
    clusters are verified per bucket instead.
    """
    large_sizes = (
        clusters.groupBy("cluster")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tiles.BLOCK_ROWS)
    )
    large_clusters, n_large = staging.keep_and_count(large_sizes)
    if not n_large:
        return clusters.selectExpr("cluster AS group", "id")
    memberships = staging.keep(
        buckets.join(clusters.join(large_clusters, "cluster"), "id")
    )
    bucket_counts = memberships.groupBy("cluster", "size", "bucket").count()
    pair_counts = bucket_counts.groupBy("cluster", "size").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    sparse_clusters = staging.keep(
        pair_counts.filter("pairs < pow(size, 2)").select("cluster")
    )
    bucket_groups = memberships.join(sparse_clusters, "cluster").selectExpr(
        "xxhash64(cluster, bucket) AS group", "id"
    )
    return (
        clusters.join(sparse_clusters, "cluster", "left_anti")
        .selectExpr("cluster AS group", "id")
        .union(bucket_groups)
    )
