"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Features are terms and term prefixes. A feature's strength is the square root of its length-normalized
term frequency, up to a cap. Features absent from non-toxic texts have a minimum strength, so long texts
do not dilute them. The score is the weighted sum. All grades share the weights and have ordered thresholds:
P(grade above the k-th) = sigmoid(score - threshold k). Weights are non-negative, so benign terms
cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    LOW_BYTE_MASKS,
    Strings,
    counts_to_offsets,
    counts_to_segment_ids,
    iter_row_chunks,
    run_offsets,
    iter_text_chunks,
)
from tallylake.llm.staging import Staging
from tallylake.llm.symbols import WordBatch
from tallylake.llm.training import sample_labelled_documents, minimize, sigmoid

# A term is a run of ASCII alphanumeric or non-ASCII characters.
_TERM_BYTE_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Prefix lengths in bytes. Prefixes approximate stemming, so inflected forms share weights.
_STEM_BYTES = (4, 5, 6, 7)
# A feature's strength saturates at _FULL_COUNT + _FULL_SHARE * n_terms occurrences.
_FULL_COUNT, _FULL_SHARE = 2, 0.02
# A feature gets a strength floor if it occurs in at least this many texts and at most this fraction have the lowest grade.
_PLAIN_TEXTS = 10
_PLAIN_HARMLESS_SHARE = 0.01
_PLAIN_STRENGTH = 0.5

# Minimum z-score for a candidate feature: standard errors by which its texts' mean grade exceeds the overall mean.
_MIN_EVIDENCE = 3.0
_MIN_DOC_FREQUENCY = 2
_INFORMATIVE_WEIGHT = 0.1
_MAX_ITERATIONS = 500
_COUNT_CHUNK_BYTES = 2 << 20


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, holding the ``strength`` of each (``row``, ``feature``) pair."""

    row: np.ndarray
    feature: np.ndarray
    strength: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Hashed ``features`` with their strength ``floors`` and ``weights``, and ``thresholds`` between ascending ``grades``."""

    features: np.ndarray
    floors: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def expected_severity(self, texts: pa.Array) -> pa.Array:
        """Return the expected grade of each text under the model."""
        vocabulary = pd.Index(self.features)
        chunk_scores = []
        for chunk in iter_text_chunks(texts):
            row_idx, feature_idx, strength = _extract_features(chunk, vocabulary)
            inputs = SparseFeatures(
                row_idx, feature_idx, np.maximum(strength, self.floors[feature_idx])
            )
            chunk_scores.append(_compute_scores(inputs, self.weights, len(chunk)))
        scores = np.concatenate(chunk_scores)
        return pa.array(
            self.grades[0]
            + sigmoid(scores[:, None] - self.thresholds) @ np.diff(self.grades)
        )


def fit_severity(
    docs: DataFrame,
    labels_df: DataFrame,
    grade_col: str,
    *,
    top_steps: int = 1,
    max_examples: int = 40_000,
    max_features: int = 4096,
    l1_penalty: float = 0.05,
) -> SeverityModel:
    """Fit a model to the numeric ``grade_col`` of ``labels_df`` (keyed by doc_id), with any number of distinct grades.

    Binary labels provide no severity scale. If ``top_steps`` is greater than 1, examples with the highest
    grade are split into that many quantile bins by their score from an initial fit, with each bin graded
    one higher than the last. The model is then refit on these grades, using the initial fit's informative features.

    Training uses at most ``max_examples`` untruncated documents. Feature counting and selection run in
    Spark, and only the top ``max_features`` are collected to the driver for fitting. ``l1_penalty`` is the
    L1 regularization strength, which drives uninformative weights to zero. With a single grade the model
    always predicts that grade, and with no labels it predicts 0.
    """
    with Staging(docs.sparkSession) as staging:
        sample_df = staging.keep(
            sample_labelled_documents(docs, labels_df, grade_col, max_examples)
        )
        features, floors = _select_informative_features(sample_df, max_features)
        examples = sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
        features_df = sample_df.mapInArrow(
            partial(_extract_known_features, features),
            "doc_id long, place int, strength float",
        )
        doc_ids, feature_idx, strength = map(
            np.asarray, features_df.toArrow().sort_by("doc_id").columns
        )
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            features,
            floors,
            np.zeros(0),
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
        )
    inputs = SparseFeatures(
        np.searchsorted(examples["doc_id"], doc_ids),
        feature_idx,
        np.maximum(strength, floors[feature_idx]),
    )
    weights, thresholds = _fit_ordinal_regression(
        inputs, ranks, len(features), l1_penalty
    )
    if top_steps > 1:
        inputs = SparseFeatures(
            *(values[weights[feature_idx] >= _INFORMATIVE_WEIGHT] for values in inputs)
        )
        scores = _compute_scores(inputs, weights, len(ranks))
        is_top_grade = ranks == len(grades) - 1
        bin_idx = np.searchsorted(
            np.quantile(scores[is_top_grade], np.arange(1, top_steps) / top_steps),
            scores,
        )
        grades, ranks = np.unique(
            grades[ranks] + bin_idx * is_top_grade, return_inverse=True
        )
        weights, thresholds = _fit_ordinal_regression(
            inputs, ranks, len(features), l1_penalty
        )
    return SeverityModel(features, floors, weights, grades, thresholds)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (the expected grade of the full text) and ``toxic`` (``severity >= threshold``).

    Rows are scored independently from their text, without a shuffle, so null and duplicate ids have no
    effect. Null or empty text has no features and gets the model's lowest severity. Empty input produces
    an empty result.
    """
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    severity_udf = F.arrow_udf(
        lambda texts: model.expected_severity(texts), "double"
    ).asNondeterministic()
    scored_df = docs.withColumn(
        "severity", severity_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )
    return scored_df.withColumn("toxic", F.col("severity") >= threshold)


def _extract_features(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> SparseFeatures:
    """Extract 64-bit features. If ``vocabulary`` is given, return only in-vocabulary features, as indices into it."""
    terms = WordBatch(Strings.of(pc.utf8_lower(texts)), _TERM_BYTE_MASK)
    n_terms = np.diff(terms.offsets)
    prefixes = terms.texts.octets()[terms.starts]
    terms_by_stem_size = {
        size: np.flatnonzero(terms.lengths > size) for size in _STEM_BYTES
    }
    stems = [
        prefixes.take(term_idx) & LOW_BYTE_MASKS[size]
        for size, term_idx in terms_by_stem_size.items()
    ]
    features = np.concatenate([terms.hashes(), *stems]).view(np.int64)
    row_idx = counts_to_segment_ids(n_terms).take(
        np.concatenate([np.arange(len(prefixes)), *terms_by_stem_size.values()])
    )
    if vocabulary is not None:
        feature_idx = vocabulary.get_indexer(features)
        row_idx = row_idx[feature_idx >= 0]
        features = feature_idx[feature_idx >= 0]
    order = np.lexsort((features, row_idx))
    runs = run_offsets(features[order], row_idx[order])
    row_idx = row_idx[order[runs[:-1]]]
    features = features[order[runs[:-1]]]
    return SparseFeatures(
        row_idx,
        features,
        np.sqrt(
            np.minimum(
                1, np.diff(runs) / (_FULL_COUNT + _FULL_SHARE * n_terms[row_idx])
            )
        ),
    )


def _compute_scores(
    inputs: SparseFeatures, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.bincount(inputs.row, weights[inputs.feature] * inputs.strength, n_rows)


def _extract_known_features(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    for chunk in iter_row_chunks(batches, "text"):
        row_idx, feature_idx, strength = _extract_features(chunk["text"], vocabulary)
        columns = [
            chunk["doc_id"].take(row_idx),
            feature_idx.astype(np.int32),
            strength.astype(np.float32),
        ]
        yield pa.record_batch(columns, ["doc_id", "place", "strength"])


def _select_informative_features(
    sample_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with higher grades, and their strength floors."""
    mean, stddev, min_grade = sample_df.agg(
        F.avg("label"), F.stddev_pop("label"), F.min("label")
    ).first()
    if not stddev:
        return np.zeros(0, np.int64), np.zeros(0)
    doc_frequency = F.sum("texts")
    # Round so that floating-point summation order does not break ties between features.
    z_score = F.round(F.sum("products") / (stddev * F.sqrt(F.sum("squares"))), 6)
    is_clearly_toxic = (doc_frequency >= _PLAIN_TEXTS) & (
        F.sum("harmless") <= _PLAIN_HARMLESS_SHARE * doc_frequency
    )
    top_features = (
        sample_df.select(
            "text",
            (F.col("label") - mean).alias("excess"),
            (F.col("label") == min_grade).alias("harmless"),
        )
        .mapInArrow(
            _count_features,
            "feature long, texts long, harmless double, products double, squares double",
        )
        .groupBy("feature")
        .agg(
            doc_frequency.alias("texts"),
            z_score.alias("evidence"),
            is_clearly_toxic.alias("is_plain"),
        )
        .where(
            (F.col("texts") >= _MIN_DOC_FREQUENCY)
            & (F.col("evidence") >= _MIN_EVIDENCE)
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return (
        top_features["feature"].to_numpy(),
        _PLAIN_STRENGTH * top_features["is_plain"].to_numpy(),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate per chunk and feature: total and non-toxic text counts, sum(strength * excess) and sum(strength ** 2)."""
    for chunk in iter_row_chunks(batches, "text", _COUNT_CHUNK_BYTES):
        row_idx, features, strength = _extract_features(chunk["text"])
        feature_idx, unique_features = pd.factorize(features)
        is_non_toxic, centered_grade = (
            np.asarray(chunk[name])[row_idx] for name in ("harmless", "excess")
        )
        agg_weights = {
            "texts": None,
            "harmless": is_non_toxic,
            "products": strength * centered_grade,
            "squares": strength**2,
        }
        if len(unique_features):
            yield pa.record_batch(
                {
                    "feature": unique_features,
                    **{
                        name: np.bincount(feature_idx, agg_weights[name])
                        for name in agg_weights
                    },
                }
            )


def _fit_ordinal_regression(
    inputs: SparseFeatures, ranks: np.ndarray, n_features: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the L1-penalized likelihood.

    The optimized parameters are the square roots of the weights, the first threshold, and the logs of the
    gaps between thresholds. This keeps the weights non-negative and the thresholds ordered.
    """
    row_idx, feature_idx, strength = inputs
    n_grades = ranks.max() + 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = np.concatenate(
            [
                params[n_features : n_features + 1],
                np.exp(params[n_features + 1 :].clip(-30, 30)),
            ]
        )
        return params[:n_features] ** 2, increments

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        scores = _compute_scores(inputs, weights, len(ranks))
        bounds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        lower = bounds[ranks] - scores
        upper = bounds[ranks + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap))
        gap_factor = -np.expm1(-np.concatenate([[np.inf], increments[1:], [np.inf]]))[
            ranks
        ]
        loss = (
            np.sum(
                np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
            )
            + l1_penalty * weights.sum()
        )
        grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
        grad_weights = l1_penalty - np.bincount(
            feature_idx, (grad_lower + grad_upper)[row_idx] * strength, n_features
        )
        grad_thresholds = (
            np.bincount(ranks, grad_upper, n_grades)[:-1]
            + np.bincount(ranks, grad_lower, n_grades)[1:]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], increments[1:]]
        )
        return loss, np.concatenate(
            [2 * params[:n_features] * grad_weights, grad_increments]
        )

    cumulative_counts = counts_to_offsets(np.bincount(ranks))[1:-1]
    thresholds = np.log(cumulative_counts / (len(ranks) - cumulative_counts))
    initial_params = np.concatenate(
        [np.full(n_features, 0.5), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights, increments = unpack_params(
        minimize(objective, initial_params, _MAX_ITERATIONS)
    )
    return weights, np.cumsum(increments)
