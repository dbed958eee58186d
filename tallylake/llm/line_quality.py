"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score comes from its own features and those of the
adjacent lines, and transition weights model dependencies between adjacent labels. The forward-backward
algorithm computes each line's marginal probability of being good. The document score is the
length-weighted mean of these probabilities.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    Strings,
    flatten_to_numpy,
    lists,
    counts_to_offsets,
    counts_to_segment_ids,
    run_offsets,
    iter_text_chunks,
)
from tallylake.llm.staging import Staging, temp_column_name
from tallylake.llm.symbols import WordBatch
from tallylake.llm.training import sample_labelled_documents, minimize

# Byte classes whose per-line fractions are used as features: uppercase, digits, prose punctuation, other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,:;?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_LOOKUP = sum(
    (class_id + 1) * np.isin(np.arange(256), list(b))
    for class_id, b in enumerate(_BYTE_CLASSES)
).astype("u1")
_SHORT_WORD_BYTES = 3
_N_FEATURES = len(_BYTE_CLASSES) + 6

# Clipping bound: larger weights would not change the probabilities but could overflow.
_MAX_WEIGHT = 30.0
_DOCUMENTS_PER_CHAIN = 4
_MAX_ITERATIONS = 150
_SCORE_SCHEMA = "struct<score: double, line_scores: array<double>>"


class LineFeatures(NamedTuple):
    """The ``features`` and byte ``sizes`` of lines containing a word, with per-document ``offsets`` into them."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


class Posterior(NamedTuple):
    """Per-line marginals of the ``good`` label, expected counts of ``transitions``, and the log partition function."""

    good: np.ndarray
    transitions: np.ndarray
    log_total: float


@dataclass(frozen=True)
class LineModel:
    """A CRF with ``weights`` for the standardised features of the current, previous and next line, plus a bias.

    ``transitions[a, b]`` is the weight of the transition from label a to label b, where 1 means good.
    """

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``score`` and ``line_scores`` for each text."""
        scored_chunks = []
        for chunk in iter_text_chunks(texts):
            features, sizes, offsets = read_lines(chunk)
            emission_scores = (
                _add_neighbour_features(
                    (features - self.mean) / self.deviation, offsets
                )
                @ self.weights
            )
            line_scores = forward_backward(
                emission_scores, self.transitions, offsets
            ).good
            doc_idx = counts_to_segment_ids(np.diff(offsets))
            doc_scores = np.bincount(
                doc_idx, line_scores * sizes, len(chunk)
            ) / np.maximum(1, np.bincount(doc_idx, sizes, len(chunk)))
            scored_chunks.append(
                pa.StructArray.from_arrays(
                    [doc_scores, lists(offsets, line_scores)], ["score", "line_scores"]
                )
            )
        return pa.concat_arrays(scored_chunks)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    max_examples: int = 8000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF on ``labels`` (doc_id, ``label_col``), where a positive label marks a good document.

    Trains on at most ``max_examples`` whole documents with at most ``max_lines`` lines in total.
    Lines inherit their document's label. Several documents are concatenated into each chain; otherwise
    the CRF would never see a label change and could not detect a bad span in a good document.
    ``penalty`` is the L2 regularisation strength. With no training examples, every line scores 0.5.
    """
    n_lines = F.regexp_count("text", F.lit("\n")) + 1
    cumulative_lines = F.sum("n_lines").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    with Staging(docs.sparkSession) as staging:
        sample = staging.keep(
            sample_labelled_documents(docs, labels, label_col, max_examples).withColumn(
                "n_lines", n_lines
            )
        )
        candidates = sample.filter(F.col("n_lines") <= max_lines).select(
            "doc_id", cumulative_lines.alias("so_far")
        )
        training_docs = sample.join(
            F.broadcast(candidates.filter(F.col("so_far") <= max_lines)), "doc_id"
        )
        features = F.arrow_udf(_extract_feature_lists, "array<double>")("text").alias(
            "features"
        )
        examples = (
            training_docs.select("so_far", "label", features)
            .toArrow()
            .sort_by("so_far")
        )

    features = flatten_to_numpy(examples["features"]).reshape(-1, _N_FEATURES)
    if not len(features):
        return LineModel(
            np.zeros(_N_FEATURES),
            np.ones(_N_FEATURES),
            np.zeros(3 * _N_FEATURES + 1),
            np.zeros((2, 2)),
        )
    line_counts = pc.list_value_length(examples["features"]).to_numpy() // _N_FEATURES
    offsets = counts_to_offsets(line_counts)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    line_labels = np.repeat(examples["label"].to_numpy() > 0, line_counts).astype(
        np.int64
    )
    chain_offsets = np.append(offsets[:-1:_DOCUMENTS_PER_CHAIN], len(line_labels))
    inputs = _add_neighbour_features((features - mean) / std, offsets)
    return LineModel(mean, std, *_fit_crf(inputs, line_labels, chain_offsets, penalty))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, the probability that each line containing a word is good.

    Each row is scored independently on its full text, without a shuffle, so null and duplicate ids have
    no effect. Text that is null or has no words has no lines and scores 0. Empty input gives empty output.
    """
    result_col = temp_column_name("scored")
    score_udf = F.arrow_udf(
        lambda texts: model.score(texts), _SCORE_SCHEMA
    ).asNondeterministic()
    fields = {name: F.col(result_col)[name] for name in ("score", "line_scores")}
    return (
        docs.withColumn(result_col, score_udf(F.col("text").cast("string")))
        .withColumns(fields)
        .drop(result_col)
    )


def read_lines(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and extract surface features for each line. No feature depends on a vocabulary."""
    strings = Strings.of(texts)
    words = WordBatch(strings)
    line_boundaries = np.sort(
        np.concatenate([strings.offsets, np.flatnonzero(strings.data == ord("\n"))])
    )
    word_offsets = run_offsets(np.searchsorted(line_boundaries, words.starts, "right"))
    first_word_idx = word_offsets[:-1]
    last_word_idx = word_offsets[1:] - 1
    n_words = np.diff(word_offsets)
    starts = words.starts[first_word_idx]
    ends = words.starts[last_word_idx] + words.lengths[last_word_idx]
    offsets = np.searchsorted(first_word_idx, words.offsets)
    sizes = ends - starts

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word_idx, dtype=np.int64) / n_words

    byte_classes = _BYTE_CLASS_LOOKUP.take(strings.data)
    hashes = words.hashes()
    is_repeated_word = hashes == np.roll(hashes, 1)
    is_repeated_word[first_word_idx] = False
    line_keys = strings.hashes(starts, sizes) + counts_to_segment_ids(
        np.diff(offsets)
    ).view(np.uint64)
    is_duplicate_line = np.ones(len(sizes))
    is_duplicate_line[np.unique(line_keys, return_index=True)[1]] = 0
    features = [
        *(
            np.add.reduceat(byte_classes == class_id + 1, starts, dtype=np.int32)
            / sizes
            for class_id in range(len(_BYTE_CLASSES))
        ),
        np.log(n_words),
        np.log(mean_per_line(words.lengths)),
        mean_per_line(words.lengths <= _SHORT_WORD_BYTES),
        mean_per_line(is_repeated_word),
        is_duplicate_line,
        np.isin(strings.data[ends - 1], list(b".?!")),
    ]
    return LineFeatures(np.column_stack(features), sizes, offsets)


def forward_backward(
    emission_scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute the posterior of the chains delimited by ``offsets`` from the good label's ``emission_scores``."""
    lengths = np.diff(offsets)
    is_chain_start = np.zeros(len(emission_scores), bool)
    is_chain_start[offsets[:-1][lengths > 0]] = True
    # potentials[a, b, i] is the weight of label b at line i after label a. A chain's first potential
    # ignores a, so chains stay independent even though all potentials are multiplied in one sequence.
    emissions = np.stack(
        [
            np.ones(len(emission_scores)),
            np.exp(emission_scores.clip(-_MAX_WEIGHT, _MAX_WEIGHT)),
        ]
    )
    potentials = (
        np.where(
            is_chain_start,
            1.0,
            np.exp(transitions.clip(-_MAX_WEIGHT, _MAX_WEIGHT))[:, :, None],
        )
        * emissions
    )
    max_length = lengths.max(initial=0)
    forward = _prefix_products(potentials, max_length).sum(axis=0)
    suffix_weights = _prefix_products(
        potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
    ).sum(axis=0)[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=1)
    backward = np.roll(np.where(is_chain_start, 1.0, suffix_weights), -1, axis=1)

    forward_pairs = prev_forward[:, None] / prev_forward.sum(axis=0) * potentials
    pair_marginals = forward_pairs * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    good_probs = np.minimum(1.0, pair_marginals[0, 1] + pair_marginals[1, 1])
    return Posterior(
        good_probs,
        pair_marginals @ ~is_chain_start,
        np.log(forward_pairs.sum(axis=(0, 1))).sum(),
    )


def _prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Return the product of the last ``min_window`` or more 2 x 2 matrices at each position, up to a scale factor.

    The window doubles on each pass, so even a million lines take only twenty passes.
    """
    products, window = matrices.copy(), 1
    while window < min_window:
        left = products[:, :, :-window]
        right = products[:, :, window:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, window:] = combined / combined.sum(axis=(0, 1))
        window *= 2
    return products


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features and a bias term. At document boundaries, reuse the line's own."""
    line_idx = np.arange(len(features))
    doc_idx = counts_to_segment_ids(np.diff(offsets))
    prev_idx = np.maximum(line_idx - 1, offsets[doc_idx])
    next_idx = np.minimum(line_idx + 1, offsets[doc_idx + 1] - 1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    line_batches = map(read_lines, iter_text_chunks(texts))
    return pa.concat_arrays(
        [
            lists(lines.offsets * _N_FEATURES, lines.features.ravel())
            for lines in line_batches
        ]
    )


def _fit_crf(
    inputs: np.ndarray, labels: np.ndarray, chain_offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and transitions that maximise the L2-regularised conditional log-likelihood."""
    chain_ids = counts_to_segment_ids(np.diff(chain_offsets))
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[chain_ids[:-1] == chain_ids[1:]], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emission_scores = inputs @ params[:-4]
        posterior = forward_backward(
            emission_scores, params[-4:].reshape(2, 2), chain_offsets
        )
        clipped_scores = emission_scores.clip(-_MAX_WEIGHT, _MAX_WEIGHT)
        transitions = params[-4:].clip(-_MAX_WEIGHT, _MAX_WEIGHT)
        loss = (
            posterior.log_total
            - clipped_scores @ labels
            - transitions @ transition_counts
            + penalty / 2 * (params @ params)
        )
        weight_gradient = (
            (posterior.good - labels) * (clipped_scores == emission_scores)
        ) @ inputs
        return (
            loss,
            np.concatenate(
                [weight_gradient, posterior.transitions.ravel() - transition_counts]
            )
            + penalty * params,
        )

    params = minimize(
        objective, np.zeros(inputs.shape[1] + 4), _MAX_ITERATIONS, tolerance=1e-5
    )
    return params[:-4], params[-4:].reshape(2, 2)
