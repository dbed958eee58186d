"""Training utilities shared by both classifiers: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most ``max_examples`` labelled documents, sampled by doc_id hash.

    Null ids and labels are dropped, and null text is treated as empty. Duplicate doc_ids resolve to their
    maximum label and maximum text. Only the sampled ids are broadcast, which avoids shuffling the corpus.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    ordered_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    examples_df = texts_df.join(
        F.broadcast(ordered_labels_df.limit(max_examples)), "doc_id"
    )
    return examples_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS (Nocedal, 1980), starting at ``params``. ``objective`` returns (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while step_size >= _MIN_STEP_SIZE:
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
        else:
            break
        param_delta = step_size * direction
        grad_delta = next_gradient - gradient
        improvement = loss - next_loss
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        else:
            history.clear()
        params = params + param_delta
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append((param_delta @ gradient) / (param_delta @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    gradient = gradient * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + param_delta * (
            alpha - (grad_delta @ gradient) / (param_delta @ grad_delta)
        )
    return gradient
