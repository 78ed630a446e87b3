"""Calibrated logistic regression on a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.batches import group_sums
from slotlake.llm.columns import WORD_PATTERN
from slotlake.session import checkpoint

NUM_FOLDS = 3


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, each with a ``label`` and a sort ``key``.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). Ids are sampled by hash, and
    each contributes one text. Null labels and texts without words are excluded; conflicting labels
    are averaged.
    """
    sampled_labels = checkpoint(
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.col("text").rlike(WORD_PATTERN))
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .withColumn("key", F.xxhash64("text"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "key")
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A row-major sparse matrix with ``width`` columns and ``counts[i]`` entries in row ``i``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseMatrix:
        """Convert a dense matrix, storing every entry including zeros."""
        n_rows, n_cols = matrix.shape
        return cls(
            np.tile(np.arange(n_cols), n_rows),
            matrix.ravel(),
            np.full(n_rows, n_cols),
            n_cols,
        )

    def where(self, row_mask: np.ndarray) -> SparseMatrix:
        """Return the rows for which ``row_mask`` is true."""
        entry_mask = np.repeat(row_mask, self.counts)
        return SparseMatrix(
            self.columns[entry_mask],
            self.values[entry_mask],
            self.counts[row_mask],
            self.width,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        products = weights.astype(self.values.dtype).take(self.columns)
        products *= self.values
        return group_sums(products, self.counts)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, with rows weighted by ``row_weights``."""
        products = np.repeat(row_weights.astype(self.values.dtype), self.counts)
        products *= self.values
        sums = np.zeros(self.width, self.values.dtype)
        np.add.at(sums, self.columns, products)
        return sums.astype(np.float64)


@dataclass(frozen=True)
class LinearModel:
    """A model where ``features @ weights + bias`` is the calibrated log-odds of high quality.

    ``base_rate`` is the fraction of positive examples, which is the prior those odds assume.
    """

    weights: np.ndarray
    bias: float
    base_rate: float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_calibrated(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Average the models from three folds and apply Platt scaling fitted on out-of-fold scores.

    With fewer than two examples of either class, a model cannot be both trained and validated.
    Every document then gets the smoothed positive rate, which is 0.5 if there are no examples.
    """
    is_positive = labels >= 0.5
    n_pos = int(is_positive.sum())
    n_neg = int((~is_positive).sum())
    base_rate = (n_pos + 1) / (n_pos + n_neg + 2)
    if min(n_pos, n_neg) < 2:
        return LinearModel(
            np.zeros(features.width),
            float(np.log((n_pos + 1) / (n_neg + 1))),
            base_rate,
        )

    folds = np.argsort(np.argsort(is_positive, kind="stable")) % NUM_FOLDS
    scores = np.zeros(len(labels))
    mean_params = np.zeros(features.width + 1)
    for fold in range(NUM_FOLDS):
        params = _fit_logistic_regression(
            features.where(folds != fold), labels[folds != fold], penalty
        )
        scores[folds == fold] = (
            features.where(folds == fold).times(params[:-1]) + params[-1]
        )
        mean_params += params / NUM_FOLDS

    smoothed_labels = labels * (n_pos + 1) / (n_pos + 2) + (1 - labels) / (n_neg + 2)
    slope, intercept = _fit_logistic_regression(
        SparseMatrix.of(scores[:, None]), smoothed_labels, penalty=1e-6
    )
    return LinearModel(
        slope * mean_params[:-1], float(slope * mean_params[-1] + intercept), base_rate
    )


def _fit_logistic_regression(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize log loss with an L2 penalty on the weights; return the weights, then the bias."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        scores = features.times(weights) + params[-1]
        errors = sigmoid(scores) - labels
        loss = (
            np.sum(np.logaddexp(0, scores) - labels * scores)
            + penalty * _dot(weights) / 2
        )
        return loss, np.append(
            features.column_sums(errors) + penalty * weights, errors.sum()
        )

    return _minimize_lbfgs(loss_and_gradient, np.zeros(features.width + 1))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a smooth convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        if -_dot(step, gradient) <= tolerance:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        grad_diff = trial[1] - gradient
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, last_grad_diff, last_curvature = history[-1]
    direction *= last_curvature / _dot(last_grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray | None = None) -> float:
    """Compute a dot product whose rounding does not depend on the number of threads."""
    return float(np.einsum("i,i", left, left if right is None else right))
