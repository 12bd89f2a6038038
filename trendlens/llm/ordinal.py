"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

All classes share one weight vector. The probability that a label exceeds class k is
``sigmoid(score - thresholds[k])``, where the thresholds are increasing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from trendlens.llm.boosting import sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood weights and thresholds under a ridge ``penalty``.

    ``labels`` holds each row's class index. Indices must be contiguous from 0 and cover at least
    two classes.
    """
    rows, columns, values, n_features = features
    n_thresholds = int(labels.max())
    # Centre the columns to decouple thresholds from weights; do it implicitly to preserve sparsity.
    means = np.bincount(columns, values, n_features) / len(labels)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = (
            np.bincount(rows, values * weights.take(columns), len(labels))
            - means @ weights
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = sigmoid(cutpoints[labels + 1] - scores)
        lower = sigmoid(cutpoints[labels] - scores)
        likelihood = np.maximum(upper - lower, 1e-15)
        upper_term = upper * (1 - upper) / likelihood
        lower_term = lower * (1 - lower) / likelihood
        score_grad = upper_term - lower_term
        weight_grad = np.bincount(columns, values * score_grad.take(rows), n_features)
        weight_grad = weight_grad - means * score_grad.sum() + penalty * weights
        threshold_grad = (
            np.bincount(labels, lower_term)[1:] - np.bincount(labels, upper_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = penalty * weights @ weights / 2 - np.log(likelihood).sum()
        return loss, np.concatenate([weight_grad, gap_grad])

    weights, thresholds = unpack_params(
        _minimize_lbfgs(loss_and_grad, np.zeros(n_features + n_thresholds))
    )
    return weights, thresholds + means @ weights


def _minimize_lbfgs(
    loss_and_grad: Callable, params: np.ndarray, max_iter: int = 200
) -> np.ndarray:
    """Minimise a loss using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=12)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(grad, history)
        direction /= max(1, np.abs(direction).max())
        for _ in range(40):
            next_loss, next_grad = loss_and_grad(params + direction)
            if next_loss <= loss + 1e-4 * grad @ direction:
                break
            direction /= 2
        if loss - next_loss <= 1e-6 * (1 + abs(loss)):
            break
        if direction @ (next_grad - grad) > 0:
            history.append((direction, next_grad - grad))
        params = params + direction
        loss = next_loss
        grad = next_grad
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
