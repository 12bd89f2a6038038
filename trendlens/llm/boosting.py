"""Gradient-boosted oblivious trees for binary classification that compile to a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ObliviousTree:
    """A decision tree with one shared split per level, whose outcomes form the leaf index bits."""

    tests: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_ids = np.zeros(len(features), np.int64)
        for level, (feature, threshold) in enumerate(self.tests):
            leaf_ids += (features[:, feature] > threshold) << level
        return np.array(self.leaves)[leaf_ids]

    def sql(self, features_col: str) -> str:
        """Return the Spark SQL equivalent of ``predict`` over the integer array ``features_col``."""
        bit_exprs = [
            f"if({features_col}[{feature}] > {threshold}, {1 << level}, 0)"
            for level, (feature, threshold) in enumerate(self.tests)
        ]
        return f"array({', '.join(f'{leaf}D' for leaf in self.leaves)})[{' + '.join(bit_exprs)}]"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.5,
) -> list[ObliviousTree]:
    """Fit trees to the logistic loss with Newton steps. Their summed predictions are log-odds."""
    binned_features = [np.unique(column, return_inverse=True) for column in features.T]
    margins, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _fit_tree(
                binned_features,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        margins += ensemble[-1].predict(features)
    return ensemble


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept mapping held-out margins to log-odds (Platt, 1999)."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefs)
        # Weak L2 regularization toward the identity mapping prevents overfitting on small samples.
        gradient = design_matrix.T @ (probs - targets) + coefs - (1, 0)
        coefs -= np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2),
            gradient,
        )
    return float(coefs[0]), float(coefs[1])


def _fit_tree(
    binned_features: list,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
):
    leaf_ids, splits = np.zeros(len(residuals), np.int64), []
    for level in range(depth):
        candidates = []
        for feature, (values, bin_ids) in enumerate(binned_features):
            hist_indices, hist_size = (
                leaf_ids * len(values) + bin_ids,
                len(values) << level,
            )
            resid_sum, hess_sum = (
                np.bincount(hist_indices, weights, hist_size)
                .reshape(-1, len(values))
                .cumsum(axis=1)
                for weights in (residuals, hessians)
            )
            gains = resid_sum**2 / (hess_sum + 1) + (
                resid_sum[:, -1:] - resid_sum
            ) ** 2 / (hess_sum[:, -1:] - hess_sum + 1)
            gains = gains.sum(axis=0)
            candidates.append((gains.max(), feature, gains.argmax()))
        _, feature, split_bin = max(candidates)
        values, bin_ids = binned_features[feature]
        splits.append((feature, int(values[split_bin])))
        leaf_ids += (bin_ids > split_bin) << level
    resid_sum, hess_sum = (
        np.bincount(leaf_ids, weights, 1 << depth) for weights in (residuals, hessians)
    )
    return ObliviousTree(
        tuple(splits),
        tuple((learning_rate * resid_sum / (hess_sum + 1)).round(4).tolist()),
    )
