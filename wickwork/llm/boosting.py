"""Gradient-boosted symmetric trees for binary classification, fitted on a bounded sample and applied on executors."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of symmetric (oblivious) trees. Each level has one split, which sets one bit of the leaf index."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        y: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
        l2: float = 1,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding.

        Rows with the same bins and label are deduplicated into one weighted row.
        """
        edges = np.array([_compute_bin_edges(column) for column in X.T])
        bins = np.transpose(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, X.T)
            ]
        )
        row_keys = np.c_[bins, y].astype(np.uint8, order="C").view(f"V{len(edges) + 1}")
        _, unique_idx, weights = np.unique(
            row_keys, return_index=True, return_counts=True
        )
        X, y, bins = (
            X[unique_idx],
            y[unique_idx],
            bins[unique_idx] + np.arange(len(edges)) * NUM_BINS,
        )
        margins, fitted_trees = np.zeros(len(X)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = weights * (y - probs), weights * probs * (1 - probs)
            leaf, splits = np.zeros(len(X), np.int64), []
            for level in range(depth):
                idx = (bins + leaf[:, None] * edges.size).ravel()
                sums = (
                    np.bincount(idx, np.repeat(x, len(edges)), edges.size << level)
                    for x in (residuals, hessians)
                )
                cum_resid, cum_hess = (
                    histogram.reshape(-1, *edges.shape).cumsum(2) for histogram in sums
                )
                right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
                    cum_hess[..., -1:] - cum_hess + l2
                )
                feature, split_bin = np.unravel_index(
                    (cum_resid**2 / (cum_hess + l2) + right_gain).sum(0).argmax(),
                    edges.shape,
                )
                splits.append((feature, edges[feature, split_bin]))
                leaf |= (X[:, feature] > edges[feature, split_bin]) << level
            leaf_values = (
                learning_rate
                * np.bincount(leaf, residuals, 1 << depth)
                / (np.bincount(leaf, hessians, 1 << depth) + l2)
            )
            margins += leaf_values[leaf]
            fitted_trees.append((*zip(*splits), leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each row."""
        leaf = (X[:, self.features] > self.thresholds) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log odds."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.c_[margins, np.ones(len(margins))]
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` ascending upper edges: distinct values for a low-cardinality column, otherwise quantiles."""
    values = np.unique(column)
    if len(values) >= NUM_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, NUM_BINS - 1), method="lower")
        )
    return np.r_[values, np.full(NUM_BINS - len(values), np.inf)]
