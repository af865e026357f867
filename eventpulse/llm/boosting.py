"""Lightweight gradient-boosted trees for binary classification inside Python tasks."""

from dataclasses import dataclass

import numpy as np

from eventpulse.llm.calibration import sigmoid

_BINS = 32
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is node 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based splits."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        num_leaves = 1 << depth
        model = cls(
            *(np.zeros((num_trees, num_leaves), dtype) for dtype in (int, float, float))
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for num_nodes in 1 << np.arange(depth):
                features, bins = _find_best_splits(
                    binned, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes : 2 * num_nodes] = features
                model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    features, bins
                ]
                nodes = 2 * nodes + (
                    binned[np.arange(len(samples)), features[nodes]] > bins[nodes]
                )
            leaf_hessians = np.bincount(nodes, hessians, num_leaves) + _L2
            model.leaves[tree] = (
                learning_rate
                * np.bincount(nodes, residuals, num_leaves)
                / leaf_hessians
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each sample."""
        trees = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(trees)), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - num_leaves].sum(axis=1)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = binned.shape[1]
    flat_bins = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + binned
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(values, num_features), num_nodes * num_features * _BINS
        )
        left = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (
        compute_split_sums(residuals) ** 2 / (compute_split_sums(hessians) + _L2)
    ).sum(axis=0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
