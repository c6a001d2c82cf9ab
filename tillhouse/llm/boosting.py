"""Histogram-based gradient-boosted trees for binary classification, stored and traversed as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128
# L2 regularization on leaf values, and the minimum gain required to split a node.
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an
    infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, using a vectorized level-wise traversal of all trees."""
        rows, trees = np.ogrid[: len(samples), : len(self.leaves)]
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(self.leaves)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> Forest:
    """Fit the ensemble by Newton boosting on the logistic loss, randomly sampling half the features per tree.

    An empty training set yields a probability of 0.5 everywhere. With a single class, all predictions favor it.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    forest = Forest(
        prior,
        np.zeros(split_shape, np.intp),
        np.full(split_shape, np.inf),
        np.zeros((trees, 2**depth)),
    )
    if not len(labels):
        return forest
    bins = np.column_stack([_bin_feature(column) for column in samples.T])
    margins = np.full(len(labels), prior)
    rng = np.random.default_rng(seed)
    for tree in range(trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        candidates = rng.permutation(samples.shape[1])[: (samples.shape[1] + 1) // 2]
        positions = np.zeros(len(labels), np.intp)
        for level in range(depth):
            goes_right = np.zeros(len(labels), bool)
            for position, best_idx, split_bin in _find_best_splits(
                bins[:, candidates], positions, 2**level, gradients, hessians
            ):
                feature = candidates[best_idx]
                in_node = positions == position
                node = 2**level - 1 + position
                in_right = in_node & (bins[:, feature] > split_bin)
                left_max = samples[in_node & ~in_right, feature].max()
                right_min = samples[in_right, feature].min()
                forest.features[tree, node], forest.thresholds[tree, node] = (
                    feature,
                    (left_max + right_min) / 2,
                )
                goes_right |= in_right
            positions = 2 * positions + goes_right
        grad_sum, hess_sum = (
            np.bincount(positions, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += forest.leaves[tree, positions]
    return forest


def _bin_feature(column: np.ndarray) -> np.ndarray:
    """Bin a feature using half quantile edges and half uniform edges, so that gaps between classes get edges too."""
    steps = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)[1:]
    edges = np.union1d(
        np.quantile(column, steps), column.min() + steps * np.ptp(column)
    )
    return edges.searchsorted(column).astype(np.uint8)


def _find_best_splits(
    bins: np.ndarray,
    positions: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Return (position in level, feature index, last left bin) for each node whose best gain exceeds `_MIN_GAIN`."""
    shape = (num_nodes, bins.shape[1], _NUM_BINS)
    histogram_indices = (
        (positions[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()
    left_grad, left_hess = (
        np.bincount(histogram_indices, weights.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + _L2_PENALTY)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + _L2_PENALTY)
        - total_grad**2 / (total_hess + _L2_PENALTY)
    ).reshape(num_nodes, -1)
    best = gains.argmax(axis=1)
    return [
        (position, *divmod(best[position], _NUM_BINS))
        for position in np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
