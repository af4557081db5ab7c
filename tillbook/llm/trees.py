"""Ensembles of shallow trees, fitted on bounded samples and small enough to serialize with every task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Splitter = Callable[[np.ndarray], tuple[int, float] | None]


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Rows above a node's threshold go right; an infinite one ends the branch."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls,
        x: np.ndarray,
        max_depth: int,
        find_split: Splitter,
        leaf_value: Callable[[np.ndarray, int], float],
    ) -> "Tree":
        """Build a tree by splitting ``x`` with ``find_split``. ``leaf_value`` receives each leaf's rows and depth."""
        n_leaves = 2**max_depth
        tree = cls(
            np.zeros(n_leaves, np.intp), np.full(n_leaves, np.inf), np.zeros(n_leaves)
        )
        stack = [(1, 0, np.arange(len(x)))]
        while stack:
            node, depth, rows = stack.pop()
            split = find_split(rows) if depth < max_depth and len(rows) > 1 else None
            if split is None:
                tree.leaves[(node << (max_depth - depth)) - n_leaves] = leaf_value(
                    rows, depth
                )
                continue
            tree.features[node], tree.cuts[node] = split
            goes_right = x[rows, split[0]] > split[1]
            stack += [
                (2 * node, depth + 1, rows[~goes_right]),
                (2 * node + 1, depth + 1, rows[goes_right]),
            ]
        return tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(x))
        node = np.ones(len(x), np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (x[rows, self.features[node]] > self.cuts[node])
        return self.leaves[node - len(self.leaves)]


@dataclass(frozen=True)
class IsolationForest:
    """Anomaly detector based on outliers being isolated by fewer random splits (Liu, Ting and Zhou, 2008)."""

    trees: list[Tree]
    usual_path: float

    @classmethod
    def fit(
        cls, x: np.ndarray, n_trees: int, rows_per_tree: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on its own subsample of ``x``, splitting on a random feature at a random threshold.

        Features are sampled in proportion to their ranges, so they should be on the same scale, as ratios are.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(x))

        def fit_tree(sample: np.ndarray) -> Tree:
            def find_split(rows: np.ndarray) -> tuple[int, float] | None:
                low = sample[rows].min(axis=0)
                high = sample[rows].max(axis=0)
                ranges = high - low
                if not ranges.any():
                    return None
                feature = rng.choice(len(ranges), p=ranges / ranges.sum())
                return feature, rng.uniform(low[feature], high[feature])

            return Tree.grow(
                sample,
                (sample_size - 1).bit_length(),
                find_split,
                lambda rows, depth: depth + _average_path_length(len(rows)),
            )

        return cls(
            [
                fit_tree(x[rng.permutation(len(x))[:sample_size]])
                for _ in range(n_trees)
            ],
            max(_average_path_length(sample_size), 1.0),
        )

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: near 1 for outliers, and 0.5 or less for inliers."""
        mean_path_length = sum(tree.predict(x) for tree in self.trees) / len(self.trees)
        return 2 ** (-mean_path_length / self.usual_path)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss and a Newton step in each leaf (Friedman, 2001)."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int = 60,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit a binary classifier on 0/1 labels. Features must be integers from 0 to 255."""
        trees, log_odds = [], np.zeros(len(x))
        for _ in range(n_trees):
            probability = sigmoid(log_odds)
            trees.append(
                _fit_newton_tree(
                    x,
                    y - probability,
                    probability * (1 - probability),
                    max_depth,
                    learning_rate,
                )
            )
            log_odds += trees[-1].predict(x)
        return cls(trees)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the probability that each row's label is 1."""
        return sigmoid(sum(tree.predict(x) for tree in self.trees))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return float(2 * np.sum(1 / np.arange(2, n_rows + 1)))


def _fit_newton_tree(
    x: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    """Fit the tree for one boosting round. Adding 1 to the Hessian sums applies an L2 penalty to the leaf values."""
    n_features = x.shape[1]
    bins = x.astype(np.intp) + 256 * np.arange(n_features)

    def find_split(rows: np.ndarray) -> tuple[int, float] | None:
        left_residual, left_hessian = (
            np.bincount(
                bins[rows].ravel(),
                np.repeat(values[rows], n_features),
                256 * n_features,
            )
            .reshape(n_features, 256)
            .cumsum(1)
            for values in (residual, hessian)
        )
        total_residual = left_residual[0, -1]
        total_hessian = left_hessian[0, -1]
        gain = left_residual**2 / (left_hessian + 1) + (
            total_residual - left_residual
        ) ** 2 / (total_hessian - left_hessian + 1)
        return (
            divmod(int(gain.argmax()), 256)
            if gain.max() > total_residual**2 / (total_hessian + 1) + 1e-6
            else None
        )

    return Tree.grow(
        x,
        max_depth,
        find_split,
        lambda rows, _: learning_rate
        * residual[rows].sum()
        / (hessian[rows].sum() + 1),
    )
