"""Gradient-boosted binary classifier (Friedman 2001), trained on a bounded sample and scored as a column expression."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.llm.expressions import nested_literal

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> tuple[dict, np.ndarray]:
    """Fit a complete binary tree level by level from histograms. Return the tree and its prediction for each row."""
    num_rows, num_features = bins.shape
    node = np.zeros(num_rows, np.int64)
    tree = {"features": [], "cuts": []}
    for level in range(depth):
        histogram_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(
                histogram_indices,
                np.repeat(values, num_features),
                2**level * num_features * _NUM_BINS,
            )
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + _L2_REGULARIZATION)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION
        )
        split_feature, split_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        tree["features"] += split_feature.tolist()
        tree["cuts"] += thresholds[split_feature, split_bin].tolist()
        node = 2 * node + (
            bins[np.arange(num_rows), split_feature[node]] > split_bin[node]
        )
    leaves = (
        -learning_rate
        * np.bincount(node, gradients, 2**depth)
        / (np.bincount(node, hessians, 2**depth) + _L2_REGULARIZATION)
    )
    return tree | {"leaves": leaves.tolist()}, leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete trees of equal ``depth``, stored in level order. ``scale`` and ``shift`` calibrate the margin."""

    trees: list[dict]
    depth: int
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimize the logistic loss with Newton steps, using up to 32 candidate split thresholds per feature."""
        quantiles = np.linspace(0, 1, _NUM_BINS)
        thresholds = np.array(
            [
                np.quantile(np.unique(values), quantiles, method="lower")
                for values in features.T
            ]
        )
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, values)
                for bin_edges, values in zip(thresholds, features.T)
            ]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = _sigmoid(margins)
            tree, margin_update = _fit_tree(
                bins,
                thresholds,
                probs - labels,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
            trees.append(tree)
            margins += margin_update
        return cls(trees, depth)

    def _margins(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[row_indices, np.take(tree["features"], node)]
                        > np.take(tree["cuts"], node)
                    )
                )
            margins += np.take(tree["leaves"], node - len(tree["cuts"]))
        return margins

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out rows with Platt scaling (Platt 1999)."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, scale=float(weights[0]), shift=float(weights[1]))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        return _sigmoid(self.scale * self._margins(features) + self.shift)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column, which should be cheap to re-evaluate."""

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["cuts"][node]).cast(
                        "int"
                    )
                )

            node = F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), descend
            )
            return tree["leaves"][node - (2**self.depth - 1)]

        margin = F.aggregate(
            nested_literal(self.trees, _TREES_SCHEMA),
            F.lit(0.0),
            lambda acc, tree: acc + get_leaf_value(tree),
        )
        return 1 / (1 + F.exp(-self.scale * margin - self.shift))
