"""Anomaly scoring based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored one per array row, where node ``n`` has children ``2n`` and ``2n+1``.

    A leaf routes every point left, so all traversals reach the bottom level, where
    ``path_lengths`` stores the actual path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    height: int
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random sample of up to ``max_samples`` points."""
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(points))
        height = max(n_samples - 1, 1).bit_length()
        shape = n_trees, 2 << height
        forest = cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros(shape),
            height,
            _average_path_length(n_samples),
        )
        for tree in range(n_trees):
            forest._split(
                tree, 1, points[rng.choice(len(points), n_samples, replace=False)], rng
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: higher for shorter paths, 0.5 for an average path."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(self.height):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += path_lengths[nodes]
        return 2 ** (-total_length / len(self.cuts) / self.usual_length)

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        varying_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(varying_features):
            self.path_lengths[tree, node << self.height - depth] = (
                depth + _average_path_length(len(points))
            )
            return
        feature = self.features[tree, node] = rng.choice(varying_features)
        values = points[:, feature]
        threshold = self.cuts[tree, node] = rng.uniform(values.min(), values.max())
        self._split(tree, 2 * node, points[values <= threshold], rng)
        self._split(tree, 2 * node + 1, points[values > threshold], rng)


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    return 2 * sum(1 / k for k in range(2, n_samples + 1))
