"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are scored as anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in heap order, one per array row. Unsplit nodes route all samples left."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        is_inlier: np.ndarray,
        n_trees: int = 200,
        max_samples: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on a sample of up to ``max_samples`` rows. Features must have comparable scales.

        Split features are chosen in proportion to their range, so near-constant features are rarely used
        (Guha et al., "Robust Random Cut Forest", 2016). Splitting stops once a node has at most one inlier,
        because clustered anomalies would otherwise inflate each other's path lengths.
        """
        rng = np.random.default_rng(seed)
        max_depth = (max_samples - 1).bit_length()
        features = np.zeros((n_trees, 1 << max_depth), np.int64)
        thresholds = np.full((n_trees, 1 << max_depth), np.inf)
        path_lengths = np.zeros((n_trees, 1 << max_depth))
        for tree in range(n_trees):
            stack = [
                (
                    1,
                    0,
                    rng.choice(len(rows), min(max_samples, len(rows)), replace=False),
                )
            ]
            while stack:
                node, depth, indices = stack.pop()
                n_inliers = int(is_inlier[indices].sum())
                if (
                    depth == max_depth
                    or n_inliers <= 1
                    or not (ranges := np.ptp(rows[indices], axis=0)).any()
                ):
                    path_lengths[
                        tree, (node << max_depth - depth) - (1 << max_depth)
                    ] = depth + _average_path_length(n_inliers)
                    continue
                features[tree, node] = np.searchsorted(
                    ranges.cumsum(), rng.uniform(0, ranges.sum()), "right"
                )
                values = rows[indices, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, indices[~right_mask]),
                    (2 * node + 1, depth + 1, indices[right_mask]),
                ]
        return cls(
            features,
            thresholds,
            path_lengths,
            _average_path_length(max(2, min(max_samples, len(rows)))),
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] per row: at most 0.5 for average or longer paths, near 1 for short ones."""
        n_trees, n_leaves = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(rows))[:, None]
        nodes = np.ones((len(rows), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                rows[row, self.features[tree, nodes]] > self.thresholds[tree, nodes]
            )
        return np.exp2(
            -self.path_lengths[tree, nodes - n_leaves].mean(axis=1) / self.usual_length
        )


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    return (
        2 * (np.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else float(n_rows == 2)
    )
