"""Small gradient-boosted trees for a few integer features, fitted in one process."""

from __future__ import annotations

import numpy as np

_DEPTH = 3
_TREES = 60
_RATE = 0.3


class BoostedTrees:
    """Logistic boosting over features of 0 to 255; fit on some thousand rows, score any number."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.base = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self.trees: list[list[tuple[int, int, float]]] = []
        margin = np.full(len(labels), self.base)
        for _ in range(_TREES):
            p = 1 / (1 + np.exp(-margin))
            tree, step = self._tree(features, labels - p, p * (1 - p))
            self.trees.append(tree)
            margin += step

    @staticmethod
    def _tree(features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[list, np.ndarray]:
        """Nodes in heap order: (feature, highest value that goes left, value of the node)."""
        at = np.zeros(len(gradient), np.int64)
        nodes = [(0, 255, 0.0)] * (2 ** (_DEPTH + 1) - 1)
        for node in range(len(nodes)):
            here = np.flatnonzero(at == node)
            g, h = gradient[here], hessian[here]
            nodes[node] = (0, 255, _RATE * g.sum() / (h.sum() + 1))
            if node >= 2 ** _DEPTH - 1 or len(here) < 10:
                continue
            best = g.sum() ** 2 / (h.sum() + 1) + 1e-6
            for f in range(features.shape[1]):
                gl, hl = (np.cumsum(np.bincount(features[here, f], x, 256)) for x in (g, h))
                gain = gl ** 2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1)
                cut = int(np.argmax(gain))
                if gain[cut] > best:
                    best, nodes[node] = gain[cut], (f, cut, nodes[node][2])
            f, cut, _ = nodes[node]
            if cut < 255:
                at[here] = np.where(features[here, f] <= cut, 2 * node + 1, 2 * node + 2)
        return nodes, np.array([v for _, _, v in nodes])[at]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        margin = np.full(len(features), self.base)
        for tree in self.trees:
            f, cut, value = (np.array(x) for x in zip(*tree, strict=True))
            at = np.zeros(len(features), np.int64)
            for _ in range(_DEPTH):
                split = cut[at] < 255
                right = features[np.arange(len(at)), f[at]] > cut[at]
                at = np.where(split, 2 * at + 1 + right, at)
            margin += value[at]
        return 1 / (1 + np.exp(-margin))
