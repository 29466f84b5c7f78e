"""Connected components inside one comparison task, as few edges instead of all linked pairs."""

from __future__ import annotations

import numpy as np


class LocalComponents:
    """Union of numbered nodes; at most one edge per node leaves the task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the nodes ``left[k]`` and ``right[k]``."""
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Nodes that are not the first of their component, and those first nodes."""
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return child, self.root[child]
