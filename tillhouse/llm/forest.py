"""Union-find over the rows of one tile, so that a tile emits one edge per row instead of every matching pair."""

import numpy as np


class UnionFind:
    """Vectorised union-find. ``roots[i]`` is the minimum row index in the connected component of row ``i``."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of ``left[i]`` and ``right[i]`` for each ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed
