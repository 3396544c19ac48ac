"""Fewer links with the same connected groups, for use inside tasks."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same connected groups: each node to the smallest node of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, root):
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]
        root = after
