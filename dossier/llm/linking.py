"""Links between rows of one task, reduced to what joins their groups."""

from __future__ import annotations

import numpy as np


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node of the links (a, b) to the smallest node that it reaches.

    The result joins the same groups with fewer links than there are nodes, however many came in.
    """
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        lowered = root.copy()
        for end in (a, b):
            np.minimum.at(lowered, root[end], low)
        while True:
            further = lowered[lowered]
            if np.array_equal(further, lowered):
                break
            lowered = further
        if np.array_equal(lowered, root):
            break
        root = lowered
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]
