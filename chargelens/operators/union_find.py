"""NumPy union-find for connected components of graphs that fit in a single task."""

import numpy as np


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges `a`-`b` and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.append(a, b), return_inverse=True)
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]
