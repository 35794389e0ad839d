"""In-memory union-find used as a reference for the distributed graph operators."""

from collections.abc import Iterable


def find_connected_components[T](edges: Iterable[tuple[T, T]]) -> dict[T, T]:
    """Map each node in `edges` to the smallest node in its connected component."""
    parent: dict[T, T] = {}

    def find_root(node: T) -> T:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in list(parent)}
