"""Validate per-task k-d tree searches against brute force, on lattices with ties and duplicates."""

import numpy as np
import pytest

from chargelens.operators import kd_tree, union_find
from chargelens.operators.kd_tree import KdTree
from tests.graphs import find_connected_components

pytestmark = [
    pytest.mark.parametrize("count", [1, 2, 9, 100, 700]),
    pytest.mark.parametrize("side", [1, 4, 30]),
]
LIMIT = 9.0


def generate_lattice_points(count, side, seed):
    return np.random.default_rng(seed).integers(side, size=(3, count)).astype(float)


def pairwise_squared_distances(queries, points):
    return ((queries[:, :, None] - points[:, None]) ** 2).sum(axis=0)


def test_finds_nearest_neighbour_within_inclusive_limit(count, side):
    points = generate_lattice_points(count, side, 1)
    queries = generate_lattice_points(5000, side + 4, 2)
    squared_distances = pairwise_squared_distances(queries, points)
    expected = squared_distances.min(axis=1)
    in_range = expected <= LIMIT

    nearest_indices, actual = KdTree(points).nearest(queries, LIMIT)

    assert (actual[in_range] == expected[in_range]).all() and (
        actual[~in_range] > LIMIT
    ).all()
    assert (
        squared_distances[in_range, nearest_indices[in_range]] == expected[in_range]
    ).all()


def test_links_yield_same_components_as_brute_force(count, side, monkeypatch):
    monkeypatch.setattr(kd_tree, "PROBES_PER_STEP", 50)
    points = generate_lattice_points(count, side, 3)
    pairs = np.argwhere(pairwise_squared_distances(points, points) <= LIMIT).tolist()

    nodes, roots = union_find.find_component_roots(*KdTree(points).links(LIMIT))

    assert dict(zip(nodes, roots)) == find_connected_components(map(tuple, pairs))


def test_dense_cluster_yields_at_most_two_links_per_point(count, side):
    cluster = generate_lattice_points(count, side, 4) / side
    assert len(KdTree(cluster).links(LIMIT)[0]) <= 2 * count
