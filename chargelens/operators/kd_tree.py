"""The NumPy searches that run inside the tasks of the spatial operators.

Points are arrays with one row per axis, and all distances are squared. Many probes go down the
tree together, level by level, so no Python code runs per point.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chargelens.operators.union_find import find_component_roots

Pairs = tuple[np.ndarray, np.ndarray]

_LEAF_SIZE = 8
PROBES_PER_STEP = 4096


def to_coordinate_array(
    rows: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    """Arrow columns as an array with one row per axis."""
    return np.stack([rows[axis].to_numpy() for axis in axes])


class _TreeLevel(NamedTuple):
    """Per node: the corners of its points' box, and the axis and point at which it is halved."""

    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    middle: np.ndarray
    middle_number: np.ndarray

    def distances(self, positions: np.ndarray, node: np.ndarray) -> Pairs:
        """From each position to its node's box, and to its node's middle point."""
        closest = positions.clip(
            self.low.take(node, axis=1), self.high.take(node, axis=1)
        )
        return _squared_distance(positions, closest), _squared_distance(
            positions, self.middle.take(node, axis=1)
        )


class KdTree:
    """Points halved along their widest axis again and again. Node n has parts 2n and 2n + 1."""

    def __init__(self, points: np.ndarray):
        count = points.shape[1]
        self.depth = ((count - 1) // _LEAF_SIZE).bit_length()
        self._points = points
        self._levels: list[_TreeLevel] = []
        # Some points are repeated, so that all nodes of a level are equally large.
        members = np.resize(np.arange(count), count + -count % 2**self.depth)
        for level in range(self.depth + 1):
            members = members.reshape(2**level, -1)
            inside = points.take(members, axis=1)
            half = members.shape[1] // 2
            low, high = inside.min(axis=2), inside.max(axis=2)
            axis = (high - low).argmax(axis=0)
            halves = inside[axis, np.arange(2**level)].argpartition(half, axis=1)
            members = np.take_along_axis(members, halves, axis=1)
            middle = members[:, half].copy()
            self._levels.append(
                _TreeLevel(low, high, axis, points.take(middle, axis=1), middle)
            )
        self._leaf_members = members
        self._leaf_points = points.take(members, axis=1)

    def node_of(self, points: np.ndarray, depth: int) -> np.ndarray:
        """The node at `depth` on whose side of every cut each point lies."""
        each = np.arange(points.shape[1])
        node = np.zeros_like(each)
        for level in self._levels[:depth]:
            axis = level.axis[node]
            node = 2 * node + (points[axis, each] >= level.middle[axis, node])
        return node

    def set_boxes(self, depth: int, low: np.ndarray, high: np.ndarray) -> None:
        """Let a tree of sampled points stand for all points, given their boxes at `depth`."""
        for level in range(depth, 0, -1):
            self._levels[level] = self._levels[level]._replace(low=low, high=high)
            low = np.minimum(low[:, ::2], low[:, 1::2])
            high = np.maximum(high[:, ::2], high[:, 1::2])

    def visits(self, probes: np.ndarray, limit: float, depth: int) -> Pairs:
        """Each probe with every node at `depth` that it has to search; its own if there is none."""
        probe, node = self._candidates(probes, limit, depth)
        (lonely,) = np.nonzero(np.bincount(probe, minlength=probes.shape[1]) == 0)
        return np.append(probe, lonely), np.append(
            node, self.node_of(probes[:, lonely], depth)
        )

    def nearest(self, probes: np.ndarray, limit: float) -> Pairs:
        """Each probe's nearest point and its distance, which exceeds `limit` if none is within."""

        def search(numbers: np.ndarray) -> Pairs:
            some = probes.take(numbers, axis=1)
            probe, leaf = self._candidates(some, limit, self.depth)
            distances = self._leaf_distances(some.take(probe, axis=1), leaf)
            point = np.zeros_like(numbers)
            least = np.full(len(numbers), np.inf)
            best_in_leaf = distances.min(axis=1)
            np.minimum.at(least, probe, best_in_leaf)
            wins = best_in_leaf == least[probe]
            point[probe[wins]] = self._leaf_members[
                leaf[wins], distances[wins].argmin(axis=1)
            ]
            return point, least

        return _search_in_batches(search, probes.shape[1])

    def links(self, limit: float) -> Pairs:
        """A few pairs of the tree's own points that connect just what hops within `limit` do.

        The points of a node no wider than that are all linked, so one link into it does for all.
        Each step takes neighbouring points and boils their links down to about one per point.
        """
        points = self._points
        by_leaf = self._leaf_members.ravel()
        is_narrow = [
            _squared_distance(level.low, level.high) <= limit for level in self._levels
        ]

        def search(numbers: np.ndarray) -> Pairs:
            probe = by_leaf[numbers]
            node = np.zeros_like(numbers)
            found = []
            for level, narrow in zip(self._levels[1:], is_narrow[1:]):
                probe, node = _expand_to_children(probe, node)
                to_box, to_middle = level.distances(points.take(probe, axis=1), node)
                linked = narrow[node] & (to_middle <= limit)
                found.append((probe[linked], level.middle_number[node[linked]]))
                undecided = (to_box <= limit) & ~linked
                probe, node = probe[undecided], node[undecided]
            pair, slot = np.nonzero(
                self._leaf_distances(points.take(probe, axis=1), node) <= limit
            )
            found.append((probe[pair], self._leaf_members[node[pair], slot]))
            return find_component_roots(*_concat_pairs(found))

        return _search_in_batches(search, len(by_leaf))

    def _candidates(self, probes: np.ndarray, limit: float, depth: int) -> Pairs:
        """Pairs of a probe and a node at `depth` that may hold its nearest point within `limit`."""
        probe = np.arange(probes.shape[1])
        node = np.zeros_like(probe)
        at_home = self._leaf_distances(probes, self.node_of(probes, self.depth))
        bound = np.minimum(at_home.min(axis=1), limit)
        for level in self._levels[1 : depth + 1]:
            probe, node = _expand_to_children(probe, node)
            to_box, to_middle = level.distances(probes.take(probe, axis=1), node)
            np.minimum.at(bound, probe, to_middle)
            may_win = to_box <= bound[probe]
            probe, node = probe[may_win], node[may_win]
        return probe, node

    def _leaf_distances(self, probes: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return _squared_distance(
            probes[:, :, None], self._leaf_points.take(leaf, axis=1)
        )


def _squared_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return sum((a - b) ** 2 for a, b in zip(one, other))


def _expand_to_children(probe: np.ndarray, node: np.ndarray) -> Pairs:
    return np.tile(probe, 2), np.append(2 * node, 2 * node + 1)


def _search_in_batches(search: Callable[[np.ndarray], Pairs], probes: int) -> Pairs:
    """Search for a few thousand probes at a time, which keeps the working arrays small."""
    steps = np.array_split(np.arange(probes), 1 + probes // PROBES_PER_STEP)
    return _concat_pairs([search(numbers) for numbers in steps])


def _concat_pairs(parts: Sequence[Pairs]) -> Pairs:
    firsts, seconds = zip(*parts)
    return np.concatenate(firsts), np.concatenate(seconds)
