"""A per-shard Vamana graph (Subramanya et al., "DiskANN", 2019) for maximum inner product search.

A greedy search finds candidate neighbours for each new point. A candidate is pruned if an already
selected neighbour is much closer to it in direction, which keeps the edges diverse. Inserts and
queries run in vectorized batches. All node lists are padded with -1.
"""

import numpy as np

from chargelens.llm.arrays import (
    concat_ranges,
    sizes_to_row_indices,
    runs,
    sort_with_indices,
)

ENTRY_NODES = 32
# Budget for the number of searches per batch times the vector dimension.
_BATCH_COMPONENTS = 1 << 15
_MAX_BATCH_SIZE = 512
# A beam entry packs the negated score, node id and expanded flag, so the best entries sort first.
_EMPTY = np.iinfo(np.int64).max


def _batch_size(points: np.ndarray) -> int:
    return max(1, min(_MAX_BATCH_SIZE, _BATCH_COMPONENTS // points.shape[1]))


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.matmul(points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, -1, (entries & 0xFFFFFFFF) >> 1)


def _beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Search the first `len(links)` points for each query's top `beam_width` nodes, best first."""
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY)
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(min(ENTRY_NODES, len(links))), (len(queries), 1))
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        score_bits = (-_inner_products(points, candidates, queries[active])).view(
            np.int32
        )
        sort_keys = (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
        entries = np.where(is_new, sort_keys << 32 | candidates << 1, _EMPTY)
        merged = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]

        best_unexpanded = np.arange(len(active)), (merged & 1).argmin(axis=1)
        next_entries = merged[best_unexpanded]
        merged[best_unexpanded] |= 1
        beams[active] = merged
        has_unexpanded = next_entries & 1 == 0
        active = active[has_unexpanded]
        candidates = links[_decode_node_ids(next_entries[has_unexpanded])]
    return _decode_node_ids(beams)


def search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's approximate top `beam_width` nodes by inner product, best first."""
    points, queries, batch_size = (
        _scale_vectors(vectors),
        _directions(queries),
        _batch_size(vectors),
    )
    batches = (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )
    return np.vstack(
        [_beam_search(points, links, batch, beam_width) for batch in batches]
    )


class _GraphBuilder:
    def __init__(self, vectors: np.ndarray, degree: int, relaxation: float):
        self._points = _scale_vectors(vectors)
        self._directions = _directions(vectors)
        self._degree = degree
        self._relaxation = relaxation
        # Reserve capacity beyond the degree for reverse edges, so pruning runs less often.
        self.links = np.full((len(vectors), degree + degree // 2), -1)

    def insert(self, nodes: np.ndarray, beam_width: int) -> None:
        candidates = _beam_search(
            self._points, self.links[: nodes[0]], self._directions[nodes], beam_width
        )
        self._prune(nodes, candidates)
        self._link_back(nodes)

    def _link_back(self, nodes: np.ndarray) -> None:
        source_rows, columns = np.nonzero(self.links[nodes] >= 0)
        targets, order = sort_with_indices(self.links[nodes[source_rows], columns])
        run_starts, counts = runs(targets)
        targets = targets[run_starts]
        counts = np.minimum(counts, self._degree)
        incoming = np.full((len(targets), counts.max()), -1)
        indices = sizes_to_row_indices(counts), concat_ranges(
            np.zeros_like(counts), counts
        )
        incoming[indices] = nodes[source_rows[order[concat_ranges(run_starts, counts)]]]

        capacity = self.links.shape[1]
        candidates = -np.sort(-np.hstack([self.links[targets], incoming]), axis=1)
        self.links[targets] = candidates[:, :capacity]
        overflow_rows = np.flatnonzero(candidates[:, capacity] >= 0)
        batch_size = _batch_size(self._points)
        for start in range(0, len(overflow_rows), batch_size):
            rows = overflow_rows[start : start + batch_size]
            self._prune(targets[rows], candidates[rows])

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Link each node to its best non-occluded candidates in a strict pass, then a relaxed one."""
        node_directions = self._directions[nodes]
        order = np.argsort(
            -_inner_products(self._points, candidates, node_directions),
            axis=1,
            kind="stable",
        )
        candidates = np.take_along_axis(candidates, order, axis=1)
        offsets = self._directions[candidates] - node_directions[:, None, :]
        gram = offsets @ offsets.transpose(0, 2, 1)
        sq_dist_to_node = np.einsum("nii->ni", gram)

        sq_dist_to_selected = np.where(candidates >= 0, np.inf, -1).astype(np.float32)
        n_selected = np.zeros(len(nodes), np.int64)
        self.links[nodes] = -1
        for factor in (1, self._relaxation**2):
            while (
                eligible := (factor * sq_dist_to_selected > sq_dist_to_node)
                & (n_selected < self._degree)[:, None]
            ).any():
                rows = np.flatnonzero(eligible.any(axis=1))
                best = eligible[rows].argmax(axis=1)
                self.links[nodes[rows], n_selected[rows]] = candidates[rows, best]
                n_selected[rows] += 1
                sq_dist_to_best = (
                    sq_dist_to_node[rows]
                    + sq_dist_to_node[rows, best, None]
                    - 2 * gram[rows, best]
                )
                sq_dist_to_selected[rows] = np.minimum(
                    sq_dist_to_selected[rows], sq_dist_to_best
                )
                sq_dist_to_selected[rows, best] = -1


def build(
    vectors: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Build the adjacency lists for non-zero vectors, which should be in random order.

    Each node also links to the next in a ring, so the graph is strongly connected.
    """
    builder = _GraphBuilder(vectors, degree, relaxation)
    n_inserted = 1
    while n_inserted < len(vectors):
        # Points in the same batch cannot find each other, so keep batches small relative to the graph.
        batch_size = min(
            n_inserted // 8 + 1, _batch_size(vectors), len(vectors) - n_inserted
        )
        builder.insert(np.arange(n_inserted, n_inserted + batch_size), beam_width)
        n_inserted += batch_size
    next_nodes = np.roll(np.arange(len(vectors)), -1)[:, None]
    is_linked = (builder.links == next_nodes).any(axis=1, keepdims=True)
    return np.hstack([builder.links, np.where(is_linked, -1, next_nodes)])
