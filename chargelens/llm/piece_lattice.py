"""A subword segmentation lattice with forward-backward likelihoods and expected counts."""

import base64
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chargelens.llm.arrays import (
    concat_ranges,
    sizes_to_row_indices,
    runs,
    sort_with_indices,
    unpack_strings,
)
from chargelens.llm.words import as_bytes


class Pieces:
    """A byte trie of subword pieces. Single bytes are included, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        pieces = [*pieces, *(bytes([byte]) for byte in range(256))]
        self.pieces = [
            piece for piece in dict.fromkeys(pieces) if piece and b"\n" not in piece
        ]
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Pieces":
        """Read a `.tiktoken` file, where each line is a Base64 piece, a space and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.partition(b" ")[0]) for line in lines])

    def __len__(self) -> int:
        return len(self.pieces)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child of each node for its next byte, or 0 if there is no such transition."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A lattice of all piece matches in one or more words, each prefixed with a space.

    Nodes are byte boundaries and edges are piece matches. Edges are grouped by offset within the
    word and by length, so each step is vectorized across all words.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        delimited = pc.binary_join_element_wise(
            as_bytes(b" "), words, as_bytes(b"\n"), as_bytes(b"")
        )
        bounds, data = unpack_strings(delimited)
        self._sizes = np.diff(bounds)
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        text = np.frombuffer(data, np.uint8)
        offsets = concat_ranges(np.zeros_like(self._sizes), self._sizes)

        starts, piece_ids, steps = [], [], []
        _, positions = sort_with_indices(offsets)
        nodes = np.zeros_like(positions)
        length = 0
        n_edges = 0
        while len(positions):
            nodes = pieces.step(nodes, text[positions + length])
            active = np.flatnonzero(nodes)
            positions = positions[active]
            nodes = nodes[active]
            length = length + 1
            matches = np.flatnonzero(pieces.piece_at[nodes] >= 0)
            starts.append(positions[matches])
            piece_ids.append(pieces.piece_at[nodes[matches]])
            match_offsets = offsets[starts[-1]]
            run_starts, run_lengths = runs(match_offsets)
            steps.append(
                [
                    match_offsets[run_starts],
                    np.full_like(run_starts, length),
                    n_edges + run_starts,
                    run_lengths,
                ]
            )
            n_edges += len(matches)
        self._starts = np.concatenate(starts)
        self._pieces = np.concatenate(piece_ids)
        steps = np.concatenate(steps, axis=1)
        self._lengths = np.repeat(steps[1], steps[3])
        self._steps = steps[1:, np.argsort(steps[0], kind="stable")].T

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalized over segmentations.

        `log_probs` has one row per piece and one column per model.
        """
        return self._sweep(log_probs, forward=True)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by `word_counts`."""
        log_alpha = self._sweep(log_probs, forward=True)
        log_beta = self._sweep(log_probs, forward=False)
        word_indices = sizes_to_row_indices(self._sizes)[self._starts]
        path_scores = log_alpha[self._starts] + log_beta[self._starts + self._lengths]
        posteriors = np.exp(
            path_scores + log_probs[self._pieces] - log_alpha[self._last][word_indices]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_probs)
        )

    def _sweep(self, log_probs: np.ndarray, forward: bool) -> np.ndarray:
        """Run a forward or backward pass and return the log of each node's total path probability."""
        log_sums = np.full((self._sizes.sum(), *log_probs.shape[1:]), -np.inf)
        log_sums[self._first if forward else self._last] = 0
        for length, first_edge, n_edges in (
            self._steps if forward else self._steps[::-1]
        ):
            starts = self._starts[first_edge : first_edge + n_edges]
            sources, targets = (
                (starts, starts + length) if forward else (starts + length, starts)
            )
            path_scores = log_probs.take(
                self._pieces[first_edge : first_edge + n_edges], axis=0
            )
            path_scores = log_sums.take(sources, axis=0) + path_scores
            log_sums[targets] = np.logaddexp(
                log_sums.take(targets, axis=0), path_scores
            )
        return log_sums
