"""Locally consistent parsing of word sequences using recompression.

Levels alternate between compressing runs of one symbol and pairs of a "left" and a "right"
symbol (Jeż, "Recompression: a simple and powerful technique for word equations", 2016). A symbol
is identified by the hash of its content, and one bit of that hash determines its side, so all
tasks assign the same symbols without sharing a dictionary.

Each symbol tracks its context: the words examined to create it. Wherever those words occur, they
produce the same symbol with the same context. The best symbol whose context fits in a window
therefore depends only on that window's words, so identical windows get identical anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chargelens.llm.arrays import RollingHash, hash_pairs, runs

# A symbol of this many words is rare enough to anchor a window; longer symbols rank no higher.
_MIN_DISTINCTIVE_WORDS = 4
_MAX_LEVELS = 12
_NO_SYMBOL = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """The symbols of one level: hashes (`name`), sizes in words and context ranges `[low, high)`."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))

    def widened(self) -> tuple[np.ndarray, np.ndarray]:
        """Return context bounds extended to cover both neighbours, or by one at the sequence ends."""
        extended_low = np.concatenate([self.low[:1] - 1, self.low[:-1]])
        extended_high = np.concatenate([self.high[1:], self.high[-1:] + 1])
        return extended_low, extended_high


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols and return the next level and the indices of its new symbols."""
    run_starts, run_lengths = runs(symbols.name)
    extended_low, extended_high = symbols.widened()
    hashes = symbols.name[run_starts]
    sizes = symbols.size[run_starts]
    new_indices = np.flatnonzero(run_lengths > 1)
    hashes[new_indices] = hash_pairs(hashes[new_indices], run_lengths[new_indices])
    sizes[new_indices] *= run_lengths[new_indices]
    return (
        Symbols(
            hashes,
            sizes,
            extended_low[run_starts],
            extended_high[run_starts + run_lengths - 1],
        ),
        new_indices,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs and return the next level and the indices of its new symbols.

    A left symbol's context extends only to the right, and a right symbol's only to the left.
    """
    is_left = (symbols.name & np.uint64(1 << level)) != 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    extended_low, extended_high = symbols.widened()
    low = np.where(is_left, symbols.low, extended_low)
    high = np.where(is_left, extended_high, symbols.high)
    keep_mask = np.ones(len(is_left), bool)
    keep_mask[pair_starts + 1] = False
    merged = Symbols(symbols.name, symbols.size, low, high).take(
        np.flatnonzero(keep_mask)
    )
    new_indices = pair_starts - np.arange(len(pair_starts))
    merged.name[new_indices] = hash_pairs(
        symbols.name[pair_starts], symbols.name[pair_starts + 1]
    )
    merged.size[new_indices] += symbols.size[pair_starts + 1]
    return merged, new_indices


def iter_new_symbols(
    words: np.ndarray, window_size: int
) -> Iterator[tuple[int, Symbols]]:
    """Yield each level and its new symbols whose context is at most `window_size` words long."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones(len(words), np.int32), positions, positions + 1)
    for level in range(_MAX_LEVELS):
        symbols, new_indices = (
            _compress_pairs(symbols, level) if level % 2 else _compress_runs(symbols)
        )
        yield level, symbols.take(
            new_indices[
                symbols.high[new_indices] - symbols.low[new_indices] <= window_size
            ]
        )


def window_anchors(
    words: np.ndarray, rolling_hash: RollingHash, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a hash of the best symbol and its context for each window beginning at `starts`.

    Symbols are ranked by larger size, then earlier level, then lower hash. Adjacent windows usually
    share their best symbol. A window with no complete context, such as one inside a long run,
    falls back to the hash of the whole window.
    """
    ranks, candidates = [], []
    for level, symbols in iter_new_symbols(words, window_size):
        symbols = symbols.take(
            np.flatnonzero((symbols.low >= 0) & (symbols.high <= len(words)))
        )
        size_penalty = np.maximum(_MIN_DISTINCTIVE_WORDS - symbols.size, 0).astype(
            np.int64
        )
        ranks.append(
            size_penalty << 28
            | level << 24
            | (symbols.name >> np.uint64(40)).view(np.int64)
        )
        candidates.append(symbols)
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    # Ties occur only within a level, where the index breaks them from left to right.
    sort_keys = np.concatenate(ranks) << 32 | np.arange(len(symbols.name))
    first_window = np.maximum(symbols.high - window_size, 0)
    best_keys = _min_over_covering_ranges(
        len(words), first_window, symbols.low + 1, sort_keys
    )[starts]

    run_starts, run_lengths = runs(
        np.where(best_keys == _NO_SYMBOL, -1 - starts, best_keys)
    )
    anchors = rolling_hash.of(starts[run_starts], starts[run_starts] + window_size)
    has_symbol = best_keys[run_starts] != _NO_SYMBOL
    selected = symbols.take(best_keys[run_starts][has_symbol] & 0xFFFFFFFF)
    anchors[has_symbol] = hash_pairs(
        selected.name, rolling_hash.of(selected.low, selected.high)
    )
    return np.repeat(anchors, run_lengths)


def _min_over_covering_ranges(
    length: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the minimum value among the half-open ranges that cover each position.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block's minimum is pushed down to its halves.
    """
    min_values = np.full(length, _NO_SYMBOL)
    log2_lengths = np.frexp(ends - starts)[1] - 1
    for exponent in range(log2_lengths.max(initial=-1), -1, -1):
        block_size = 1 << exponent
        range_indices = np.flatnonzero(log2_lengths == exponent)
        min_values[block_size:] = np.minimum(
            min_values[block_size:], min_values[:-block_size]
        )
        np.minimum.at(min_values, starts[range_indices], values[range_indices])
        np.minimum.at(
            min_values, ends[range_indices] - block_size, values[range_indices]
        )
    return min_values
