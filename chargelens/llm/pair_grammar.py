"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based
compression", 2000). Each pass replaces many pairs so that it can be vectorized with NumPy.
"""

from typing import NamedTuple

import numpy as np

from chargelens.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    runs,
    sort_with_indices,
)

# A rule takes three integers to store, so replacing a less frequent pair saves no space.
MIN_OCCURRENCES = 4
SYMBOLS_PER_CHECKPOINT = 256
# A pass replaces the pairs whose count is within this factor of the highest.
_COUNT_SPREAD = 32
_MIN_GAIN = 0.01


class Grammar(NamedTuple):
    """A compressed sequence and the rules needed to expand it.

    Symbols below `first_rule` are token ids; symbol `first_rule + r` expands to `left[r]`,
    `right[r]`. `lengths[r]` is the number of ids that rule `r` expands to. Checkpoint `marks[m]`
    is the number of ids before symbol `m * SYMBOLS_PER_CHECKPOINT` of `sequence`.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, expanding only symbols that overlap the range."""
        symbol_lengths = np.append(np.ones(self.first_rule, np.int64), self.lengths)
        first_checkpoint = int(np.searchsorted(self.marks, start, "right")) - 1
        last_checkpoint = int(np.searchsorted(self.marks, stop))
        symbols = self.sequence[
            first_checkpoint
            * SYMBOLS_PER_CHECKPOINT : last_checkpoint
            * SYMBOLS_PER_CHECKPOINT
        ]
        bounds = sizes_to_offsets(symbol_lengths.take(symbols)) + (
            self.marks[first_checkpoint] - start
        )
        ids = np.empty(stop - start, np.uint32)
        positions = bounds[:-1]
        exceeds_range = bounds[0] < 0 or bounds[-1] > len(ids)
        while len(symbols):
            if exceeds_range:
                in_range = np.maximum(positions, 0) < np.minimum(
                    positions + symbol_lengths[symbols], len(ids)
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Rule symbols are placeholders that later iterations overwrite with token ids.
            ids.put(positions, symbols, mode="clip")
            pending = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols.take(pending) - self.first_rule
            positions = positions.take(pending)
            left = self.left.take(rules)
            symbols = np.append(left, self.right.take(rules))
            positions = np.append(positions, positions + symbol_lengths.take(left))
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace the most frequent adjacent pairs with new symbols until the gain is negligible."""
    sequence = ids.astype(np.uint32)
    first_rule = int(sequence.max(initial=0)) + 1
    left = right = np.empty(0, np.int64)
    symbol_lengths = np.ones(first_rule, np.int64)
    # Counts of existing pairs never increase, so infrequent pairs need not be recounted.
    is_candidate = np.ones(len(sequence), bool)
    threshold = len(sequence)

    while len(positions := np.flatnonzero(is_candidate[:-1])):
        n_symbols = len(symbol_lengths)
        pairs = np.multiply(sequence.take(positions), n_symbols, dtype=np.int64)
        pairs += sequence[1:].take(positions)
        pairs, positions = _find_frequent_pairs(*sort_with_indices(pairs, positions))
        if not len(pairs):
            break
        run_starts, counts = runs(pairs)
        is_candidate[:] = False
        is_candidate[positions] = True
        threshold = max(
            MIN_OCCURRENCES, min(threshold // 3, counts.max() // _COUNT_SPREAD)
        )

        frequent = np.flatnonzero(counts >= threshold)
        tie_break = mix64(pairs[run_starts[frequent]].view(np.uint64))
        frequent = frequent[np.lexsort((tie_break, counts[frequent]))]
        run_starts = run_starts[frequent]
        counts = counts[frequent]
        pair_starts, pair_ids = _drop_overlaps(
            len(sequence), positions[concat_ranges(run_starts, counts)], counts
        )
        is_repeated = np.bincount(pair_ids, minlength=len(run_starts)) > 1
        to_replace = np.flatnonzero(is_repeated.take(pair_ids))
        pair_starts = pair_starts.take(to_replace)
        pair_ids = pair_ids.take(to_replace)

        new_left, new_right = np.divmod(pairs[run_starts[is_repeated]], n_symbols)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_left] + symbol_lengths[new_right]
        )
        sequence[pair_starts] = n_symbols + sizes_to_offsets(is_repeated).take(pair_ids)
        is_candidate[pair_starts] = is_candidate[pair_starts - 1] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][pair_starts] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence.take(keep_indices)
        is_candidate = is_candidate.take(keep_indices)
        if threshold == MIN_OCCURRENCES and len(pair_starts) <= _MIN_GAIN * len(
            sequence
        ):
            break

    checkpoints = sizes_to_offsets(symbol_lengths.take(sequence))[
        ::SYMBOLS_PER_CHECKPOINT
    ]
    return Grammar(
        first_rule, left, right, symbol_lengths[first_rule:], sequence, checkpoints
    )


def _find_frequent_pairs(
    pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter sorted pairs and their positions to those seen at least `MIN_OCCURRENCES` times."""
    starts_frequent_run = pairs[MIN_OCCURRENCES - 1 :] == pairs[: 1 - MIN_OCCURRENCES]
    is_frequent = np.zeros(len(pairs), bool)
    for offset in range(MIN_OCCURRENCES):
        is_frequent[offset : offset + len(starts_frequent_run)] |= starts_frequent_run
    return pairs[is_frequent], positions[is_frequent]


def _drop_overlaps(
    length: int, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pair id of each occurrence that outranks both overlapping neighbours.

    `positions` lists `counts[p]` occurrences for each pair `p`, in ascending order of frequency.
    Within a run of the same symbol, every other position is selected.
    """
    padded_ranks = np.zeros(length + 2, np.int32)
    ranks = padded_ranks[1:-1]
    ranks[positions] = np.repeat(2 * np.arange(1, len(counts) + 1), counts) + (
        positions & 1
    )
    selected = np.flatnonzero((ranks > padded_ranks[:-2]) & (ranks > padded_ranks[2:]))
    return selected, (ranks.take(selected).astype(np.int64) >> 1) - 1
