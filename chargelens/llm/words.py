"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargelens.llm.arrays import (
    sizes_to_offsets,
    span_mask,
    split_bytes,
    hash_pairs,
    list_array,
    unpack_lists,
    mix64,
    concat_ranges,
    unpack_strings,
)


def build_byte_table(byte_class: bytes) -> bytes:
    """Build a lookup table of word bytes. `byte_class` must not match the space character."""
    return bytes(bool(re.fullmatch(byte_class, bytes([byte]))) for byte in range(256))


# All non-ASCII bytes are word bytes, so a word boundary never splits a multi-byte character.
NON_WHITESPACE = build_byte_table(rb"[^ \t-\r]")
LETTERS_AND_DIGITS = build_byte_table(rb"[0-9A-Za-z\x80-\xff]")
LETTERS = build_byte_table(rb"[A-Za-z\x80-\xff]")

# Terminates the last word and keeps an 8-byte read from any offset within it in bounds.
_PADDING = b" " * 8
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def as_bytes(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _hashes(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = hash_pairs(
        mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )

    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_tail_chunks)
    offset = 8 * concat_ranges(np.ones_like(long_idx), n_tail_chunks)
    tail_chunks = (
        chunks[starts[word_idx] + offset]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    np.add.at(hashes, word_idx, hash_pairs(mix64(tail_chunks), -offset))
    return hashes


class Words:
    """The words in a batch of texts, indexed consecutively. A null text has no words.

    Text `i` has `counts[i]` words, starting at index `bounds[i]`. `fold_case` lowercases A-Z.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, fold_case: bool = False):
        self._texts = texts.cast(pa.large_binary())
        delimited = pc.binary_join_element_wise(
            as_bytes(b""), self._texts.fill_null(b""), as_bytes(b" ")
        )
        self._text_bounds, data = unpack_strings(delimited)
        self._data = (data.lower() if fold_case else data) + _PADDING
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(self._edges, self._text_bounds, "right") // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def split_longer_than(self, max_bytes: int) -> Self:
        """Split each word longer than `max_bytes` into multiple words, in place."""
        starts = self._edges[0::2]
        ends = self._edges[1::2]
        n_parts = (ends - starts - 1) // max_bytes + 1
        if n_parts.sum() > len(self):
            starts = np.repeat(starts, n_parts) + max_bytes * concat_ranges(
                0 * n_parts, n_parts
            )
            ends = np.minimum(starts + max_bytes, np.repeat(ends, n_parts))
            self._edges = np.column_stack([starts, ends]).ravel()
            self.bounds = sizes_to_offsets(n_parts)[self.bounds]
            self.counts = np.diff(self.bounds)
        return self

    def strings(self) -> pa.Array:
        return split_bytes(self._edges, self._data).take(
            np.arange(0, len(self._edges), 2)
        )

    def equal(self, word_idx: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return whether each word at `word_idx` equals the corresponding string."""
        words = split_bytes(self._edges, self._data).take(2 * word_idx)
        return pc.equal(words, strings).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        return _hashes(self._data, self._edges[0::2], self._edges[1::2])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and width of every shingle.

        A text with at least one word but fewer than `width` yields a single shingle.
        """
        widths = np.minimum(self.counts, width)
        n_shingles = np.where(self.counts > 0, self.counts - widths + 1, 0)
        return concat_ranges(self.bounds[:-1], n_shingles), np.repeat(
            widths, n_shingles
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def in_spans(self, starts: pa.Array, ends: pa.Array) -> np.ndarray:
        """Return a mask of the words in the spans, which are relative to each text's first word."""
        n_spans, flat_starts = unpack_lists(starts)
        offsets = np.repeat(self.bounds[:-1], n_spans)
        return span_mask(
            len(self), flat_starts + offsets, unpack_lists(ends)[1] + offsets
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    def without(self, remove_mask: np.ndarray, keep_layout: bool) -> pa.Array:
        """Return the texts with the words in `remove_mask` removed.

        With `keep_layout`, each remaining word keeps its trailing separator, and a text with no
        removed words is unchanged. Otherwise the words are joined by a single space.
        """
        boundaries = self._edges.copy()
        keep_idx = np.flatnonzero(~remove_mask)
        if keep_layout:
            boundaries[1:-1:2] = boundaries[2::2]
            has_words = self.counts > 0
            boundaries[2 * self.bounds[1:][has_words] - 1] = self._text_bounds[1:][
                has_words
            ]
        segments = split_bytes(boundaries, self._data).take(2 * keep_idx)
        text_segments = list_array(np.searchsorted(keep_idx, self.bounds), segments)
        if not keep_layout:
            return pc.binary_join(text_segments, as_bytes(b" "))
        is_changed = self.count_per_text(remove_mask) > 0
        return pc.if_else(
            is_changed, pc.binary_join(text_segments, as_bytes(b"")), self._texts
        )


class WordCache:
    """Assigns ids to the words seen by a task, so expensive per-word work is rarely repeated.

    The cache is direct-mapped: each word hashes to a single slot and is compared by value. A word
    evicted by a hash collision gets a new id the next time it is seen.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known = pa.array([], pa.large_binary())
        self._slot_bits = capacity.bit_length() + 2
        self._slots = np.zeros(1 << self._slot_bits, np.int32)

    def number(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return the word ids, the count of earlier ids still valid, and the newly added words."""
        if len(self._known) > self._capacity:
            # Keep the earliest words, which are the most likely to be frequent.
            self._known = self._known[: self._capacity // 2]
            self._slots[self._slots >= len(self._known)] = 0
        offsets, data = unpack_strings(words)
        hashes = _hashes(data + _PADDING, offsets[:-1], offsets[1:])
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        word_ids = self._slots[slots]
        misses = np.arange(len(words))
        if n_cached := len(self._known):
            is_miss = pc.not_equal(self._known.take(word_ids), words)
            misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))

        new_words = words.take(misses).dictionary_encode()
        self._slots[slots[misses]] = word_ids[misses] = (
            n_cached + new_words.indices.to_numpy()
        )
        self._known = pa.concat_arrays([self._known, new_words.dictionary])
        return word_ids, n_cached, new_words.dictionary
