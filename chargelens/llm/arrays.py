"""NumPy and Arrow helpers for vectorised operations on variable-length rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits on the text a task processes per batch. Intermediate arrays are about twenty times as large.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 15

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(
        first + second.astype(np.uint64, copy=False) * np.uint64(ODD_MULTIPLIER)
    )


class RollingHash:
    """Rolling 64-bit hashes for any slice of a sequence of well-mixed symbols."""

    def __init__(self, symbols: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(symbols), base, np.uint64))

        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(ODD_MULTIPLIER), out=self._sums[1:])
        self._unwind = powers(pow(ODD_MULTIPLIER, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unwind[starts]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each consecutive run in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sort_with_indices(
    keys: np.ndarray, indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 64-bit keys and return them with their original indices.

    Indices count from 0, unless ascending `indices` are given.
    """
    indices = np.arange(len(keys)) if indices is None else indices
    index_bits = int(indices[-1:].sum()).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], indices[order]
    # Sorting packed values is several times faster than an argsort.
    packed = keys << index_bits
    packed |= indices
    packed.sort()
    keys = packed >> index_bits
    packed &= (1 << index_bits) - 1
    return keys, packed


def span_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list sizes (0 for null) and the flattened values."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return sizes, pc.list_flatten(lists).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the string offsets and concatenated bytes. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(len(strings) + 1, np.int64), b""
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


def split_bytes(offsets: np.ndarray, data: bytes) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), buffers)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices totalling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(stop, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the `text` column in each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
