"""Build word shingle sets and count the shingles each text shares with other texts.

A text is identified by the 64-bit hash in its `node` column, and a shingle by that of its words.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chargelens.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    split_bytes,
    list_array,
    sizes_to_row_indices,
    runs,
    sort_with_indices,
    unpack_strings,
    text_batches,
)
from chargelens.llm.memory import releases_memory
from chargelens.llm.tables import make_text_udf
from chargelens.llm.words import NON_WHITESPACE, Words

SHINGLES_PER_BUCKET = 1 << 21
_COUNT_BATCH_BYTES = 4 << 20
_COMPACT_ABOVE_BYTES = 48 << 20

# Shingle counts per text and bucket: `listed` counts those whose codes are sent for this text, and
# `shared` counts those omitted because they also occur in another text of the same batch.
_ENTRY_DTYPE = np.dtype([("node", "<i8"), ("listed", "<i4"), ("shared", "<i4")])
_CODE_DTYPE = np.dtype("<u4")
_BLOCK_DTYPES = {"entries": _ENTRY_DTYPE, "listed": _CODE_DTYPE, "shared": _CODE_DTYPE}
# A bucket's partial count for one text, and how many buckets' worth of counts each task sums.
_COUNT_DTYPE = np.dtype([("node", "<i8"), ("n_shared", "<i4")])
_BUCKETS_PER_COUNT_PARTITION = 2


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the concatenated sets. A-Z are lowercased."""
    words = Words(texts, NON_WHITESPACE, fold_case=True)
    starts, widths = words.shingles(width)
    hashes = RollingHash(words.hashes()).of(starts, starts + widths)
    offsets = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices, _ = runs(hashes, sizes_to_row_indices(np.diff(offsets)))
    return np.diff(np.searchsorted(unique_indices, offsets)), hashes[unique_indices]


def shingle_count(text: Column, width: int) -> Column:
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(texts, width)[0])

    return make_text_udf(lambda: count_shingles, "long")(text)


def shingle_hashes(text: Column, width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sizes, hashes = shingle_sets(texts, width)
        return list_array(sizes_to_offsets(sizes), hashes.view(np.int64))

    return make_text_udf(lambda: hash_shingles, "array<long>")(text)


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return, per `node`, an upper bound `n_shared` on the shingles it shares with other texts.

    Texts with no shared shingles are omitted. Shingles are shuffled as 32-bit codes in packed
    blocks, one per batch and bucket, and are deduplicated within each batch. The bucket count
    scales with the corpus, so the rare code collisions only raise the bound slightly. The partial
    counts are packed too; otherwise there would be nearly one row per shared shingle.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    bucket_bits = (
        max(math.ceil(total_shingles / SHINGLES_PER_BUCKET), parallelism) - 1
    ).bit_length()

    @releases_memory
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _COUNT_BATCH_BYTES):
            yield _build_blocks(batch, width, bucket_bits)

    n_count_partitions = math.ceil((1 << bucket_bits) / _BUCKETS_PER_COUNT_PARTITION)
    return (
        texts.mapInArrow(
            to_blocks, "bucket int, entries binary, listed binary, shared binary"
        )
        .repartitionById(1 << bucket_bits, "bucket")
        .mapInArrow(
            lambda blocks: _count_bucket(blocks, n_count_partitions),
            "tally int, counts binary",
        )
        .repartitionById(n_count_partitions, "tally")
        .mapInArrow(_sum_counts, "node long, n_shared long")
    )


def _pack_by_destination(
    values: np.ndarray, partition_ids: np.ndarray, distinct_ids: np.ndarray
) -> pa.Array:
    """Pack `values`, pre-sorted by partition id, into one binary value per id in `distinct_ids`."""
    offsets = np.append(np.searchsorted(partition_ids, distinct_ids), len(values))
    return split_bytes(offsets * values.itemsize, values.tobytes()).cast(pa.binary())


def _build_blocks(
    batch: pa.RecordBatch, width: int, bucket_bits: int
) -> pa.RecordBatch:
    nodes, unique_indices = np.unique(batch["node"].to_numpy(), return_index=True)
    sizes, hashes = shingle_sets(batch["text"].take(unique_indices), width)
    codes = (hashes >> np.uint64(32 - bucket_bits)).view(np.int64)

    sorted_codes, order = sort_with_indices(codes)
    run_starts, counts = runs(sorted_codes)
    shared_codes = sorted_codes[run_starts[counts > 1]]
    is_listed = np.ones(len(codes), bool)
    is_listed[order[np.repeat(counts > 1, counts)]] = False

    buckets, order = sort_with_indices(codes >> 32)
    row_indices = sizes_to_row_indices(sizes)[order]
    is_listed = is_listed[order]
    listed_codes = codes[order[is_listed]]
    run_starts, counts = runs(buckets, row_indices)
    entries = np.empty(len(run_starts), _ENTRY_DTYPE)
    entries["node"] = nodes[row_indices[run_starts]]
    entries["listed"] = np.diff(sizes_to_offsets(is_listed)[sizes_to_offsets(counts)])
    entries["shared"] = counts - entries["listed"]

    distinct_buckets = buckets[runs(buckets)[0]]
    return pa.record_batch(
        {
            "bucket": distinct_buckets.astype(np.int32),
            "entries": _pack_by_destination(
                entries, buckets[run_starts], distinct_buckets
            ),
            "listed": _pack_by_destination(
                listed_codes.astype(_CODE_DTYPE), listed_codes >> 32, distinct_buckets
            ),
            "shared": _pack_by_destination(
                shared_codes.astype(_CODE_DTYPE), shared_codes >> 32, distinct_buckets
            ),
        }
    )


def _deduplicate_blocks(
    buffers: list[bytearray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the block buffers, keeping one entry per text and the distinct shared codes."""
    entries, listed_codes, shared_codes = map(
        np.frombuffer, buffers, _BLOCK_DTYPES.values()
    )
    is_first = np.zeros(len(entries), bool)
    is_first[np.unique(entries["node"], return_index=True)[1]] = True
    return (
        entries[is_first],
        listed_codes[np.repeat(is_first, entries["listed"])],
        np.unique(shared_codes),
    )


@releases_memory
def _count_bucket(
    batches: Iterator[pa.RecordBatch], n_tallies: int
) -> Iterator[pa.RecordBatch]:
    buffers, compaction_threshold = [
        bytearray() for _ in _BLOCK_DTYPES
    ], _COMPACT_ABOVE_BYTES
    for batch in batches:
        for buffer, name in zip(buffers, _BLOCK_DTYPES):
            buffer.extend(unpack_strings(batch[name])[1])
        if sum(map(len, buffers)) > compaction_threshold:
            buffers = [
                bytearray(array.tobytes()) for array in _deduplicate_blocks(buffers)
            ]
            compaction_threshold = max(compaction_threshold, 2 * sum(map(len, buffers)))
    entries, listed_codes, shared_codes = _deduplicate_blocks(buffers)

    sorted_codes, order = sort_with_indices(
        np.append(listed_codes, shared_codes).astype(np.int64)
    )
    _, counts = runs(sorted_codes)
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    entry_indices = sizes_to_row_indices(entries["listed"])[
        duplicate_indices[duplicate_indices < len(listed_codes)]
    ]
    n_shared = entries["shared"] + np.bincount(entry_indices, minlength=len(entries))

    counts = np.rec.fromarrays([entries["node"], n_shared], _COUNT_DTYPE)[n_shared > 0]
    partition_ids, order = sort_with_indices(counts["node"] % n_tallies)
    distinct_ids = np.unique(partition_ids)
    yield pa.record_batch(
        {
            "tally": distinct_ids.astype(np.int32),
            "counts": _pack_by_destination(counts[order], partition_ids, distinct_ids),
        }
    )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.frombuffer(
        b"".join(unpack_strings(batch["counts"])[1] for batch in batches), _COUNT_DTYPE
    )
    table = pa.table({name: counts[name].copy() for name in _COUNT_DTYPE.names})
    totals = table.group_by("node", use_threads=False).aggregate([("n_shared", "sum")])
    yield from totals.rename_columns({"n_shared_sum": "n_shared"}).to_batches()
