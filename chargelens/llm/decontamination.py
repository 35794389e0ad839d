"""Detect and remove benchmark contamination in training documents.

Both sides are normalised to alphanumeric words, with A-Z lower-cased. The benchmark's word n-grams
are broadcast as a hash set. Tasks look up every n-gram of their documents in it and verify each
match word by word, so the documents are scanned and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    sort_array,
    xxhash64,
)

from chargelens.llm.arrays import (
    RollingHash,
    span_mask,
    list_array,
    concat_ranges,
    runs,
    struct_array,
)
from chargelens.llm.tables import (
    broadcast_value,
    remove_spans,
    stored,
    text_bytes,
    make_text_udf,
    row_struct,
    with_exclusive_prefix_sums,
)
from chargelens.llm.words import LETTERS_AND_DIGITS, Words

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting hash set is about ten times as large.
BLOCK_BYTES = 8 << 20


class NgramIndex:
    """An inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(
            items["text"].combine_chunks(), LETTERS_AND_DIGITS, fold_case=True
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.strings()

        starts, widths = words.shingles(window)
        hashes = RollingHash(words.hashes()).of(starts, starts + widths)
        order = np.argsort(hashes)
        hashes, starts, widths = hashes[order], starts[order], widths[order]

        # Deduplicate n-grams by their words, so that both are kept on a hash collision.
        word_ids = self._words.dictionary_encode().indices.to_numpy()
        ngram_word_ids = [
            word_ids[starts + np.minimum(pos, widths - 1)] for pos in range(window)
        ]
        run_starts, self._n_holders = runs(widths, *ngram_word_ids)
        self._holders = words.text_of(starts)
        self._first_holder = run_starts
        self._hashes = hashes[run_starts]
        self._starts = starts[run_starts]
        self._widths = widths[run_starts]
        self._distinct_widths = np.unique(widths).tolist()

        slot_bits = len(run_starts).bit_length() + 3
        self._slot_shift = np.uint64(64 - slot_bits)
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[self._hashes >> self._slot_shift] = True

    def _same_hash(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and n-gram id of each candidate match by hash."""
        rolling_hash = RollingHash(words.hashes())
        positions = [np.empty(0, np.int64)]
        ngram_ids = [np.empty(0, np.int64)]
        for width in self._distinct_widths:
            starts = words.window_starts(width)
            hashes = rolling_hash.of(starts, starts + width)
            candidates = np.flatnonzero(
                self._occupied[(hashes >> self._slot_shift).view(np.int64)]
            )
            first_match = np.searchsorted(self._hashes, hashes[candidates])
            n_matches = (
                np.searchsorted(self._hashes, hashes[candidates], "right") - first_match
            )
            match_starts = np.repeat(starts[candidates], n_matches)
            match_ids = concat_ranges(first_match, n_matches)
            positions.append(match_starts[self._widths[match_ids] == width])
            ngram_ids.append(match_ids[self._widths[match_ids] == width])
        return np.concatenate(positions), np.concatenate(ngram_ids)

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        positions, ngram_ids = self._same_hash(words)
        is_match = np.ones(len(positions), bool)
        last_offsets = self._widths[ngram_ids] - 1
        for pos in range(last_offsets.max(initial=-1) + 1):
            offsets = np.minimum(pos, last_offsets)
            is_match &= words.equal(
                positions + offsets, self._words.take(self._starts[ngram_ids] + offsets)
            )
        return positions[is_match], ngram_ids[is_match]

    def _items_per_text(
        self, n_texts: int, text_indices: np.ndarray, ngram_ids: np.ndarray
    ) -> pa.Array:
        ngram_stride = len(self._hashes) + 1
        item_stride = len(self._item_ids) + 1
        text_indices, ngram_ids = np.divmod(
            np.unique(text_indices * ngram_stride + ngram_ids), ngram_stride
        )
        item_indices = self._holders[
            concat_ranges(self._first_holder[ngram_ids], self._n_holders[ngram_ids])
        ]
        pairs = np.unique(
            np.repeat(text_indices, self._n_holders[ngram_ids]) * item_stride
            + item_indices
        )
        text_indices, item_indices = np.divmod(pairs, item_stride)
        offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
        return list_array(offsets, self._item_ids.take(item_indices))

    def scan(
        self, texts: pa.Array, known_starts: pa.Array, known_ends: pa.Array
    ) -> pa.Array:
        """Return each text's matching items and hit spans, merging new spans with known ones."""
        words = Words(texts, LETTERS_AND_DIGITS, fold_case=True)
        positions, ngram_ids = self._occurrences(words)
        is_hit = span_mask(len(words), positions, positions + self._widths[ngram_ids])
        hit_positions = np.flatnonzero(
            is_hit | words.in_spans(known_starts, known_ends)
        )
        text_indices = words.text_of(hit_positions)
        run_starts, run_lengths = runs(
            text_indices, hit_positions - np.arange(len(hit_positions))
        )
        span_starts = hit_positions[run_starts] - words.bounds[text_indices[run_starts]]
        offsets = np.searchsorted(hit_positions[run_starts], words.bounds)
        return struct_array(
            n_words=words.counts,
            n_hit=np.bincount(text_indices, minlength=len(texts)),
            span_starts=list_array(offsets, span_starts),
            span_ends=list_array(offsets, span_starts + run_lengths),
            item_ids=self._items_per_text(
                len(texts), words.text_of(positions), ngram_ids
            ),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks that exceed `block_bytes` by at most one item."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    items = (
        items.filter("text IS NOT NULL")
        .distinct()
        .withColumn("text_hash", xxhash64("text"))
    )
    items = with_exclusive_prefix_sums(
        items, [], ["text_hash", "item_id"], {"before": length("text")}
    )
    items = items.withColumn("block", expr(f"before DIV {block_bytes}"))
    for block in sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]:
        yield items.filter(col("block") == block).select("item_id", "text").toArrow()


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input `row` with its `hits`, scanning the documents once per benchmark block."""
    hits_schema = (
        "n_words long, n_hit long, span_starts array<long>, span_ends array<long>, "
        "item_ids array<string>"
    )

    def build_scan_column(items: pa.Table) -> Column:
        get_index = broadcast_value(docs.sparkSession, NgramIndex(items, window))
        scan_udf = make_text_udf(lambda: get_index().scan, hits_schema)
        known_hits = col("hits")
        return scan_udf(
            col("row.text").cast("binary"), known_hits.span_starts, known_hits.span_ends
        )

    combined_ids = concat(coalesce("hits.item_ids", array()), "found.item_ids")
    item_ids = sort_array(array_distinct(array_compact(combined_ids)))
    df = docs.select(
        row_struct(), lit(None).cast(f"struct<{hits_schema}>").alias("hits")
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        # Materialise between scans so that executors hold only one block in memory at a time.
        df = stored(df, "scanned") if block_index else df
        df = df.withColumn("found", build_scan_column(items))
        df = df.select(
            "row", col("found").withField("item_ids", item_ids).alias("hits")
        )
    return df


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each document (`doc_id`, `text`) overlaps benchmark items (`item_id`, `text`).

    An item's n-grams are its sequences of `window` consecutive words; a shorter item is one n-gram,
    and an item without words has none. A document word is a hit if any matching n-gram covers it.

    Returns one row per input row, including duplicate or null ids: `doc_id`, `n_words`, `n_hit`,
    the hit words as half-open `span_starts` and `span_ends`, and the distinct `item_ids` as
    sorted strings. A null text has no words. An item with a null id still matches but is not listed.
    """
    hits_df = _with_hits(docs.select("doc_id", "text"), benchmark, window, block_bytes)
    return hits_df.select("row.doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no hits, keeping all columns. Null and empty texts count as clean."""
    return (
        _with_hits(docs, benchmark, window, BLOCK_BYTES)
        .filter("hits.n_hit = 0")
        .select("row.*")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with hit words removed from `text`. Clean and null texts are unchanged."""
    hits = col("hits")
    redacted = remove_spans(
        col("row.text"),
        hits.span_starts,
        hits.span_ends,
        LETTERS_AND_DIGITS,
        keep_layout=True,
    )
    cleaned_row = (
        col("row").withField("text", redacted.text.cast("string")).alias("row")
    )
    return (
        _with_hits(docs, benchmark, window, BLOCK_BYTES)
        .select(cleaned_row)
        .select("row.*")
    )
