"""Deduplicate long passages across documents, keeping the copy with the lowest `doc_id`.

Recompression assigns each word window an anchor symbol; identical windows get the same anchor.
Consecutive windows with the same anchor form a segment, and only segments (about one per twenty
words) are shuffled. Three aggregations then narrow down the duplicates:

1. by anchor: a segment whose anchor appears in no other document contains no duplicates;
2. by segment: a segment identical to one in an earlier document is entirely duplicated;
3. by window: first occurrences of different segments with the same anchor may still share windows.

Segments and windows are verified by a 64-bit hash of their words, in addition to the 64-bit anchor.
Each aggregation keeps only the minimum `doc_id`, so even common passages never expand into pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct

from chargelens.llm.arrays import (
    RollingHash,
    unpack_lists,
    concat_ranges,
    sizes_to_row_indices,
    runs,
    text_batches,
)
from chargelens.llm.memory import releases_memory
from chargelens.llm.recompression import window_anchors
from chargelens.llm.tables import (
    with_merge_join_hint,
    remove_spans,
    document_key,
    stored,
    text_bytes,
)
from chargelens.llm.words import NON_WHITESPACE, Words

WINDOW_WORDS = 50

_SPAN_SCHEMA = (
    "doc_id long, text_hash long, anchor long, words long, start int, end int"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_layout: bool = True
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Returns one row per input row: `doc_id`, `n_words`, `n_removed` and the
    remaining `text`. `keep_layout` preserves spacing; otherwise words are joined by single spaces.

    A null text has no words; it stays null with `keep_layout` and becomes empty otherwise.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching.
    """
    texts = docs.select(document_key(), text_bytes())
    spans = stored(
        _collect_per_document(_find_repeated_spans(texts, window), "start", "end"),
        "spans",
    )
    deduplicated = remove_spans(
        col("text"), col("start"), col("end"), NON_WHITESPACE, keep_layout
    )
    return (
        texts.join(with_merge_join_hint(spans), "key", "left")
        .select("key.doc_id", deduplicated.alias("cut"))
        .selectExpr(
            "doc_id", "cut.n_words", "cut.n_removed", "string(cut.text) AS text"
        )
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping word spans that together cover all repeated windows."""
    texts = texts.filter("key.doc_id IS NOT NULL")
    segments = stored(_extract_segments(texts, window), "segments")
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("words") < F.max("words")).alias("varied"),
    )
    anchors = stored(anchors.filter("shared").drop("shared"), "anchors")
    shared_segments = stored(
        segments.join(with_merge_join_hint(anchors), "anchor"), "shared"
    )
    flagged_segments = stored(_with_repeated_flag(shared_segments), "judged")

    candidates = _collect_per_document(
        flagged_segments.filter("varied AND NOT repeated"), "anchor", "start", "end"
    )
    candidates = with_merge_join_hint(stored(candidates, "unsure"))
    windows = stored(_extract_windows(texts.join(candidates, "key"), window), "windows")
    return (
        flagged_segments.drop("varied")
        .unionByName(_with_repeated_flag(windows))
        .filter("repeated")
    )


def _with_repeated_flag(spans: DataFrame) -> DataFrame:
    """Add a `repeated` flag for spans that also occur in a document with a lower id."""
    first_occurrences = spans.groupBy("anchor", "words").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    first_occurrences = stored(
        first_occurrences.filter("owner < last").drop("last"), "owners"
    )
    return (
        spans.join(with_merge_join_hint(first_occurrences), ["anchor", "words"], "left")
        .withColumn("repeated", coalesce(col("owner") < col("doc_id"), lit(False)))
        .drop("owner")
    )


def _collect_per_document(spans: DataFrame, *columns: str) -> DataFrame:
    """Collect the columns into parallel arrays per document `key`, bounded by the text length."""
    collected = spans.groupBy("doc_id", "text_hash").agg(
        collect_list(struct(*columns)).alias("listed")
    )
    key = struct("doc_id", "text_hash").alias("key")
    return collected.select(key, *(col("listed")[name].alias(name) for name in columns))


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    @releases_memory
    def generate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch["text"], NON_WHITESPACE)
            if not len(starts := words.window_starts(window)):
                continue
            hashes = words.hashes()
            rolling_hash = RollingHash(hashes)
            anchors = window_anchors(hashes, rolling_hash, starts, window)
            run_starts, n_windows = runs(
                anchors, sizes_to_row_indices(np.maximum(words.counts - window + 1, 0))
            )
            ends = starts[run_starts] + n_windows + window - 1
            yield _build_span_batch(
                batch,
                words,
                rolling_hash,
                anchors[run_starts],
                starts[run_starts],
                ends,
            )

    return texts.mapInArrow(generate_segments, _SPAN_SCHEMA)


def _extract_windows(texts: DataFrame, window: int) -> DataFrame:
    """Expand each text's candidate segments into one row per window."""

    @releases_memory
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch["text"], NON_WHITESPACE)
            n_segments, segment_starts = unpack_lists(batch["start"])
            n_windows = unpack_lists(batch["end"])[1] - segment_starts - window + 1
            starts = concat_ranges(
                segment_starts + np.repeat(words.bounds[:-1], n_segments), n_windows
            )
            anchors = np.repeat(unpack_lists(batch["anchor"])[1], n_windows)
            rolling_hash = RollingHash(words.hashes())
            yield _build_span_batch(
                batch, words, rolling_hash, anchors, starts, starts + window
            )

    return texts.mapInArrow(generate_windows, _SPAN_SCHEMA)


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    rolling_hash: RollingHash,
    anchors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    row_indices = words.text_of(starts)
    doc_id, text_hash = batch["key"].take(row_indices).flatten()
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "text_hash": text_hash,
            "anchor": anchors.view(np.int64),
            "words": rolling_hash.of(starts, ends).view(np.int64),
            "start": (starts - words.bounds[row_indices]).astype(np.int32),
            "end": (ends - words.bounds[row_indices]).astype(np.int32),
        }
    )
