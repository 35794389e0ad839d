import random
from collections import Counter

import numpy as np
import pytest

from chargelens.llm import queries
from chargelens.llm.arrays import RollingHash, mix64
from chargelens.llm.recompression import window_anchors
from chargelens.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_multiset,
    documents,
    generate_words,
    with_clashing_columns,
)


def brute_force_repeated_passages(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_by_window.setdefault(words[i : i + window], doc_id)
    expected = Counter()
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            i for i in starts if first_doc_by_window[words[i : i + window]] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[
            doc_id, len(words), len(removed_positions), deduplicated_text.decode()
        ] += 1
    return expected


def sample_source_spans(
    rng: random.Random, sources: list[list], window: int, n_spans: int
) -> list:
    """Concatenate random source spans, ranging from just under one window to three windows long."""
    words = []
    for source in rng.choices(sources, k=n_spans):
        start = rng.randrange(len(source) // 2)
        words += source[
            start : start + rng.choice([window - 1, window, window + 1, 3 * window])
        ]
    return words


@pytest.mark.parametrize("window", [1, 2, 7, 50, 200])
@pytest.mark.parametrize("vocabulary", [2, 5, 10_000])
def test_identical_windows_get_same_anchor_regardless_of_context(window, vocabulary):
    rng = random.Random(window)
    sources = [
        [rng.randrange(vocabulary) for _ in range(400)],
        [1] * 400,
        [1, 2, 3] * 130,
    ]
    anchor_by_window = {}
    for n_spans in [1, 2, 20] * 8:
        words = sample_source_spans(rng, sources, window, n_spans)
        hashes = mix64(np.array(words, np.uint64) + 1)
        starts = np.arange(len(words) - window + 1)
        for i, anchor in zip(
            starts, window_anchors(hashes, RollingHash(hashes), starts, window)
        ):
            assert (
                anchor_by_window.setdefault(tuple(words[i : i + window]), anchor)
                == anchor
            )


def test_adjacent_windows_share_anchors():
    hashes = mix64(np.arange(1, 20_000, dtype=np.uint64))
    anchors = window_anchors(
        hashes, RollingHash(hashes), np.arange(len(hashes) - 49), 50
    )
    assert len(set(anchors)) < len(anchors) / 15


@pytest.mark.parametrize("window", [4, 50])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    sources = [
        generate_words(rng, 900),
        generate_words(rng, 900, vocabulary=3),
        ["x"] * 300,
        ["a", "B"] * 150,
    ]
    texts = [
        rng.choice([" ", "\n\t"]).join(
            sample_source_spans(
                rng, [*sources, generate_words(rng, 400)], window, n % 6
            )
        )
        for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 30_000) + sources[0])] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    new_passage = " ".join(generate_words(rng, 80))
    rows += [
        rows[5],
        (600, f"{new_passage} {new_passage}"),
        (600, new_passage),
        (None, texts[5]),
        (None, new_passage),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = remove_repeated_passages(docs_df, window, keep_layout=False)
    assert collect_multiset(result_df) == brute_force_repeated_passages(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, " a b  c\n"), (2, "x\n\na b c y\tz"), (3, None)])
    assert sorted(remove_repeated_passages(docs_df, window=3).collect()) == [
        (1, 3, 0, " a b  c\n"),
        (2, 6, 3, "x\n\ny\tz"),
        (3, 0, 0, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_passage_removals_matches_reference_sql(spark, sample_folder):
    removals_df = queries.passage_removals(spark, sample_folder)
    assert_matches_sql(removals_df, "passage_removals", sample_folder)
