import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map

from chargelens.frames import create_small_dataframe
from chargelens.llm import jaccard_join, queries, shingles
from tests.graphs import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_multiset,
    documents,
    generate_words,
    with_clashing_columns,
)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int, threshold: Fraction
) -> Counter:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    roots = find_connected_components(
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right)) and overlap >= threshold * len(left | right)
    )
    min_ids = {}
    for idx, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            min_ids[roots.get(idx, idx)] = min(
                doc_id, min_ids.get(roots.get(idx, idx), doc_id)
            )
    return Counter(
        (r[0], len(shingle_sets[n]), min_ids.get(roots.get(n, n)))
        for n, r in enumerate(rows)
    )


def make_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Build dense clusters, chains and shared passages with similarities above and below the threshold."""

    def apply_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
        return words

    base = generate_words(rng, 120)
    passage = generate_words(rng, 50)
    chain = generate_words(rng, 300)
    texts = [apply_edits(base, rng.randrange(7)) for _ in range(200)]
    texts += [generate_words(rng, rng.randrange(12)) + passage for _ in range(80)]
    texts += [chain[start : start + 80] for start in range(0, 220, 5)]
    texts += [
        generate_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(80)
    ]
    for size in (3, 30, 60, 6000):
        texts += [
            original := generate_words(rng, size),
            *(apply_edits(original, n) for n in (1, 1, 2)),
        ]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["A  B\nÉ", "a b É", "a b é"]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    id_edge_cases = [(rows[1][0], "another text"), (None, texts[2]), (None, "alone")]
    return [*rows, rows[0], rows[0], *id_edge_cases]


@pytest.mark.parametrize(
    ("width", "threshold", "group_texts"),
    [(4, Fraction(85, 100), 128), (5, Fraction(4, 5), 8)],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, group_texts):
    monkeypatch.setattr(jaccard_join, "GROUP_TEXTS", group_texts)
    monkeypatch.setattr(jaccard_join, "SLICE_TEXTS", 2 * group_texts)
    rows = make_near_duplicate_corpus(random.Random(width))
    docs = with_clashing_columns(documents(spark, rows))
    clusters = jaccard_join.cluster_near_duplicates(docs, width, threshold)
    assert collect_multiset(clusters) == brute_force_jaccard_clusters(
        rows, width, threshold
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = list(
        enumerate(text for _, text in make_near_duplicate_corpus(random.Random(3)))
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    shingle_sets = sorted(
        (doc_id, shingle_set(text, 5)) for text, doc_id in first_id_by_text.items()
    )
    expected = Counter(
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left & right and 5 * len(left & right) >= 4 * len(left | right)
    )
    pairs, members = jaccard_join.find_similar_pairs(documents(spark, rows))
    assert (
        Counter((*sorted(ids), jaccard) for *ids, jaccard in pairs.collect())
        == expected
    )
    assert collect_multiset(members) == Counter(
        (doc_id, first_id_by_text[text]) for doc_id, text in rows
    )


def test_counts_exact_and_near_duplicates_per_row(spark):
    rows = make_near_duplicate_corpus(random.Random(8))
    shingle_sets = [shingle_set(text, 5) for _, text in rows]
    n_duplicates = Counter(
        idx
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right)) and 5 * overlap >= 4 * len(left | right)
        for idx in (i, j)
    )
    expected = Counter(
        (doc_id, len(shingle_sets[n]), n_duplicates[n])
        for n, (doc_id, _) in enumerate(rows)
    )
    assert (
        collect_multiset(
            jaccard_join.count_near_duplicates(
                with_clashing_columns(documents(spark, rows))
            )
        )
        == expected
    )


def test_finds_dense_cluster_with_few_group_visits(spark, monkeypatch):
    rng = random.Random(6)
    visits = []
    original_visits = jaccard_join._visits

    def record_visits(members, threshold):
        visits.append(original_visits(members, threshold))
        return visits[-1]

    monkeypatch.setattr(jaccard_join, "_visits", record_visits)
    base = generate_words(rng, 200)
    rows = [
        (n, " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 :]]))
        for n in range(1500)
    ]
    clusters = jaccard_join.cluster_near_duplicates(documents(spark, rows))
    assert collect_multiset(clusters, "component_id") == {(0,): len(rows)}
    assert visits[0].count() < len(rows) / 10


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:n]) for n in (14, 12, 10)
    )
    rows = [
        (5, ten_shingles),
        (3, eight_shingles),
        (3, eight_shingles),
        (None, eight_shingles),
        (4, six_shingles),
        (None, "alone"),
    ]
    rows += [(6, None), (7, None), (8, ""), (8, "")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (3, eight_shingles),
        (4, six_shingles),
        (None, "alone"),
        (6, None),
        (7, None),
        (8, ""),
    ]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_deduplication_is_independent_of_input_order(spark):
    sources = {1: "cab", 2: "abc", 3: "bca"}
    rows = [
        (n, f"text {n}", source) for n, order in sources.items() for source in order
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    docs = docs.withColumn("tags", create_map("source", "doc_id"))
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert collect_multiset(deduped_df, "doc_id", "source") == Counter(
        (n, "a") for n in sources
    )


def test_shingle_counts_ignore_duplicates_across_batches(monkeypatch):
    monkeypatch.setattr(shingles, "_COMPACT_ABOVE_BYTES", 1)
    texts = {1: b"a b c d", 2: b"c d e", 3: b"d x", 4: b"y z"}
    blocks = [
        shingles._build_blocks(
            pa.record_batch({"node": nodes, "text": [texts[n] for n in nodes]}), 1, 0
        )
        for nodes in ([1, 3, 4, 4], [2, 4], [1, 2], [4])
    ]
    (counts,) = shingles._sum_counts(shingles._count_bucket(iter(blocks), n_tallies=2))
    assert dict(zip(*counts.to_pydict().values())) == {1: 2, 2: 2, 3: 1}


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.cluster_near_duplicates(
            documents(spark, []), threshold=Fraction(0)
        )


def test_query_matches_sql_definition(spark, sample_folder):
    clusters = queries.near_duplicate_classes(spark, sample_folder)
    assert_matches_sql(clusters, "near_duplicate_classes", sample_folder)
