import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chargelens.llm import decontamination, queries
from chargelens.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_multiset,
    documents,
    generate_words,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set, list]:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        width = min(len(item := split_words(item)), 10)
        ngrams = {
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        }
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1000])
def test_benchmark_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(10)
    passages = [generate_words(rng, size) for size in (1, 2, 9, 10, 11, *[40] * 10)]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[5],
        (100, items[6][1]),
        (7, "Ünï cödé\xa0nbsp"),
        (None, "one"),
        (20, None),
    ]
    items += [(21, " ?! ")]

    def make_text_with_quotes() -> str:
        quotes = [
            rng.choice(passages)[rng.randrange(3) : rng.randint(8, 14)]
            for _ in range(3)
        ]
        words = [
            word
            for quote in quotes
            for word in generate_words(rng, rng.randrange(3)) + quote
        ]
        return rng.choice([" ", ", ", "_\n"]).join(words).upper()

    texts = [
        *(make_text_with_quotes() for _ in range(120)),
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 9000) + passages[3]),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark = table(spark, items, ITEM_SCHEMA)
    actual = decontamination.find_benchmark_hits(
        docs, benchmark, block_bytes=block_bytes
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        hit_positions = {
            pos for span in zip(row.span_starts, row.span_ends) for pos in range(*span)
        }
        expected = brute_force_contamination(dict(rows)[row.doc_id], items)
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == expected and row.n_hit == len(hit_positions)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    items = pa.table({"item_id": ["1", "2"], "text": [b"red green", b"green blue"]})
    null_lists = pa.nulls(2, pa.list_(pa.int64()))
    hits = decontamination.NgramIndex(items, 10).scan(
        pa.array([b"blue green blue", b"red blue"]), null_lists, null_lists
    )
    assert hits.field("item_ids").to_pylist() == [["2"], []]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "Intro.\nTwo plus two? Four!\nOutro."),
        (2, "Two plus three."),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark = table(spark, [(1, "two plus two: four")], ITEM_SCHEMA)
    assert collect_multiset(
        decontamination.drop_contaminated(docs, benchmark)
    ) == collect_multiset(docs.filter("doc_id > 1"))
    cleaned_df = decontamination.cut_contaminated_spans(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert sorted(collect_multiset(cleaned_df, "doc_id", "text")) == [
        (1, "Intro.\nOutro."),
        *rows[1:],
    ]


def test_empty_tables_have_no_hits(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = table(spark, [(1, "a")], ITEM_SCHEMA)
    assert decontamination.find_benchmark_hits(docs.limit(0), benchmark).collect() == []
    assert decontamination.find_benchmark_hits(docs, benchmark.limit(0)).first() == (
        1,
        2,
        0,
        [],
        [],
        [],
    )


def test_query_matches_sql_definition(spark, sample_folder):
    hits = queries.benchmark_contamination(spark, sample_folder)
    assert_matches_sql(hits, "benchmark_contamination", sample_folder)
