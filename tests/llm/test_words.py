import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chargelens.llm.arrays import sort_with_indices
from chargelens.llm.tables import with_exclusive_prefix_sums
from chargelens.llm.words import NON_WHITESPACE, WordCache, Words
from tests.llm.corpora import table

TEXTS = st.lists(st.none() | st.text("aAb \n\t\x00é中", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_by_content(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], NON_WHITESPACE)
    expected = [re.findall(rb"[^ \t-\r]+", (text or "").encode()) for text in texts]
    actual = words.strings().to_pylist()
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * 40,
        "x" * 41,
    ]
    assert len(set(Words(pa.array(variants), NON_WHITESPACE).hashes())) == len(variants)


def test_splits_words_over_max_length():
    words = Words(
        pa.array(["abcdefg hi", None, "jkl"]), NON_WHITESPACE
    ).split_longer_than(3)
    assert words.strings().to_pylist() == [b"abc", b"def", b"g", b"hi", b"jkl"]
    assert words.counts.tolist() == [4, 0, 1]


def test_word_removal_optionally_preserves_whitespace():
    words = Words(pa.array([" a  b\nc d\n", None, " e  f "]), NON_WHITESPACE)
    removal_mask = np.array([False, False, True, False, False, False])
    assert words.without(removal_mask, keep_layout=True).to_pylist() == [
        b"a  b\nd\n",
        None,
        b" e  f ",
    ]
    assert words.without(removal_mask, keep_layout=False).to_pylist() == [
        b"a b d",
        b"",
        b"e f",
    ]


def test_word_cache_evicts_newest_entries_when_full():
    cache = WordCache(capacity=2)
    cache.number(pa.array([b"a", b"b", b"c"], pa.large_binary()))
    word_ids, n_cached, new_words = cache.number(
        pa.array([b"c", b"a", b"c"], pa.large_binary())
    )
    assert (word_ids.tolist(), n_cached, new_words.to_pylist()) == (
        [1, 0, 1],
        1,
        [b"c"],
    )


def test_sort_with_indices_handles_keys_too_wide_to_pack():
    for max_key in (9, 2**62):
        keys, indices = sort_with_indices(np.array([max_key, 0, max_key, 5]))
        assert (keys.tolist(), indices.tolist()) == (
            [0, 5, max_key, max_key],
            [1, 3, 0, 2],
        )


def test_prefix_sums_carry_across_partitions_of_hot_key(spark, many_partitions):
    rows_per_key = {"hot": 500, None: 120, "small": 3}
    rows = [
        (key, n, n % 7) for key, n_rows in rows_per_key.items() for n in range(n_rows)
    ]
    df = table(spark, rows, "key string, n int, amount long")
    actual = with_exclusive_prefix_sums(
        df, ["key"], ["n"], {"before": col("amount")}
    ).collect()
    expected_sums = [0, *accumulate(n % 7 for n in range(500))]
    assert len(actual) == len(rows)
    assert all(row.before == expected_sums[row.n] for row in actual)
