from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from chargelens.llm import queries
from chargelens.llm.mixing import MixtureLevel, Mixture, MixtureConfig
from chargelens.llm.tables import document_key
from tests.llm.corpora import collect_multiset, table, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, size long"
)
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2, "books/en": 1}),
    MixtureLevel("source"),
]
AVAILABLE_BY_STRATUM = {
    ("web", "en", "a"): 5000,
    ("web", "en", "b"): 100,
    ("web", "de", "a"): 200,
    ("books", "en", "a"): 1000,
    ("books", None, None): 1000,
    ("spam", "en", "a"): 1000,
}


def make_corpus(spark, extra_rows=()):
    paths = [
        path
        for path, n_tokens in AVAILABLE_BY_STRATUM.items()
        for _ in range(n_tokens // 20)
    ]
    rows = [(n, f"text {n}", *path, 20) for n, path in enumerate(paths)]
    return with_clashing_columns(table(spark, [*rows, *extra_rows], DOCUMENT_SCHEMA))


def sum_sampled_by_path(draws) -> dict:
    return {
        tuple(path): n for path, n in draws.groupBy("path").sum("n_taken").collect()
    }


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        # Web keeps its full 3,003-token quota even though two of its three strata are exhausted.
        (4004, 2, [2403, 200, 400, 500, 501]),
        # Web can fill only 5,300 of its 5,400-token quota, so the shortfall is reallocated to books.
        (7200, 1, [5000, 100, 200, 950, 950]),
        (10**15, 3, [15_000, 300, 600, 3000, 3000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    mixture = Mixture(
        make_corpus(spark),
        MixtureConfig(LEVELS, total, max_epochs=max_epochs),
        col("size"),
    )
    assert sum_sampled_by_path(mixture.draws()) == dict(
        zip(AVAILABLE_BY_STRATUM, expected)
    )


def test_stratum_samples_full_epochs_then_partial_epoch_in_seeded_order(
    spark, many_partitions
):
    docs = table(
        spark,
        [(n, "", "web", "en", "a", 1 + n % 9) for n in range(300)],
        DOCUMENT_SCHEMA,
    )
    config = MixtureConfig(LEVELS, total_tokens=2000, max_epochs=2, seed=11)
    sort_key = xxhash64(lit(11), lit(1).cast("long"), document_key())
    candidates = [(row, 0) for row in docs.collect()] + [
        (r, 1) for r in docs.orderBy(sort_key).collect()
    ]
    expected, remaining_tokens = [], 2000
    for row, epoch in candidates:
        expected += [(row.doc_id, epoch, min(row.size, remaining_tokens))] * (
            remaining_tokens > 0
        )
        remaining_tokens -= row.size

    mixture = Mixture(docs, config, col("size"))
    assert collect_multiset(mixture.draws(), "doc_id", "epoch", "n_taken") == Counter(
        expected
    )
    assert collect_multiset(mixture.documents(), "doc_id") == Counter(
        draw[:1] for draw in expected
    )
    reseeded = Mixture(docs, replace(config, seed=12), col("size"))
    assert collect_multiset(reseeded.draws(), "doc_id", "epoch", "n_taken") != Counter(
        expected
    )


def test_sampling_skips_empty_documents_and_keeps_duplicates(spark):
    extra_rows = [(900, None, "web", "en", "b", None), (901, "", "web", "en", "b", 0)]
    extra_rows += [(None, "x" * 100_000, None, None, None, 10**6)] * 2
    docs = make_corpus(spark, extra_rows)
    sampled_df = Mixture(docs, MixtureConfig(LEVELS), col("size")).documents()
    assert collect_multiset(sampled_df) == collect_multiset(
        docs.filter("size > 0 AND NOT domain <=> 'spam'")
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        Mixture(table(spark, [], DOCUMENT_SCHEMA), MixtureConfig(LEVELS), col("size"))
        .draws()
        .collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig([MixtureLevel("source", {"a": -1})])


def test_query_token_shares_match_domain_weights(spark, sample_folder):
    draws = queries.mixture_draws(spark, sample_folder)
    tokens = dict(draws.groupBy("domain").sum("n_taken").collect())
    shares = {domain: 100 * n / sum(tokens.values()) for domain, n in tokens.items()}
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.001)
