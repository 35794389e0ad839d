import math

import numpy as np
import pytest

from chargelens.llm import pruned_graph, queries, vector_search
from tests.llm.corpora import read_sample_rows, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scores = [
            (-float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(expected)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = [{(row[0], *row[2:]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def generate_vectors(shape: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(9)
    noise = rng.normal(size=(n, 48))
    if shape == "clusters":
        return rng.normal(size=(30, 48))[rng.integers(30, size=n)] + noise / 10
    if shape == "a third in one clump":
        return np.where(rng.random((n, 1)) < 1 / 3, noise[0] + noise / 1000, noise)
    return noise * rng.lognormal(0, 1, (n, 1)) if shape == "varied lengths" else noise


@pytest.mark.parametrize(
    "shape", ["even", "clusters", "a third in one clump", "varied lengths"]
)
def test_single_graph_recall_exceeds_90_percent(shape):
    vectors = generate_vectors(shape, 3000)
    graph = pruned_graph.build(vectors, *vector_search.GraphSettings())
    approx_knn = pruned_graph.search(
        vectors, graph, vectors[::20], vector_search.BEAM_WIDTH
    )[:, :20]
    exact_knn = np.argsort(-vectors[::20] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len({*actual} & {*expected}) / 20
                for actual, expected in zip(approx_knn, exact_knn)
            ]
        )
        > 0.9
    )


def test_merges_results_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 30)
    rows = list(enumerate(generate_vectors("even", 1000).tolist()))
    embeddings_df = table(spark, rows, VECTOR_SCHEMA)
    index_df = vector_search.build_index(embeddings_df, shard_rows=400)
    assert (index_df.count(), index_df.select("shard").distinct().count()) == (1000, 3)
    actual = vector_search.nearest(
        index_df, embeddings_df.filter("vec_id % 20 = 0")
    ).collect()
    assert len(actual) == 50 * 20
    assert recall(actual, brute_force_knn(rows, rows[::20], 20)) > 0.99


def test_ignores_invalid_and_duplicate_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(n, [1.0, 2.0]) for n in range(40)]
    valid_rows += [
        (50, [2.0, 1.5]),
        (51, [-1.0, -1.0]),
        (52, [1e30, 0.0]),
        (53, [1e-30, 0.0]),
    ]
    valid_rows += [(60, [1.0, 0.0, 0.0]), (61, [0.0, -1.0, 0.0]), (70, [3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 80),
        (None, [9.0, 9.0]),
        valid_rows[0],
        valid_rows[40],
    ]
    embeddings_df = with_clashing_columns(
        table(spark, valid_rows + ignored_rows, VECTOR_SCHEMA)
    )
    result_df = vector_search.nearest(
        vector_search.build_index(embeddings_df, k=3), embeddings_df, k=3
    )
    assert sorted(result_df.collect()) == brute_force_knn(valid_rows, valid_rows, 3)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        vector_search.nearest(vector_search.build_index(empty_df), empty_df).collect()
        == []
    )


def test_nearest_vectors_recall_exceeds_99_percent_on_sample(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        recall(queries.nearest_vectors(spark, sample_folder).collect(), expected) > 0.99
    )
