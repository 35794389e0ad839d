"""Validate the generic operators against plain Python on multi-partition data."""

import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc

from chargelens.functions.exact import fraction_sort_key
from chargelens.functions.text import city_key, title_case, zip5
from chargelens.operators.components import connected_components
from chargelens.operators.hot_keys import split_hot_keys
from chargelens.operators.joins import prefilter_by_keys
from chargelens.operators.latest import greatest_per_key
from chargelens.operators.ranking import top_n, with_ranks
from chargelens.operators.sequences import detect_value_changes
from chargelens.operators.series import explode_months, explode_years
from tests.builders import NO_COALESCE_CONF, at, make_df, settings, values
from tests.graphs import find_connected_components


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def scores():
    rng = random.Random(5)
    return [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randrange(4), n)
        for n in range(2000)
    ]


def assign_row_numbers(rows):
    ordered = sorted(rows, key=lambda row: (-row[1], row[2]))
    return {row: row_number for row_number, row in enumerate(ordered, 1)}


def test_ranks_are_consecutive_across_partitions(spark, scores):
    global_ranks, team_ranks = assign_row_numbers(scores), {}
    for team in {row[0] for row in scores}:
        team_ranks |= assign_row_numbers(row for row in scores if row[0] == team)
    df = make_df(spark, scores, "team string, score int, id int")
    order = [desc("score"), "id"]

    ranked_df = with_ranks(df, order, {"overall": [], "within": ["team"]})
    assert set(values(ranked_df)) == {
        (*row, global_ranks[row], team_ranks[row]) for row in scores
    }
    by_team_df = with_ranks(df, order, {"within": ["team"]})
    assert set(values(by_team_df)) == {(*row, team_ranks[row]) for row in scores}
    assert values(top_n(df, 3, order, "within", ["team"])) == values(
        by_team_df.filter("within <= 3")
    )
    top_three_df = ranked_df.filter("overall <= 3").drop("within")
    assert values(top_n(df, 3, order, "overall")) == values(top_three_df)


def test_greatest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 5, None, "z"),
        (1, 5, "a", None),
        (1, None, "z", "z"),
        (None, None, None, None),
    ]
    df = make_df(spark, rows * 2, "key int, time int, first string, second string")
    assert values(greatest_per_key(df, ["key"], ["time"], count_as="rows")) == [
        (None, None, None, None, 2),
        (1, 5, "a", None, 6),
    ]


def test_detects_value_changes_within_and_across_buckets(spark):
    rng = random.Random(6)
    rows = sorted(
        (key, at(seconds=second), rng.choice("EEET"))
        for key, count in ((1, 900), (2, 30), (3, 1))
        for second in rng.sample(range(40_000), count)
    )
    result = detect_value_changes(
        make_df(spark, rows, "id int, time timestamp, v string"), "id", "time", "v"
    )
    result = result.selectExpr(
        "id", "time", "v", "previous.time AS t0", "previous.v AS v0"
    )
    assert values(result) == [
        (*row, *previous[1:])
        for _, timeline in groupby(rows, key=lambda row: row[0])
        for previous, row in pairwise(timeline)
        if previous[2] != row[2]
    ]


@pytest.mark.parametrize("edges_per_part", [100, 10**6])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, edges_per_part
):
    monkeypatch.setattr(
        "chargelens.operators.partitions.MOST_GROUP_ROWS", edges_per_part
    )
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(-300, 300)] + [
        (1000, 1000 + n) for n in range(1, 400)
    ]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5600, 6000)) for _ in range(450)
    ]
    edges += [(2**63 - 1, -(2**63)), (0, 1), (1, 0)]

    edges_with_self_loop = make_df(spark, edges + [(9999, 9999)], "a long, b long")
    labels = connected_components(edges_with_self_loop)

    members = defaultdict(list)
    for node, component in values(labels):
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    root_by_node = {node: nodes[0] for nodes in members.values() for node in nodes}
    assert root_by_node == find_connected_components(edges)


def test_prefilter_applies_only_when_key_set_is_known_to_be_small(spark):
    assert values(prefilter_by_keys(spark.range(5), spark.range(3, 9), "id"), "id") == [
        3,
        4,
    ]
    assert prefilter_by_keys(spark.range(5), spark.range(3, 10**9), "id").count() == 5


@pytest.mark.parametrize("hot_key", [-1, None])
def test_split_isolates_all_hot_key_rows_with_few_false_positives(spark, hot_key):
    keys = [hot_key] * 2_000 + list(range(4_000)) * 2
    df = make_df(spark, zip(keys), "key long")
    regular_keys, hot_keys = (
        values(split_df, "key") for split_df in split_hot_keys(df, ["key"])
    )
    assert Counter(regular_keys + hot_keys) == Counter(keys)
    assert set(regular_keys).isdisjoint(hot_keys)
    assert hot_key in hot_keys and len(hot_keys) < 3_000


@pytest.mark.parametrize("size", [0, 3, 100_000])
def test_uniformly_distributed_keys_are_not_hot(spark, size):
    regular_df, hot_df = split_hot_keys(spark.range(size), ["id"])
    assert (regular_df.count(), hot_df.count()) == (size, 0)


def test_date_series_is_empty_when_end_precedes_start(spark):
    assert explode_years(spark.range(2), "year", 1995, 1994).count() == 0
    assert (
        explode_months(
            spark.range(2), "month", date(1995, 1, 1), date(1994, 12, 1)
        ).count()
        == 0
    )
    months = explode_months(
        spark.range(1), "month", date(2023, 12, 31), date(2024, 1, 1)
    )
    assert values(months, "month") == [date(2023, 12, 1), date(2024, 1, 1)]


def test_fractions_sort_exactly(spark):
    max_long = 2**63 - 1
    pairs = [(0, 5), (1, max_long), (1, max_long - 1), (1, 3)]
    pairs += [(max_long - 2, max_long - 1), (max_long - 1, max_long), (max_long, 1)]
    df = make_df(spark, reversed(pairs), "top long, bottom long")
    ordered = df.orderBy(fraction_sort_key(col("top"), col("bottom"))).collect()
    assert list(map(tuple, ordered)) == sorted(pairs, key=lambda pair: Fraction(*pair))


def test_city_labels(spark):
    labels = {
        " upper-o'BREN ": "Upper-O'bren",
        "ÉLAN  (east)/2nd": "Élan  (East)/2nd",
        "a=b`c_d\xa0e\tf\ng.": "A=b`c_D\xa0e\tF\nG.",
        "\t": "\t",
        "  ": None,
    }
    cities = make_df(spark, [(city,) for city in labels], "city string")
    assert dict(values(cities.withColumn("label", title_case(city_key())))) == labels


def test_zip5_restores_leading_zeros_and_strips_suffix(spark):
    variants = [
        "01234",
        "1234",
        " 1234 ",
        "01234-5678",
        "1234-5678",
        "012345678",
        "12345678",
    ]
    expected = dict.fromkeys(variants, "01234") | {"901": "00901"}
    expected |= dict.fromkeys([None, "", "12", "123456", "1234-56", "A1234"])
    codes = make_df(spark, [(code,) for code in expected], "zip string")
    assert dict(values(codes.withColumn("zip5", zip5("zip")))) == expected
