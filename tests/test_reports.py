"""Tests for reports that plain SQL cannot express, and for exact arithmetic in the others."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, lower, regexp_count, size

from chargelens.operators.spelling import find_one_edit_pairs
from chargelens.plans import staging
from chargelens.plans.models import Models
from chargelens.reports import prices, queries, states
from chargelens.reports.city_aliases import resolve_aliases
from tests.builders import STATES, make_df, index_by_key, records, make_station, values
from tests.sql_results import run_reference_sql

BALANCE_SCHEMA = "state_fips string, stations_open bigint, total_ev_count bigint"


def build_staged_stations(spark, rows):
    states_df = make_df(spark, STATES, "dim_states")
    return staging.STATIONS.build(make_df(spark, rows, "stations"), states_df)


def allocate_sequentially(balance):
    station_counts = {state: stations for state, stations, _ in balance}
    for _ in range(math.ceil(Fraction(sum(station_counts.values()), 10))):
        _, lowest_ratio_state = min(
            (Fraction(station_counts[state], evs), state) for state, _, evs in balance
        )
        station_counts[lowest_ratio_state] += 1
    return [(state, station_counts[state] - stations) for state, stations, _ in balance]


def random_balance(seed):
    rng = random.Random(seed)
    station_counts = [0, 0, 1, 10, 20, 333, 4000]
    ev_counts = [1, 100, 200, 3000, 999_983]
    return [
        (f"{state:02d}", rng.choice(station_counts), rng.choice(ev_counts))
        for state in range(20)
    ]


@pytest.mark.parametrize(
    "balance",
    [
        *map(random_balance, range(4)),
        [("01", 0, 5), ("02", 0, 9)],
        [("01", 0, 5), ("02", 0, 900), ("03", 0, 7), ("04", 11, 10**6)],
        [("01", 50, 1000), ("02", 50, 1000), ("03", 50, 1000), ("04", 1, 1)],
        [("01", 5, 10**17), ("02", 5, 10**17 + 1)],
        [("01", 7, 3)],
    ],
)
def test_allocation_matches_sequential_greedy_allocation(spark, balance):
    result_df = states.allocate_stations(make_df(spark, balance, BALANCE_SCHEMA))
    assert values(result_df, "state_fips", "allocated") == allocate_sequentially(
        balance
    )


def test_allocation_scales_to_large_budgets(spark):
    balance = [("01", 10**11, 3), ("02", 10**11, 3), ("03", 10**12 + 1, 1)]
    result_df = states.allocate_stations(make_df(spark, balance, BALANCE_SCHEMA))
    assert values(result_df, "state_fips", "allocated") == [
        ("01", 6 * 10**10 + 1),
        ("02", 6 * 10**10),
        ("03", 0),
    ]


def test_shortfall_is_exact_beyond_double_precision(spark):
    balance = [("01", 10, 10**17 + 1), ("02", 10, 10**17)]
    result_df = states.rank_shortfalls(make_df(spark, balance, BALANCE_SCHEMA))
    assert values(result_df, "state_fips", "station_shortfall") == [
        ("01", 1),
        ("02", 0),
    ]


def test_supply_fit_matches_least_squares_regression(spark, sample_folder):
    sql = "FROM result WHERE stations_open > 0 ORDER BY state_fips"
    balance_pdf = run_reference_sql(
        "state_supply_and_demand", sample_folder, sql
    ).to_pandas()
    log_evs = np.log(balance_pdf.total_ev_count)
    slope, intercept = np.polyfit(log_evs, np.log(balance_pdf.stations_open), 1)

    result_pdf = (
        queries.supply_demand_fit(spark, sample_folder).orderBy("state_fips").toPandas()
    )

    assert result_pdf[balance_pdf.columns].equals(balance_pdf)
    assert np.allclose(result_pdf.elasticity, slope)
    assert np.allclose(
        result_pdf.expected_stations, np.exp(intercept + slope * log_evs)
    )
    assert np.allclose(
        result_pdf.supply_ratio * result_pdf.expected_stations,
        balance_pdf.stations_open,
    )


def test_supply_fit_requires_two_distinct_ev_counts(spark):
    result_df = states.fit_supply_to_demand(
        make_df(spark, [("01", 3, 70), ("02", 9, 70), ("03", 0, 5)], BALANCE_SCHEMA)
    )
    assert (
        values(result_df, "elasticity", "expected_stations", "supply_ratio")
        == [(None,) * 3] * 2
    )


PRICING_CASES = {
    "$0.39 per kWh": [("energy", 0.39)],
    "Members: $0.20/kWh\nOthers: $.25 / KWH": [("energy", 0.20), ("energy", 0.25)],
    '8¢/kWh off-peak, see "rates" on screen': [("energy", 0.08)],
    "64 cents a kWh; idle fee $0.43/min": [("energy", 0.64), ("idle", 25.8)],
    "$0.30/kWh, $1/minute idle fee": [("energy", 0.3), ("idle", 60)],
    "$2/hr idle fee $0.50/min": [("time", 2), ("idle", 30)],
    "$0.15 per minute + $1 to connect": [("time", 9), ("session", 1)],
    "First 2 hours free, then $5.00/hr": [("time", 5)],
    "Free for guests, otherwise $3.50 per session": [("session", 3.5)],
    "Session fee: $2; $1.50 an hour": [("session", 2), ("time", 1.5)],
    "No charge": [("session", 0)],
    "FREE.": [("session", 0)],
    "Parking fee applies": [],
    "Parking fee $3/hour": [],
    "Parking: $3/hour": [],
    "Parking: free": [],
    "$0.30/kWh Parking: $3/hour": [("energy", 0.3)],
    "$0.30-$0.45/kWh or 20 to 25 cents a kWh": [
        ("energy", p) for p in (0.3, 0.45, 0.2, 0.25)
    ],
    "0.35 USD/kWh; USD 2 per session": [("energy", 0.35), ("session", 2)],
    "$5 per 30 minutes, $1,200 a year, 7 kWh": [("time", 10)],
    "Bay 1: No charge. Bay 2: $3.50 per hour": [("session", 0), ("time", 3.5)],
    "$12 overnight": [("unread", None)],
    "€0,40/kWh": [("unread", None)],
    "": [],
    "Bay 1: ask staff. " * 2000 + "Bay 2: $0.41/kWh": [("energy", 0.41)],
}


def test_extracts_prices_from_anywhere_in_text(spark):
    texts_df = make_df(spark, [(text,) for text in PRICING_CASES], "text string")
    result_rows = records(
        texts_df.withColumn("quotes", prices.extract_price_quotes(col("text")))
    )
    assert {
        row["text"]: [
            (q["price_kind"], q["price"] and float(q["price"])) for q in row["quotes"]
        ]
        for row in result_rows
    } == PRICING_CASES


def test_station_with_multiple_prices_is_counted_once(spark):
    rows = [
        make_station(1, ev_pricing="$0.10/kWh, $0.20/kWh or $0.30/kWh; $1 per session"),
        *[make_station(2, ev_pricing="$0.50 per kWh", ev_network=" VOLT")] * 2,
        make_station(6, ev_pricing="$12 overnight"),
        make_station(3, ev_pricing="80 cents a kWh", ev_network=None),
        make_station(4, ev_pricing="$9/kWh", state="BI"),
        make_station(5, ev_pricing="Ask at the desk"),
    ]

    comparison_df = prices.compare_prices(build_staged_stations(spark, rows))
    rows_by_key = index_by_key(comparison_df, "state_fips", "ev_network", "price_kind")

    assert len(rows_by_key) == 5
    unparsed = rows_by_key["01", "volt", "unread"]
    assert (unparsed["priced_stations"], unparsed["unit"], unparsed["mean_price"]) == (
        1,
        None,
        None,
    )
    assert rows_by_key["01", "volt", "energy"] == pytest.approx(
        {
            "state_fips": "01",
            "ev_network": "volt",
            "price_kind": "energy",
            "unit": "USD/kWh",
        }
        | {"priced_stations": 3, "min_price": 0.1, "mean_price": 0.4, "max_price": 0.5}
        | {"state_mean_price": 0.5, "above_state_pct": -20}
    )
    assert rows_by_key["01", None, "energy"]["above_state_pct"] == pytest.approx(60)


def test_extracts_every_amount_from_realistic_pricing_text(spark, sample_folder):
    priced_df = Models.of_folder(spark, sample_folder)["stations"].dropna(
        subset="ev_pricing"
    )
    amount_count = regexp_count("ev_pricing", lit(r"\$|¢|cents"))
    assert priced_df.where(amount_count > 0).count() > 1000
    assert (
        priced_df.where(
            size(prices.extract_price_quotes(col("ev_pricing"))) < amount_count
        ).count()
        == 0
    )


def test_one_edit_pairs_match_brute_force(spark):
    words = {
        "".join(word)
        for n in (1, 2, 3, 4)
        for word in itertools.product("ab1é", repeat=n)
    }

    def generate_edits(word):
        for position in range(len(word) + 1):
            head, tail = word[:position], word[position:]
            yield from (head + letter + tail for letter in "abé")
            if tail[:1].isalpha():
                yield from (head + letter + tail[1:] for letter in ("", *"abé"))
            if len(tail) > 1 and tail[:2].isalpha():
                yield head + tail[1] + tail[0] + tail[2:]

    rows = [("here", word) for word in words] + [("elsewhere", "abc")]
    pairs_df = find_one_edit_pairs(
        make_df(spark, rows, "area string, word string"), "area", "word"
    )

    expected = {
        (word, other)
        for word in words
        for other in words & set(generate_edits(word)) - {word}
    }
    assert values(
        pairs_df.selectExpr("left.word AS one", "right.word AS other")
    ) == sorted(expected)


def test_aliases_require_similar_spelling_and_nearby_location(spark):
    def make_city_stations(city, count=1, **overrides):
        return [make_station(city=city, **overrides)] * count

    rows = [
        *make_city_stations("St. Élan Heights", 5),
        *make_city_stations("saint elan\xa0hts", 2),
        *make_city_stations("St.  Élan\tHeights"),
        *make_city_stations("St. Ean Heights"),
        *make_city_stations("Ashbury", 9),
        *make_city_stations("Ashbury", latitude=-100.0, longitude=40.0),
        *make_city_stations("Ashbury", latitude=40.0, longitude=100.0),
        *make_city_stations("Ahsbury", 2),
        *make_city_stations("Ahsbry"),
        *make_city_stations("Ashburn", 3, latitude=43.0),
        *make_city_stations("Ashbury", state="BI"),
        *make_city_stations("Ashburry", latitude=None),
        *make_city_stations("Ward 12", 4),
        *make_city_stations("Ward 13"),
        *make_city_stations("Lee", 4),
        *make_city_stations("Lea"),
        *make_city_stations("-"),
        *make_city_stations(" "),
    ]

    rows_by_city = index_by_key(
        resolve_aliases(build_staged_stations(spark, rows)), "state_fips", "city"
    )

    aliases = {
        city: (row["canonical_city"], row["match_kind"], row["merged_stations"])
        for (_, city), row in rows_by_city.items()
        if row["match_kind"] != "canonical"
    }
    assert aliases == {
        "Saint Elan\xa0hts": ("St. Élan Heights", "variant", 9),
        "St.  Élan\tHeights": ("St. Élan Heights", "variant", 9),
        "St. Ean Heights": ("St. Élan Heights", "typo", 9),
        "Ahsbury": ("Ashbury", "typo", 14),
        "Ahsbry": ("Ashbury", "typo", 14),
    }
    assert len(rows_by_city) == 15


def test_aliases_cover_city_fact_table_and_preserve_station_counts(
    spark, awkward_folder
):
    fact_rows = run_reference_sql("fct_stations_by_city", awkward_folder).to_pylist()

    rows_by_city = index_by_key(
        queries.city_alias_resolution(spark, awkward_folder), "state_fips", "city"
    )

    expected_counts = {
        (row["state_fips"], row["city"]): row["total_stations"] for row in fact_rows
    }
    assert {
        city: row["total_stations"] for city, row in rows_by_city.items()
    } == expected_counts
    canonical = {
        city: row
        for city, row in rows_by_city.items()
        if row["match_kind"] == "canonical"
    }
    assert {
        (state, row["canonical_city"]) for (state, _), row in rows_by_city.items()
    } == set(canonical)
    assert sum(row["merged_stations"] for row in canonical.values()) == sum(
        expected_counts.values()
    )


def test_injected_typos_resolve_to_original_city(spark, sample_folder):
    sql = (
        "SELECT DISTINCT ON (state_fips, city_key) * FROM result WHERE length(city_key) > 6 "
        "QUALIFY count() OVER (PARTITION BY state_fips, city_key) >= 5 ORDER BY id"
    )
    # For each larger city, copy one station and inject a typo into its city name.
    typo_rows = [
        row | {"city": f"{row['city_key'][:-2]}x{row['city_key'][-2:]}"}
        for row in run_reference_sql("known_stations", sample_folder, sql).to_pylist()
    ]
    models = Models.of_folder(spark, sample_folder)
    models["stations"] = models["stations"].union(make_df(spark, typo_rows, "stations"))

    resolved_df = resolve_aliases(models["stg_stations"]).withColumn(
        "city", lower("city")
    )

    rows_by_city = index_by_key(resolved_df, "state_fips", "city")
    canonical = {key: row["canonical_city"] for key, row in rows_by_city.items()}
    matches_original = [
        canonical[row["state_fips"], row["city"]]
        == canonical[row["state_fips"], row["city_key"]]
        for row in typo_rows
    ]
    assert len(typo_rows) > 300
    assert np.mean(matches_original) >= 0.95
    original_cities = {
        (r["state_fips"], canonical[r["state_fips"], r["city_key"]]) for r in typo_rows
    }
    assert len(original_cities) >= 0.99 * len(typo_rows)
