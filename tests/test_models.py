"""Validate the eleven models against hand-computed results for twelve stations."""

from datetime import date, datetime

import pytest

from chargelens.plans.models import Models
from tests.builders import make_df, index_by_key, make_station, values

STATES = [
    ("06", "Calder", "CA", "West"),
    ("23", "Merrow", "ME", "Northeast"),
    ("37", "North Cove", "NC", "South"),
    ("41", "Orrin", "OR", "West"),
    ("56", "Wyvern", "WY", "West"),
    ("72", "Port Reef", "PR", "Territory"),
]

# State, city, status, port counts (Level 1, Level 2, DC fast), network and open date.
STATIONS = [
    ("CA", "san marco", "E", None, 4, None, "A", date(2020, 3, 1)),
    ("ca", "San Marco ", "E", 1, None, 2, "B", date(2022, 7, 15)),
    ("CA", "SAN MARCO", "P", None, 6, 0, "A", date(2023, 1, 1)),
    ("CA", "  ", "T", None, 2, None, None, date(2022, 12, 31)),
    ("CA", None, "E", None, None, None, "A", None),
    ("CA", "Fernley", "E", None, 1, None, "C", date(1990, 5, 5)),
    ("OR", "Portside", "E", None, 2, 1, "A", date(2021, 6, 1)),
    ("ME", "Portside", "P", None, 2, None, None, date(2030, 1, 1)),
    ("NC", "weston-o'SALE", "E", None, None, 4, "B", date(2030, 1, 1)),
    ("PR", "San Jorge", "E", None, 2, None, "A", date(2019, 9, 9)),
    ("GU", "Dunmore", "E", None, 2, None, "A", date(2020, 1, 1)),
    (" CA", "Fernley", "E", None, 2, None, "A", date(2020, 1, 1)),
]
COLUMNS = (
    "state city status_code ev_level1_evse_num ev_level2_evse_num ev_dc_fast_num "
    "ev_network open_date"
).split()

REGISTRATIONS = [
    ("Calder", 2021, 60, 40),
    ("Calder", 2022, 150, 50),
    ("Calder", 2024, 240, 60),
    ("Orrin", 2023, 0, 0),
    ("Orrin", 2024, 10, 10),
    ("Merrow", 2022, 3, 1),
    ("Wyvern", 2024, 5, 5),
    ("calder", 2024, 1, 1),
]
POPULATION = {
    "06": 10**6,
    "41": 200_000,
    "23": 100_000,
    "56": 50_000,
    "72": 300_000,
    "66": 150_000,
}


@pytest.fixture
def models(spark):
    tables = {
        "dim_states": STATES,
        "stations": [
            make_station(n, **dict(zip(COLUMNS, row)))
            for n, row in enumerate(STATIONS, 1)
        ],
        "ev_registrations": REGISTRATIONS,
        "state_population": [
            (state_fips, "Any name", population, 2024, datetime(2024, 6, 1))
            for state_fips, population in POPULATION.items()
        ],
    }
    return Models(lambda name: make_df(spark, tables[name], name), date(2024, 12, 31))


def get_column_values(row, columns):
    return tuple(row[column] for column in columns.split())


def test_staging_state_join_ignores_case_but_not_whitespace(models):
    assert values(models["stg_stations"], "station_id") == list(range(1, 11))
    assert index_by_key(models["stg_stations"], "station_id")[2]["state_abbr"] == "CA"
    assert values(models["stg_population"], "state_name")[0] == "Calder"
    assert (models["stg_population"].count(), models["stg_registrations"].count()) == (
        5,
        7,
    )


def test_state_fact_counts_every_status(models):
    fact = index_by_key(models["fct_stations_by_state"], "state_abbr")
    assert set(fact) == {"CA", "OR", "ME", "NC", "PR"}
    assert tuple(fact["CA"].values())[3:] == (
        *(6, 4, 1, 1, 1),
        *(1, 13, 2, 16),
        *(3, date(1990, 5, 5), date(2023, 1, 1)),
    )
    assert fact["ME"]["distinct_networks"] == 0


def test_city_fact_normalizes_case_and_whitespace(models):
    fact = index_by_key(models["fct_stations_by_city"], "state_abbr", "city")
    assert len(fact) == 6
    assert get_column_values(
        fact["CA", "San Marco"], "total_stations stations_open total_ports"
    ) == (3, 2, 13)


def test_yearly_series_is_gap_free_and_excludes_openings_before_start_year(models):
    series = index_by_key(
        models["fct_stations_by_state_year"], "state_abbr", "vintage_year"
    )
    assert len(series) == 6 * 30
    assert [series["CA", year]["new_stations"] for year in range(2019, 2025)] == [
        0,
        1,
        0,
        2,
        0,
        0,
    ]
    assert get_column_values(
        series["CA", 2024], "cumulative_stations cumulative_total_ports"
    ) == (3, 9)
    assert {
        series[state, 2024]["cumulative_stations"] for state in ("ME", "NC", "WY")
    } == {0}


def test_adoption_growth_spans_year_gaps_and_is_null_for_zero_prior_total(models):
    fact = index_by_key(
        models["fct_ev_adoption_by_state_year"], "state_abbr", "registration_year"
    )
    assert [fact["CA", year]["yoy_growth_pct"] for year in (2021, 2022, 2024)] == [
        None,
        100,
        50,
    ]
    assert get_column_values(fact["OR", 2023], "bev_share phev_share") == (None, None)
    assert get_column_values(fact["OR", 2024], "prior_year_total yoy_growth_pct") == (
        0,
        None,
    )


def test_overview_uses_latest_year_per_state(models):
    mart = index_by_key(models["mart_state_ev_overview"], "state_abbr")
    ratio_cols = "stations_per_100k_pop evs_per_open_station avg_l2_per_open_station"
    assert "WY" not in mart
    assert get_column_values(mart["CA"], f"ev_data_year {ratio_cols}") == (
        2024,
        0.6,
        75.0,
        3.25,
    )
    assert get_column_values(mart["ME"], f"ev_data_year {ratio_cols}") == (
        2022,
        1.0,
        None,
        None,
    )
    assert get_column_values(mart["NC"], f"ev_data_year {ratio_cols}") == (
        None,
        None,
        None,
        0.0,
    )


def test_growth_trends(models):
    mart = index_by_key(models["mart_ev_growth_trends"], "state_abbr", "year")
    growth = [
        mart["CA", year]["stations_yoy_growth_pct"] for year in (2020, 2021, 2022)
    ]
    assert growth == [None, 0, 200]
    assert [mart["CA", year]["evs_per_station"] for year in (2023, 2024)] == [None, 100]


def test_region_totals_include_only_states_with_stations(models):
    mart = index_by_key(models["mart_stations_by_region"], "census_region")
    total_cols = "state_count total_stations total_ev_count population"
    assert get_column_values(mart["West"], total_cols) == (2, 7, 320, 1_200_000)
    assert get_column_values(mart["Territory"], total_cols) == (1, 1, None, 300_000)
    assert "Midwest" not in mart


def test_city_ranking_breaks_ties_by_name_then_state(models):
    ranked = models["mart_top_cities"]
    assert values(ranked, "national_rank", "city", "state_abbr", "state_rank") == [
        (1, "San Marco", "CA", 1),
        (2, "Fernley", "CA", 2),
        (3, "Portside", "ME", 1),
        (4, "Portside", "OR", 1),
        (5, "San Jorge", "PR", 1),
        (6, "Weston-O'sale", "NC", 1),
    ]
