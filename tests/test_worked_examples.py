"""Test report queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from chargelens.catalog import get_all_queries
from tests.builders import at, may_date, make_station, values, write_inputs

FAST_CHARGER_FIELDS = {"ev_dc_fast_num": 4}
REGISTRATIONS = [
    ("Alder", 2023, 10, 10),
    ("Alder", 2024, 500, 100),
    ("Alder", 2024, 400, 900),
    ("Birch", 2023, 50, None),
    ("Birch", 2024, 200, 100),
]


@pytest.fixture
def query(spark, tmp_path):
    return lambda query_name, **tables: get_all_queries()[query_name](
        spark, write_inputs(tmp_path, **tables)
    )


def seen(day, station_id, **overrides):
    return {"snapshot_date": may_date(day), **make_station(station_id, **overrides)}


def opened(year, **overrides):
    return make_station(open_date=year and date(year, 6, 1), **overrides)


def test_snapshot_diff(query):
    rows = [
        seen(1, 1),
        seen(2, 1, updated_at=at(days=1)),
        seen(9, 1, date_last_confirmed=None),
    ]
    rows += [seen(1, 2), seen(9, 2), seen(1, 3), seen(2, 3, city=None, status_code="T")]
    rows += [seen(9, 3, updated_at=at(days=-1)), seen(9, 3, city=None, status_code="T")]
    rows += [
        seen(day, 4, ev_level1_evse_num=2, ev_level2_evse_num=None) for day in (1, 2)
    ]
    assert values(query("snapshot_diff", station_snapshots=[*rows, seen(9, 4)])) == [
        (may_date(2), 2, may_date(1), "removed", None),
        (may_date(2), 3, may_date(1), "changed", "city,status_code"),
        (may_date(9), 2, may_date(2), "added", None),
        (
            may_date(9),
            4,
            may_date(2),
            "changed",
            "ev_level1_evse_num,ev_level2_evse_num",
        ),
    ]


def test_state_stock_by_snapshot(query):
    rows = [seen(1, 1), seen(1, 1), seen(1, 2, status_code="T"), seen(1, 3), seen(4, 2)]
    rows += [
        seen(4, 1, state="bi"),
        seen(4, 3, state=" AL"),
        seen(4, 4, status_code="P"),
    ]
    stock_df = query("state_stock_by_snapshot", station_snapshots=rows)
    assert values(stock_df.filter("state_fips <= '05'")) == [
        ("01", may_date(1), 3, 2, None, None),
        ("01", may_date(4), 2, 1, 1, 2),
        ("02", may_date(1), 0, 0, None, None),
        ("02", may_date(4), 1, 1, 1, 0),
        ("05", may_date(1), 0, 0, None, None),
        ("05", may_date(4), 0, 0, 0, 0),
    ]


def test_series_restatement(query):
    def make_snapshot_with_open_year(day, station_id, open_year, **overrides):
        return seen(day, station_id, open_date=date(open_year, 1, 1), **overrides)

    rows = [
        make_snapshot_with_open_year(1, 1, 2023),
        make_snapshot_with_open_year(1, 2, 2026),
        make_snapshot_with_open_year(1, 3, 1994),
    ]
    rows += [
        make_snapshot_with_open_year(3, 1, 2021, status_code="T"),
        make_snapshot_with_open_year(3, 2, 2026, status_code="P"),
    ]
    assert values(query("series_restatement", station_snapshots=rows)) == [
        (may_date(3), "01", 2021, 1, 0, 1),
        (may_date(3), "01", 2022, 1, 0, 1),
        (may_date(3), "01", 2026, 1, 2, -1),
    ]


def test_network_availability(query):
    rows = [seen(1, 1), seen(2, 1, status_code="T", ev_network=" VOLT")]
    rows += [seen(5, 1, status_code="T")]
    rows += [seen(1, 2), seen(2, 2, status_code="P"), seen(2, 3, ev_network=None)]
    assert values(query("network_availability", station_snapshots=rows)) == [
        (None, 3, 0, 100.0),
        ("volt", 5, 3, 40.0),
    ]


def test_planned_buildout(query):
    planned_open_dates = [
        may_date(1),
        may_date(2),
        date(2027, 5, 1),
        date(2027, 5, 2),
        None,
        None,
    ]
    rows = [
        make_station(),
        make_station(),
        make_station(status_code="T"),
        make_station(state="CE", status_code="P"),
    ]
    rows += [
        make_station(status_code="P", open_date=open_date)
        for open_date in planned_open_dates
    ]
    assert values(
        query("planned_buildout", stations=rows, ev_registrations=REGISTRATIONS)
    ) == [
        ("01", 2, 6, 1, 2, 1, 2, 600, 300.0, 75.0),
        ("05", 0, 1, 1, 0, 0, 0, None, None, None),
    ]


def test_network_concentration(query):
    rows = [
        make_station(ev_network=network)
        for network in ("Volt", " volt", "Amp", "AMP", "Ohm", " ", None)
    ]
    rows += [make_station(status_code="P"), make_station(state="BI")]
    assert values(query("network_concentration", stations=rows)) == [
        ("01", 3, 5, "amp", 40.0, 3600.0),
        ("02", 1, 1, "volt", 100.0, 10_000.0),
    ]


def test_network_share_by_state(query):
    rows = [make_station(**FAST_CHARGER_FIELDS), make_station(status_code="P")]
    rows += [make_station(ev_network=network) for network in ("volt", "Amp", None)]
    assert values(query("network_share_by_state", stations=rows)) == [
        ("01", "Amp", 1, 0, 2, 25.0, 2),
        ("01", "Volt", 2, 1, 8, 50.0, 1),
        ("01", "volt", 1, 0, 2, 25.0, 3),
    ]


def test_connector_coverage(query):
    rows = [
        make_station(ev_connector_types=codes)
        for codes in ("ac5, AC5,,dc1 ", None, " , ")
    ]
    assert values(
        query("connector_coverage", stations=[*rows, make_station(status_code="T")])
    ) == [
        ("01", "AC5", 2, 1, 50.0),
        ("01", "DC1", 1, 1, 25.0),
    ]


def test_coverage_grid(query):
    rows = [
        make_station(**FAST_CHARGER_FIELDS),
        make_station(latitude=40.124, state="??"),
        make_station(status_code="T", **FAST_CHARGER_FIELDS),
    ]
    rows += [
        make_station(latitude=39.99, longitude=-100.01),
        make_station(latitude=40.25),
    ]
    rows += [make_station(latitude=0.0, longitude=0.0), make_station(latitude=91.0)]
    assert values(query("coverage_grid", stations=rows)) == [
        (319, -801, 1, 2, 0, 1),
        (320, -800, 2, 8, 1, 1),
        (322, -800, 1, 2, 0, 0),
    ]


def test_port_mix_rollup(query):
    rows = [
        make_station(**FAST_CHARGER_FIELDS),
        make_station(city=" ASHBY", ev_level1_evse_num=1),
    ]
    rows += [make_station(state="BI", city=city) for city in (None, " ")] + [
        make_station(state="CE", **FAST_CHARGER_FIELDS)
    ]
    assert values(query("port_mix_rollup", stations=rows)) == [
        ("city", "Northeast", "05", "ashby", 1, 0, 2, 4, 100.0),
        ("city", "West", "01", "ashby", 2, 1, 4, 4, 50.0),
        ("city", "West", "02", None, 2, 0, 4, 0, 0.0),
        ("nation", None, None, None, 5, 1, 10, 8, 40.0),
        ("region", "Northeast", None, None, 1, 0, 2, 4, 100.0),
        ("region", "West", None, None, 4, 1, 8, 4, 25.0),
        ("state", "Northeast", "05", None, 1, 0, 2, 4, 100.0),
        ("state", "West", "01", None, 2, 1, 4, 4, 50.0),
        ("state", "West", "02", None, 2, 0, 4, 0, 0.0),
    ]


def test_city_growth_trends(query):
    rows = [opened(2024), opened(2024, status_code="T"), opened(2026)]
    rows += [opened(2025, status_code="P")]
    rows += [
        opened(1994),
        opened(2027),
        opened(None),
        *[opened(2025, city="Abbey")] * 2,
    ]
    assert values(query("city_growth_trends", stations=rows)) == [
        ("01", "abbey", 2025, 2, 2, None, 1),
        ("01", "abbey", 2026, 0, 2, 0.0, 2),
        ("01", "ashby", 2024, 2, 2, None, 1),
        ("01", "ashby", 2025, 0, 2, 0.0, 2),
        ("01", "ashby", 2026, 1, 3, 50.0, 1),
    ]


def test_region_growth_trends(query):
    rows = [opened(2023), opened(2023, state="BI"), opened(2024), opened(1994)]
    trends_df = query(
        "region_growth_trends", stations=rows, ev_registrations=REGISTRATIONS
    )
    assert trends_df.count() == 5 * 32
    assert values(
        trends_df.filter("census_region = 'West' AND year BETWEEN 2022 AND 2025")
    ) == [
        ("West", 2022, 0, 0, 0, None, None, None),
        ("West", 2023, 2, 2, 1, 20, 10.0, None),
        ("West", 2024, 1, 3, 2, 900, 300.0, 50.0),
        ("West", 2025, 0, 3, 0, None, None, 0.0),
    ]


def test_layer_reconciliation(query):
    rows = [
        opened(None, status_code=None),
        opened(2020, status_code="P", city=" "),
        opened(None),
    ]
    rows += [
        opened(1994, city=None),
        opened(2027),
        opened(1995, city="\t"),
        *[opened(2026)] * 2,
    ]
    reconciliation_df = query(
        "layer_reconciliation", stations=[*rows, opened(2020, state="??")]
    )
    assert values(reconciliation_df) == [("01", 8, 6, 2, 2, 1, 1, 1, 3)]


def test_cities_without_fast_charging(query):
    rows = [
        make_station(),
        make_station(city="ashby ", ev_dc_fast_num=0, ev_level1_evse_num=1),
    ]
    rows += [
        make_station(status_code=code, **FAST_CHARGER_FIELDS) for code in "PPT"
    ] + [make_station(city="")]
    rows += [
        make_station(city="Served"),
        make_station(city="Served", **FAST_CHARGER_FIELDS),
    ]
    rows += [
        make_station(city="Unbuilt", status_code="P"),
        make_station(city="Served", state="BI"),
    ]
    assert values(query("cities_without_fast_charging", stations=rows)) == [
        ("01", "ashby", 2, 5, 2, 1),
        ("02", "served", 1, 2, 0, 0),
    ]
