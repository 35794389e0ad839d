"""Validate the geospatial analyses against brute-force pairwise comparisons."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chargelens.geo import distances, grid, queries
from chargelens.operators import linkage, partitions
from tests.builders import (
    NO_COALESCE_CONF,
    make_df,
    index_by_key,
    read_input,
    settings,
    make_station,
    values,
    write_inputs,
)
from tests.graphs import find_connected_components

DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(params=["as configured", "tiny tiles and crowded cubes"])
def limits(request, monkeypatch):
    """Use default or lowered thresholds; the latter run large-input code paths on small data."""
    if request.param != "as configured":
        monkeypatch.setattr(partitions, "MOST_GROUP_ROWS", 40)
        monkeypatch.setattr(linkage, "CROWDED_ABOVE", 1)


def has_valid_coordinates(row):
    latitude = row["latitude"]
    longitude = row["longitude"]
    not_null = latitude is not None and longitude is not None
    return (
        not_null
        and abs(latitude) <= 90
        and abs(longitude) <= 180
        and (latitude or longitude)
    )


def to_radian_coordinates(rows):
    return np.radians([(row["latitude"], row["longitude"]) for row in rows]).reshape(
        -1, 2
    )


def haversine_km(origin, targets):
    hav_deltas = np.sin((targets - origin) / 2) ** 2
    hav_angle = (
        hav_deltas[:, 0] + np.cos(origin[0]) * np.cos(targets[:, 0]) * hav_deltas[:, 1]
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))


def generate_nearby_points(rng, count, latitude, longitude, max_offset_degrees):
    def jitter(centre):
        return centre + rng.uniform(-max_offset_degrees, max_offset_degrees)

    return [
        (jitter(latitude), (jitter(longitude) + 180) % 360 - 180) for _ in range(count)
    ]


def make_edge_case_locations():
    """Build station clusters of varied density and spacing, also at a pole and the antimeridian."""
    rng = random.Random(3)
    mixed = [
        *generate_nearby_points(rng, 500, 40, -100, 3),
        *generate_nearby_points(rng, 600, 40, -100, 400 * DEGREES_PER_METRE),
        *generate_nearby_points(rng, 400, 40, -100, 0.01 * DEGREES_PER_METRE),
        *[(41.0, -101.0)] * 200,
        *generate_nearby_points(rng, 150, 10, 180, 200 * DEGREES_PER_METRE),
        *[
            (90 - rng.uniform(0, 150 * DEGREES_PER_METRE), rng.uniform(-180, 180))
            for _ in range(80)
        ],
        *[
            (0.0, 0.0),
            (None, 5.0),
            (91.0, 5.0),
            (math.nan, 5.0),
            (-60.0, 20.0),
            (0.0, 1e-5),
        ],
    ]
    fast = generate_nearby_points(
        rng, 300, -20, 30, DEGREES_PER_METRE
    ) + generate_nearby_points(rng, 300, -30, 30, DEGREES_PER_METRE)
    slow = [
        *generate_nearby_points(
            rng, 300, -20 + 51.9 * DEGREES_PER_METRE, 30, DEGREES_PER_METRE
        ),
        *generate_nearby_points(
            rng, 300, -30 + 52.1 * DEGREES_PER_METRE, 30, DEGREES_PER_METRE
        ),
        *generate_nearby_points(rng, 200, -20.7195, 30, 300 * DEGREES_PER_METRE),
    ]
    station_specs = [(point, rng.choice([None, 0, 2])) for point in mixed]
    station_specs += [(point, 1) for point in fast] + [(point, None) for point in slow]
    rows = [
        make_station(
            station_id, latitude=latitude, longitude=longitude, ev_dc_fast_num=ports
        )
        for station_id, ((latitude, longitude), ports) in enumerate(station_specs)
    ]
    return rows + rows[:50] + [row | {"id": 7} for row in rows[::400]]


@pytest.fixture(params=["realistic", "awkward", "hard geography"])
def stations(request, sample_folder, awkward_folder):
    folders = {"realistic": sample_folder, "awkward": awkward_folder}
    if request.param in folders:
        return read_input(folders[request.param], "stations")
    return make_edge_case_locations()


def test_nearest_charger_matches_brute_force(spark, stations, limits):
    usable = [
        row
        for row in stations
        if row["status_code"] == "E" and has_valid_coordinates(row)
    ]
    chargers = [row for row in usable if (row["ev_dc_fast_num"] or 0) > 0]
    slow_stations = [row for row in usable if (row["ev_dc_fast_num"] or 0) <= 0]
    charger_ids = np.array([row["id"] for row in chargers])
    charger_positions = to_radian_coordinates(chargers)

    result = distances.nearest_fast_chargers(make_df(spark, stations, "stations"))
    actual = index_by_key(result, "id", "latitude", "longitude")

    assert set(actual) == {
        (row["id"], row["latitude"], row["longitude"]) for row in slow_stations
    }
    for row in actual.values():
        distances_km = haversine_km(to_radian_coordinates([row])[0], charger_positions)
        if distances_km.min() > 80:
            assert (row["charger_id"], row["distance_km"]) == (None, None)
        else:
            assert row["distance_km"] == pytest.approx(distances_km.min(), abs=1e-8)
            assert (
                row["charger_id"]
                in charger_ids[distances_km <= distances_km.min() + 1e-8]
            )


def test_identical_coordinates_have_exactly_zero_distance(spark):
    rows = [
        make_station(1),
        make_station(1, ev_dc_fast_num=1),
        make_station(2, ev_dc_fast_num=1),
    ]
    result = distances.nearest_fast_chargers(make_df(spark, rows, "stations"))
    assert values(result, "id", "charger_id", "distance_km") == [(1, 1, 0.0)]


def test_slow_stations_are_retained_when_no_fast_charger_is_open(spark):
    rows = [make_station(1), make_station(2, ev_dc_fast_num=1, status_code="T")]
    result = distances.nearest_fast_chargers(make_df(spark, rows, "stations"))
    assert values(result, "id", "charger_id", "distance_km") == [(1, None, None)]


def test_sites_are_connected_components_of_nearby_stations(spark, stations, limits):
    valid_rows = [row for row in stations if has_valid_coordinates(row)]
    ids = np.array([row["id"] for row in valid_rows])
    points = to_radian_coordinates(valid_rows)
    edges = (
        (int(station_id), int(neighbour_id))
        for station_id, point in zip(ids, points)
        for neighbour_id in ids[haversine_km(point, points) <= 0.05]
    )
    site_by_id = find_connected_components(edges)
    sizes = Counter(site_by_id.values())

    actual = values(distances.cluster_sites(make_df(spark, stations, "stations")))

    assert actual == sorted(
        (member, site, sizes[site]) for member, site in site_by_id.items()
    )


def test_station_chain_splits_where_gap_exceeds_distance_threshold(spark):
    offsets_m = [49.9 * step for step in range(300)] + [49.9 * 299 + 50.1]
    rows = [
        make_station(1000 - n, latitude=40 + offset * DEGREES_PER_METRE)
        for n, offset in enumerate(offsets_m)
    ]
    result = distances.cluster_sites(make_df(spark, rows, "stations"))
    assert set(values(result, "site_id", "site_stations")) == {(701, 300), (700, 1)}


@pytest.mark.parametrize("edges_per_part", [100, 10**6])
def test_corridors_are_components_of_adjacent_cells(
    spark, stations, monkeypatch, edges_per_part
):
    monkeypatch.setattr(
        "chargelens.operators.partitions.MOST_GROUP_ROWS", edges_per_part
    )
    ports_by_cell = defaultdict(list)
    for row in stations:
        if (
            row["status_code"] == "E"
            and (row["ev_dc_fast_num"] or 0) > 0
            and has_valid_coordinates(row)
        ):
            cell = (math.floor(row["latitude"] * 8), math.floor(row["longitude"] * 8))
            ports_by_cell[cell].append(row["ev_dc_fast_num"])
    adjacent_pairs = (
        (a, b) for a in ports_by_cell for b in ports_by_cell if math.dist(a, b) < 2
    )
    ports_by_corridor = defaultdict(list)
    for cell, root_cell in find_connected_components(adjacent_pairs).items():
        ports_by_corridor[root_cell].append(ports_by_cell[cell])

    actual = values(grid.find_corridors(make_df(spark, stations, "stations")))

    assert actual == sorted(
        (*root_cell, len(ports), sum(map(len, ports)), sum(map(sum, ports)))
        for root_cell, ports in ports_by_corridor.items()
    )


def test_corridors_do_not_wrap_at_the_antimeridian(spark):
    points = [(10.0, 180.0), (10.0, -180.0), (10.13, -180.0), (9.9, -180.0)]
    rows = [
        make_station(latitude=lat, longitude=lon, ev_dc_fast_num=1)
        for lat, lon in points
    ]
    result = grid.find_corridors(make_df(spark, rows, "stations"))
    assert values(result, "cell_row", "cell_col", "cell_count") == [
        (79, -1440, 3),
        (80, 1440, 1),
    ]


def test_invalid_coordinates_are_classified_and_repaired(spark, tmp_path):
    # These coordinates are corrupted on purpose; the state lies around (40, -100).
    expected = {
        (None, -100.0): ("missing", None, None, None),
        (0.0, 0.0): ("placeholder", None, None, None),
        (400.0, -100.0): ("out_of_range", None, None, None),
        (-101.0, 41.0): ("out_of_range", "swapped", 41.0, -101.0),
        (41.0, 259.0): ("out_of_range", "longitude_0_to_360", 41.0, -101.0),
        (-89.0, 41.0): ("outside_state", "swapped", 41.0, -89.0),
        (41.0, 101.0): ("outside_state", "longitude_sign", 41.0, -101.0),
        (-41.0, -101.0): ("outside_state", "latitude_sign", 41.0, -101.0),
        (55.0, -100.0): ("outside_state", None, None, None),
    }
    points = [*expected, (40.1, -99.9), (40.2, -99.8), (53.0, -100.0)]
    rows = [
        make_station(n, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(points)
    ]
    rows += [
        make_station(98, state="BI", latitude=None),
        make_station(99, state="FI", latitude=-41.0),
    ]

    actual = values(
        queries.misplaced_stations(spark, write_inputs(tmp_path, stations=rows))
    )

    assert {row[2:4]: row[4:] for row in actual[:-1]} == expected
    assert actual[-1] == (98, "02", None, -100.0, "missing", None, None, None)


def test_all_wrong_hemisphere_longitudes_are_repaired(spark, sample_folder):
    result = queries.misplaced_stations(spark, sample_folder).filter("longitude > 0")
    known_states = {
        row["state_abbr"] for row in read_input(sample_folder, "dim_states")
    }
    misplaced_ids = [
        row["id"]
        for row in read_input(sample_folder, "stations")
        if (row["longitude"] or 0) > 0 and (row["state"] or "").upper() in known_states
    ]
    assert misplaced_ids
    assert values(result.filter("repaired_longitude < 0"), "station_id") == sorted(
        misplaced_ids
    )
