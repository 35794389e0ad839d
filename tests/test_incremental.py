"""Check that incremental jobs produce the same result regardless of how input is batched."""

import pytest
from pyspark.sql.functions import col

from chargelens.history.city_totals import CityTotals
from chargelens.history.snapshots import snapshot_dates
from chargelens.history.station_versions import StationVersions
from chargelens.jobs import merges
from chargelens.schemas import EV_REGISTRATIONS
from chargelens.sources.inputs import Inputs
from chargelens.storage.tables import DELETED_COLUMN, Table
from tests.builders import (
    NO_COALESCE_CONF,
    STATES,
    at,
    to_multiset,
    make_df,
    may_date,
    settings,
    make_station,
    values,
)
from tests.sql_results import assert_matches_sql
from tests.stops import SimulatedCrash, stop_before_write


@pytest.fixture
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


def read_latest_changes(table):
    return table.spark.read.parquet(f"{table.location}/{table.current().changes[-1]}")


@pytest.mark.parametrize("name", ["station_version_history", "city_fact_incremental"])
def test_incremental_load_matches_reference_and_is_idempotent(
    spark, inputs, tmp_path, name
):
    def apply_snapshots(snapshots):
        if name == "station_version_history":
            job = StationVersions(spark, tmp_path)
            job.apply(snapshots)
        else:
            job = CityTotals(spark, tmp_path)
            job.apply(snapshots, inputs.read("dim_states"))
        return job.table

    snapshots = inputs.read("station_snapshots")
    for day in snapshot_dates(snapshots):
        table = apply_snapshots(snapshots.filter(col("snapshot_date") == day))
    assert_matches_sql(table.read(), name, inputs.folder)
    final_version = table.current()
    assert apply_snapshots(snapshots).current() == final_version


@pytest.mark.parametrize("copies", [1, 2_000])
def test_backfill_handles_duplicate_ids_nulls_and_gaps(spark, tmp_path, copies):
    def make_row(station_id, day, **overrides):
        return make_station(station_id, snapshot_date=may_date(day), **overrides)

    nulls = {name: None for name in make_station() if name != "id"}
    duplicates = [
        make_row(1, 1, status_code="T", updated_at=None),
        make_row(1, 1, status_code="E"),
        make_row(1, 2, status_code="T", station_name=None),
        make_row(1, 2, status_code="E", station_name=""),
        make_row(1, 4, status_code="T", station_name="z"),
        make_row(1, 4, status_code="P", updated_at=at(days=1)),
    ]
    edge_cases = [make_row(2, 1), make_row(2, 4), make_row(None, 2), make_row(None, 2)]
    edge_cases += [
        make_row(3, 1, **nulls),
        make_row(3, 2, **nulls),
        make_row(3, 4, **nulls | {"state": ""}),
    ]

    versions = StationVersions(spark, tmp_path)
    with settings(spark, NO_COALESCE_CONF):
        for rows in ([], duplicates * copies + edge_cases):
            versions.apply(make_df(spark, rows, "station_snapshots"))

    assert values(versions.table.read()) == [
        (None, 1, may_date(2), may_date(4), False, "AL", "E", "Volt", 2),
        (1, 1, may_date(1), may_date(4), False, "AL", "E", "Volt", 2),
        (1, 2, may_date(4), None, True, "AL", "P", "Volt", 2),
        (2, 1, may_date(1), may_date(2), False, "AL", "E", "Volt", 2),
        (2, 2, may_date(4), None, True, "AL", "E", "Volt", 2),
        (3, 1, may_date(1), may_date(4), False, None, None, None, 0),
        (3, 2, may_date(4), None, True, "", None, None, 0),
    ]


def test_only_changed_cities_are_written(spark, tmp_path):
    def make_snapshot(day, *cities):
        rows = [
            make_station(n, city=city, snapshot_date=may_date(day))
            for n, city in enumerate(cities)
        ]
        return make_df(spark, rows, "station_snapshots")

    totals = CityTotals(spark, tmp_path)
    states = make_df(spark, STATES, "dim_states")
    totals.apply(make_snapshot(1, "same", "grows", "goes"), states)
    totals.apply(make_snapshot(4, "same", "grows", "grows", "comes"), states)

    written = values(read_latest_changes(totals.table), "city_key", DELETED_COLUMN)
    assert written == [("comes", False), ("goes", True), ("grows", False)]
    stored = values(totals.table.read(), "city_key", "last_changed")
    assert stored == [
        ("comes", may_date(4)),
        ("grows", may_date(4)),
        ("same", may_date(1)),
    ]


def test_upsert_is_atomic_and_idempotent(inputs, tmp_path):
    stations = inputs.read("stations")
    updates = inputs.read("station_updates")
    target = merges.init_station_table(stations, tmp_path)
    with pytest.raises(SimulatedCrash), stop_before_write(0):
        merges.upsert_stations(updates, target)
    assert to_multiset(target.read().drop("action")) == to_multiset(stations)

    for _ in range(2):
        merges.upsert_stations(updates, merges.init_station_table(stations, tmp_path))
        assert_matches_sql(target.read(), "station_upsert", inputs.folder)
    assert read_latest_changes(target).count() == 0


def test_registration_merge_is_idempotent(spark, inputs, tmp_path):
    target = Table(spark, tmp_path)
    revisions = inputs.read("reference_files")
    merges.merge_registrations(inputs.read("ev_registrations"), revisions, target)
    merged = target.read()
    merges.merge_registrations(merged, revisions, target)
    assert values(target.read(), *EV_REGISTRATIONS.names) == values(
        merged, *EV_REGISTRATIONS.names
    )
