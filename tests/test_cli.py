"""End-to-end CLI tests that run jobs as a scheduler would, from landing files to querying marts."""

import json
from pathlib import Path

import pytest

from chargelens.catalog import get_all_queries
from chargelens.cli import main
from chargelens.history.station_versions import StationVersions
from chargelens.jobs.feed_archive import FeedArchive
from chargelens.jobs.rebuild import register_warehouse
from chargelens.plans.models import MODEL_LAYERS
from chargelens.storage.tables import KeyedTable
from chargelens.storage.warehouse import ANALYTICS, CURATED, RAW, Warehouse
from chargelens.streaming.logs import DistinctVersions
from tests.builders import make_feed_json, feed_record, values
from tests.sql_results import assert_matches_sql
from tests.stops import SimulatedCrash, stop_before_write

STATES_CSV = "state_fips,state_name,state_abbr,census_region\n01,Alder,AL,West\n"
REGISTRATIONS_CSV = (
    "state_name,registration_year,bev_count,phev_count\nAlder,2024,90,10\n"
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_week_of_scheduled_runs_end_to_end(spark, run, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse", "week")
    target_args = ("--warehouse", warehouse.location, "--namespace", "week")
    load_args = ("--inputs", landing_dir, "--loose-files", *target_args)
    overview_table = warehouse.table(ANALYTICS, "mart_state_ev_overview")

    def write_landing_file(path, text):
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(text)

    def write_poll(poll_id, version, *payloads, status=200):
        response = json.dumps({"last_updated": version})
        write_landing_file(
            f"feed_polls/poll_id={poll_id}/http_status={status}/reply.json", response
        )
        for index, text in enumerate(payloads):
            write_landing_file(
                f"station_payloads/poll_id={poll_id}/page-{index}.json", text
            )

    write_poll(
        1, "monday", make_feed_json(feed_record(1)), make_feed_json(feed_record(2))
    )
    write_landing_file(
        "population_payloads/payload_id=1/people.json",
        '[["head"], ["Alder", "50000", "01"]]',
    )
    write_landing_file("reference_files/revision_id=1/states.csv", STATES_CSV)
    write_landing_file(
        "reference_files/revision_id=2/registrations.csv", REGISTRATIONS_CSV
    )
    assert run("run-all", *load_args) == 0
    columns = ("state_fips", "evs_per_open_station", "stations_per_100k_pop")
    assert values(overview_table.read(), *columns) == [("01", 50.0, 4.0)]

    write_poll(2, "monday")
    assert run("refresh-stations", *load_args) == 0
    write_poll(3, "wednesday", status=429)
    assert run("refresh-stations", *load_args) == 1
    write_poll(4, "thursday", make_feed_json(feed_record(1)), "")
    assert run("refresh-stations", *load_args) == 1
    write_landing_file(
        "reference_files/revision_id=3/states.csv", STATES_CSV + "02,Birch\n"
    )
    assert run("load-csv", *load_args) == 1
    assert values(warehouse.read(CURATED, "dim_states"), "state_fips") == ["01"]
    assert run("build", *target_args, "--if-requested") == 0
    assert overview_table.current().number == 1

    write_landing_file(
        "reference_files/revision_id=4/states.csv", STATES_CSV.replace("West", "South")
    )
    assert run("load-csv", *load_args) == 0
    assert run("build", *target_args, "--if-requested") == 0
    assert values(overview_table.read(), "census_region") == ["South"]
    # All checks pass, but the run fails because Thursday's station delivery is still rejected.
    assert run("run-all", *load_args) == 1
    assert "stations: the newest delivery" in capsys.readouterr().out
    assert run("unused", overview_table.location) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2

    write_landing_file(
        "population_payloads/payload_id=2/people.json",
        '[["head"], ["Alder", "100000", "01"]]',
    )
    assert run("refresh-population", *load_args, "--year", 2025) == 0
    assert values(warehouse.read(RAW, "state_population"), "acs_year") == [2025]

    write_poll(
        5,
        "friday",
        make_feed_json(*[feed_record(7, updated_at="2001-01-01T00:00:00Z")] * 4),
    )
    assert run("refresh-stations", *load_args) == 0
    # The duplicate ID fails a check. The failure is reported, but the build is not rolled back.
    assert run("build", *target_args, "--if-requested") == 1
    assert values(spark.table("week_analytics.mart_state_ev_overview"), *columns) == [
        ("01", 25, 4)
    ]
    assert run("freshness", *target_args) == 1
    duplicate_id_violation = ("UNIQUE (station_id)", '{"station_id":7,"row_count":4}')
    for model, violations in {
        "stg_stations": [duplicate_id_violation],
        "mart_top_cities": [],
    }.items():
        assert run("failures", model, *target_args, "--output", tmp_path / model) == 0
        assert values(spark.read.parquet(str(tmp_path / model))) == violations


def test_rerun_completes_interrupted_rebuild(
    spark, run, sample_folder, tmp_path, capsys
):
    target_args = ("--warehouse", tmp_path / "warehouse")
    command = (
        "rebuild",
        "--inputs",
        sample_folder,
        *target_args,
        "--as-of",
        "2026-05-01",
    )
    with pytest.raises(SimulatedCrash), stop_before_write(6):
        run(*command)
    assert run(*command) == 1
    assert "UNIQUE (station_id)" in capsys.readouterr().out

    published_models = register_warehouse(
        Warehouse(spark, tmp_path / "warehouse", "later_session")
    )
    for name, layer in MODEL_LAYERS.items():
        assert_matches_sql(
            spark.table(f"later_session_{layer}.{name}"), name, sample_folder
        )
    assert (
        spark.catalog.getTable("later_session_staging.stg_stations").tableType == "VIEW"
    )
    assert run("check", *target_args) == 1
    statement = (
        "SELECT * FROM chargelens_analytics.mart_top_cities WHERE national_rank <= 3"
    )
    assert run("sql", statement, *target_args, "--output", tmp_path / "top") == 0
    top_cities_df = published_models["mart_top_cities"].filter("national_rank <= 3")
    assert values(spark.read.parquet(str(tmp_path / "top"))) == values(top_cities_df)


def test_standalone_jobs_write_to_given_location(spark, run, awkward_folder, tmp_path):
    def run_job(output_name, *command):
        assert (
            run(
                *command,
                "--inputs",
                awkward_folder,
                "--location",
                tmp_path / output_name,
            )
            == 0
        )
        return tmp_path / output_name

    archive = FeedArchive(spark, run_job("archive", "archive", "--polls", 1, 4))
    assert set(values(archive.records(), "poll_id")) == {1, 4}
    merged_table = KeyedTable(spark, run_job("merged", "upsert"), ["id"])
    assert_matches_sql(merged_table.read(), "station_upsert", awkward_folder)
    versions = StationVersions(
        spark, run_job("history", "history") / "station_versions"
    )
    assert_matches_sql(versions.table.read(), "station_version_history", awkward_folder)
    log = DistinctVersions(
        spark, run_job("log", "stream", "distinct-versions", "--batch-bytes", 9)
    )
    assert_matches_sql(log.result(), "stream_distinct_versions", awkward_folder)


def test_lists_queries_and_prints_results(run, sample_folder, capsys):
    assert run("list") == 0
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in get_all_queries())
    assert run("query", "national_kpis", "--inputs", sample_folder) == 0
    assert "mainland" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_queries() if f"`{name}`" not in query_docs] == []
