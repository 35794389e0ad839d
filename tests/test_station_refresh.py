"""Tests for the daily station refresh: version check, validation and crash recovery at each step."""

import json
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from chargelens.catalog import get_all_queries
from chargelens.jobs import station_refresh
from chargelens.jobs.feed_archive import FeedArchive
from chargelens.jobs.station_refresh import StationRefresh
from chargelens.sources import station_feed
from chargelens.sources.landed_files import LandedFiles
from chargelens.sources.station_feed import Pulls
from tests.builders import (
    NOON,
    make_feed_json,
    feed_record,
    make_df,
    make_payload_rows,
    polls,
    values,
    write_inputs,
)
from tests.stops import SimulatedCrash, stop_before_write

POLLS = polls("v1", "v1", "v2", None, "v2", "v1", "v3", "v4")
STATION_PAYLOADS = make_payload_rows(
    (1, make_feed_json(feed_record(1), feed_record(1))),
    (1, make_feed_json(feed_record(2), feed_record(3, access_code="private"))),
    (2, make_feed_json(feed_record(20))),
    (3, make_feed_json(feed_record(30))),
    (3, make_feed_json(feed_record(31, country="CA", without=["city"]))),
    (5, make_feed_json(feed_record(50))),
    (6, make_feed_json(feed_record(60), feed_record(61))),
    (8, make_feed_json()),
)
EXPECTED_LOG = [
    (1, "v1", "loaded", "v1", 3),
    (2, "v1", "skipped", "v1", 3),
    (3, "v2", "rejected", "v1", 3),
    (4, None, "failed", "v1", 3),
    (5, "v2", "loaded", "v2", 1),
    (6, "v1", "loaded", "v1", 2),
    (7, "v3", "rejected", "v1", 2),
    (8, "v4", "loaded", "v4", 0),
]
IDS_AFTER_POLL = [[1, 1, 2]] * 4 + [[50], [60, 61], [60, 61], []]
# Synthetic suffixes that corrupt a JSON document in ways that wrapping it could mask.
TRAILING_TEXTS = [
    "}",
    "]",
    ",",
    ",{}",
    ',"x":1',
    ',"closed":true} junk',
    '],"x":[1',
    "]} junk",
]


@pytest.fixture
def files(spark):
    return make_df(spark, STATION_PAYLOADS, "station_payloads")


@pytest.fixture
def run_through(spark, tmp_path, files):
    """Return a function that runs a new job instance up to a given poll, as a scheduler would."""

    def run(last_poll_id, payloads_df=files):
        refresh = StationRefresh(spark, tmp_path / "stations", tmp_path / "state")
        read_payloads = partial(station_feed.of_polls, payloads_df)
        refresh.run(
            make_df(spark, reversed(POLLS[:last_poll_id]), "feed_polls"), read_payloads
        )
        return refresh

    return run


def test_processes_daily_polls_incrementally(run_through):
    for poll_id, expected_ids in enumerate(IDS_AFTER_POLL, 1):
        refresh = run_through(poll_id)
        assert values(refresh.stations.read(), "id") == expected_ids
        request = refresh.rebuild_requests.pending()
        assert (request is not None) == (refresh.last_run().outcome == "loaded")
        if request is not None:
            refresh.rebuild_requests.complete(request)
    assert values(refresh.run_log.read()) == EXPECTED_LOG


def test_backlog_writes_only_latest_load(run_through):
    refresh = run_through(7)
    assert values(refresh.run_log.read()) == EXPECTED_LOG[:7]
    assert values(refresh.stations.read(), "id") == [60, 61]
    assert refresh.stations.current().number == 1


def test_large_backlog_is_processed_in_batches(run_through, monkeypatch):
    monkeypatch.setattr(station_refresh, "POLLS_PER_PASS", 4)
    assert values(run_through(8).run_log.read()) == EXPECTED_LOG


def test_backlog_reads_each_pull_once_and_ignores_skipped_polls(spark, tmp_path, files):
    requested_poll_ids = []

    def read_payloads(poll_ids):
        requested_poll_ids.extend(poll_ids)
        return station_feed.of_polls(files, poll_ids)

    refresh = StationRefresh(spark, tmp_path / "stations", tmp_path / "state")
    refresh.run(make_df(spark, POLLS[:7], "feed_polls"), read_payloads)
    assert sorted(requested_poll_ids) == [1, 3, 5, 6, 7]


def test_late_arriving_polls_are_applied_in_poll_order(spark, tmp_path, files):
    refresh = StationRefresh(spark, tmp_path / "stations", tmp_path / "state")
    # Poll 6 loads, is skipped once poll 2 arrives with the same version, then reloads after poll 5.
    for poll_ids, expected_ids in [
        ([7], []),
        ([6, 4], [60, 61]),
        ([2], [20]),
        ([5, 1, 3], [60, 61]),
    ]:
        polls_df = make_df(
            spark, [POLLS[poll_id - 1] for poll_id in poll_ids], "feed_polls"
        )
        refresh.run(polls_df, partial(station_feed.of_polls, files))
        assert values(refresh.stations.read(), "id") == expected_ids
    assert values(refresh.run_log.read()) == EXPECTED_LOG[:7]


def test_unchanged_version_reads_no_files(run_through, files):
    run_through(1)
    unreadable_df = files.withColumn("body", raise_error("read").cast("string"))
    assert run_through(2, unreadable_df).last_run().outcome == "skipped"


@pytest.mark.parametrize(
    "step", [0, 1, 2], ids=["table", "rebuild request", "log and version"]
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, run_through, step
):
    run_through(3)
    with pytest.raises(SimulatedCrash), stop_before_write(step):
        run_through(7)
    crashed = StationRefresh(spark, tmp_path / "stations", tmp_path / "state")
    assert values(crashed.stations.read(), "id") == ([60, 61] if step else [1, 1, 2])
    assert values(crashed.run_log.read()) == EXPECTED_LOG[:3]

    resumed = run_through(7)
    commits = (resumed.stations.current(), resumed.run_log.current())
    assert values(resumed.stations.read(), "id") == [60, 61]
    assert values(resumed.run_log.read()) == EXPECTED_LOG[:7]
    assert resumed.stations.current().number == 2
    assert resumed.rebuild_requests.pending() >= 2
    rerun = run_through(7)
    assert (rerun.stations.current(), rerun.run_log.current()) == commits


def test_restart_after_load_reads_no_files(run_through, files):
    with pytest.raises(SimulatedCrash), stop_before_write(1):
        run_through(7)
    unreadable_df = files.withColumn("body", raise_error("read").cast("string"))
    assert values(run_through(7, unreadable_df).run_log.read()) == EXPECTED_LOG[:7]


def test_casts_values_and_converts_empty_values_to_null(spark):
    body = make_feed_json(
        feed_record(
            1,
            updated_at="2026-05-01T23:30+05:30",
            city="",
            ev_connector_types=["B", "A"],
        ),
        feed_record(2, updated_at="", city=" ", ev_connector_types=[], latitude=7),
    )
    # When a record has a duplicate JSON key, the last value is used.
    body = body.replace('{"id": 2,', '{"id": "two", "id": 2,')
    files = make_df(spark, make_payload_rows((1, body)), "station_payloads")
    assert values(Pulls.parse(files).audit(), "is_sound") == [True]
    columns = ("id", "updated_at", "city", "ev_connector_types", "latitude", "zip")
    assert values(Pulls.parse(files).stations(), *columns) == [
        (1, datetime(2026, 5, 1, 18, tzinfo=UTC), None, "B,A", 40.0, "01234"),
        (2, None, " ", None, 7.0, "01234"),
    ]


def test_malformed_json_is_marked_unreadable(spark):
    valid_json = make_feed_json(feed_record(1), feed_record(2))
    # Each of these payloads is intentionally malformed.
    malformed_bodies = [
        valid_json.replace("}, {", "},, {"),
        valid_json.replace("}, {", "} {"),
        valid_json.replace('"Ashby"', "Ashby", 1),
        valid_json.replace('"Ashby"', "'Ashby'", 1),
        valid_json.replace("40.0", "NaN", 1),
        *(valid_json + suffix for suffix in TRAILING_TEXTS),
    ]
    files = make_df(
        spark,
        make_payload_rows(*((1, body) for body in malformed_bodies)),
        "station_payloads",
    )
    assert values(station_feed.parse_envelopes(files), "verdict") == [
        "unreadable"
    ] * len(malformed_bodies)


def test_rejects_trailing_text_and_double_encoded_records(spark, tmp_path):
    double_encoded = make_feed_json(
        feed_record(2, city='"{: \\'), json.dumps(feed_record(3))
    )
    pulls = [
        make_feed_json(feed_record(1)),
        *(make_feed_json() + suffix for suffix in TRAILING_TEXTS),
        double_encoded,
    ]
    poll_responses = [
        *polls(*map(str, range(len(pulls)))),
        (99, NOON, 200, '{"last_updated":"x"},"y":1'),
    ]
    population_bodies = [
        '[["head"], ["Alder", "5", "01"]]',
        *('[["head"]]' + suffix for suffix in TRAILING_TEXTS),
    ]
    folder = write_inputs(
        tmp_path,
        feed_polls=poll_responses,
        station_payloads=make_payload_rows(
            *enumerate(pulls, 1), (99, make_feed_json())
        ),
        population_payloads=[
            (index, NOON, 200, body) for index, body in enumerate(population_bodies)
        ],
    )

    def run_query(name, *columns):
        return values(get_all_queries()[name](spark, folder), *columns)

    assert run_query("station_daily_refresh", "id") == [1]
    assert run_query("population_yearly_refresh", "population") == [5]
    expected_verdicts = ["ok"] * 3 + ["unreadable"] * len(TRAILING_TEXTS)
    assert run_query("payload_count_reconciliation", "verdict") == expected_verdicts
    assert run_query("station_feed_backfill", "id", "city") == [
        (1, "Ashby"),
        (2, '"{: \\'),
    ]
    assert (
        run_query("record_field_faults", "record_index", "fault")
        == [(1, "missing")] * 19
    )
    assert set(run_query("feed_key_drift", "poll_id", "present", "absent")) == {
        (1, 1, 0),
        (10, 1, 1),
    }


def test_lists_files_only_for_requested_polls(spark, tmp_path):
    for poll_id in (1, 2):
        path = tmp_path / "station_payloads" / f"poll_id={poll_id}" / "all.json"
        path.parent.mkdir(parents=True)
        path.write_text(make_feed_json(feed_record(poll_id)))
    landing_zone = LandedFiles(spark, str(tmp_path))
    (input_file,) = landing_zone.read_pulls([2, 3]).inputFiles()
    assert input_file.endswith("poll_id=2/all.json")
    assert landing_zone.read_pulls([3]).count() == 0

    refresh = StationRefresh(spark, tmp_path / "stations", tmp_path / "state")
    refresh.run(make_df(spark, POLLS[:1], "feed_polls"), landing_zone.read_pulls)
    refresh.run(
        make_df(spark, POLLS[:2], "feed_polls"),
        lambda _: pytest.fail("listed when skipped"),
    )
    assert values(refresh.stations.read(), "id") == [1]


def test_reads_json_lines_payloads(spark, tmp_path):
    def write_payload(poll_id, filename, text):
        path = tmp_path / "station_payloads" / f"poll_id={poll_id}" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    lines = "".join(
        json.dumps(feed_record(station_id)) + "\n" for station_id in (1, 2, 2)
    )
    write_payload(1, "most.jsonl", lines + "\n")
    write_payload(1, "rest.json", make_feed_json(feed_record(3)))
    # These two files are intentionally truncated.
    write_payload(2, "half.jsonl", lines[:-40])
    write_payload(3, "nothing.jsonl", "")

    files = LandedFiles(spark, str(tmp_path)).read("station_payloads")

    audits = values(Pulls.parse(files).audit(), "poll_id", "is_sound")
    assert audits == [(1, True), (2, False), (3, False)]
    stations_df = Pulls.parse(station_feed.of_polls(files, [1])).stations()
    assert values(stations_df, "id") == [1, 2, 2, 3]


def test_archive_backfill_overwrites_only_affected_poll(spark, tmp_path, files):
    archive = FeedArchive(spark, tmp_path)
    truncated_df = make_df(
        spark, [(99, 3, None, '{"total_results": 1, "fuel')], "station_payloads"
    )
    for _ in range(2):
        archive.backfill(files.union(truncated_df))
    assert values(archive.records(), "id") == [1, 1, 2, 20, 30, 50, 60, 61]
    invalid_record, invalid_file = values(
        archive.quarantine([3]), "reason", "record_index", "content"
    )
    assert (*invalid_record[:2], json.loads(invalid_record[2])["id"]) == (
        "missing city",
        0,
        31,
    )
    assert invalid_file == ("unreadable", None, '{"total_results": 1, "fuel')

    original_files = archive.records([1]).inputFiles()
    archive.backfill(
        make_df(
            spark,
            make_payload_rows((3, make_feed_json(feed_record(33)))),
            "station_payloads",
        )
    )
    assert values(archive.records([3]), "id") == [33]
    assert (archive.quarantine().count(), archive.records([1]).inputFiles()) == (
        0,
        original_files,
    )


def test_archive_backfill_with_empty_payload_clears_poll_rows(spark, tmp_path, files):
    archive = FeedArchive(spark, tmp_path)
    archive.backfill(files)
    archive.backfill(
        make_df(spark, make_payload_rows((3, make_feed_json())), "station_payloads")
    )
    assert values(archive.records(), "id") == [1, 1, 2, 20, 50, 60, 61]
    assert archive.quarantine().count() == 0
