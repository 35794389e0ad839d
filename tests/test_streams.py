"""Check that stream output is unaffected by batch boundaries, arrival order, crashes and replays."""

import os
import random
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chargelens.schemas import INPUT_TABLES
from chargelens.sources.inputs import Inputs
from chargelens.streaming.job import CheckpointMismatch
from chargelens.streaming.launch import STREAM_NAMES, prepare_stream
from tests.builders import (
    NOON,
    make_arrow_table,
    at,
    read_input,
    settings,
    make_station,
    values,
    write_inputs,
)
from tests.sql_results import assert_matches_sql
from tests.stops import SimulatedCrash, stop_before_write


class FileStreamSource:
    """Mirror of an input folder whose streamed table starts empty and gains one file per batch."""

    def __init__(self, spark, name, input_folder, work_dir):
        self.name = name
        self.location = str(work_dir / "job")
        self.table = "feed_polls" if name == "station-refresh" else "station_updates"
        self.inputs = Inputs(spark, str(work_dir / "inputs"))
        self.arrivals = Path(self.inputs.location(self.table))
        self.arrivals.mkdir(parents=True)
        for static_table in INPUT_TABLES.keys() - {self.table}:
            Path(self.inputs.location(static_table)).symlink_to(
                f"{input_folder}/{static_table}.parquet"
            )

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.arrivals.iterdir()))
            path = self.arrivals / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(rows, INPUT_TABLES[self.table]), path)
            os.utime(path, (NOON.timestamp() + file_index,) * 2)

    def prepare(self):
        return prepare_stream(
            self.name, self.inputs, self.location, maxFilesPerTrigger=1
        )

    def run(self):
        job, stream = self.prepare()
        job.drain(stream)
        return job


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_interrupted_stream_matches_batch_result(spark, awkward_folder, tmp_path, name):
    source = FileStreamSource(spark, name, awkward_folder, tmp_path)
    rows = read_input(awkward_folder, source.table)
    random.Random(2).shuffle(rows)
    batches = [rows[len(rows) * n // 5 : len(rows) * (n + 1) // 5] for n in range(5)]
    # Only state-totals is bootstrapped from a table; the other streams start empty.
    initial_df = source.prepare()[0].result()
    assert initial_df.isEmpty() == (name != "state-totals")

    source.deliver(batches[0], [])
    source.run()

    # Crash before the batch's first write, then between two of its table writes.
    source.deliver(batches[1])
    with pytest.raises(
        StreamingQueryException, match="planted stop"
    ), stop_before_write(0):
        source.run()
    with suppress(StreamingQueryException), stop_before_write(1):
        source.run()
    source.run()

    # Crash after the batch is fully written but before Spark commits it to the checkpoint.
    source.deliver(batches[2])
    job, stream = source.prepare()
    apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise SimulatedCrash("planted stop")

    job.apply_batch = apply_and_crash
    with pytest.raises(StreamingQueryException, match="planted stop"):
        job.drain(stream)

    source.deliver(*batches[3:])
    result_df = source.run().result()
    assert_matches_sql(result_df, f"stream_{name.replace('-', '_')}", awkward_folder)
    assert result_df.dtypes == initial_df.dtypes


def update(update_id, station_id=1, **overrides):
    return {
        "update_id": update_id,
        "received_at": at(days=30),
        **make_station(station_id, **overrides),
    }


def test_late_rows_insert_update_and_retract_transitions(spark, empty_folder, tmp_path):
    source = FileStreamSource(spark, "status-transitions", empty_folder, tmp_path)
    steps = [
        ([(1, "P"), (5, "E")], [(5, "P", "E", 1)]),
        ([(3, "T")], [(3, "P", "T", 1), (5, "T", "E", 3)]),
        ([(4, "E"), (2, "P")], [(3, "P", "T", 2), (4, "T", "E", 3)]),
        ([(3, "E")], [(3, "P", "E", 2)]),
    ]
    for batch_index, (events, expected) in enumerate(steps):
        source.deliver(
            update(10 * batch_index + day, updated_at=at(days=day), status_code=status)
            for day, status in events
        )
        assert values(source.run().result()) == [
            (1, at(days=day), before, after, at(days=prev_day))
            for day, before, after, prev_day in expected
        ]


def test_relocated_station_is_removed_from_all_previous_states(spark, tmp_path):
    initial_rows = [
        make_station(1),
        make_station(1),
        make_station(1, state="BI"),
        make_station(2, state="BI"),
    ]
    source = FileStreamSource(
        spark,
        "state-totals",
        write_inputs(tmp_path / "start", stations=initial_rows),
        tmp_path,
    )

    source.deliver([update(1, state="CE")])
    assert values(source.run().result(), "state_fips", "total_stations") == [
        ("01", 2),
        ("02", 2),
    ]
    source.deliver([update(2, state="CE", updated_at=at(days=1))])
    assert values(source.run().result(), "state_fips", "total_stations") == [
        ("02", 1),
        ("05", 1),
    ]
    source.deliver([update(3, state="??", updated_at=at(days=1))])
    assert values(source.run().result(), "state_fips", "total_stations") == [("02", 1)]


def test_updates_are_accepted_or_quarantined_with_all_columns(
    spark, empty_folder, tmp_path
):
    source = FileStreamSource(spark, "quality-quarantine", empty_folder, tmp_path)
    valid_row = update(1, state="al")
    invalid_row = update(2, state=" AL", latitude=None, status_code="e")
    source.deliver([valid_row, invalid_row])

    job = source.run()

    assert values(job.accepted.read()) == [(*valid_row.values(), "01", "AL", "Alder")]
    reasons = "unknown_state,null_latitude,bad_status_code"
    assert values(job.quarantine.read()) == [(*invalid_row.values(), reasons)]


def test_small_state_uses_fixed_partitions_and_preserves_session_conf(
    spark, empty_folder, tmp_path
):
    source = FileStreamSource(spark, "daily-activity", empty_folder, tmp_path)
    source.deliver([update(1)])

    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        job = source.run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"

    state_store_dirs = Path(source.location).glob("checkpoint/state/0/[0-9]*")
    assert len(list(state_store_dirs)) == job.STATE_PARTITIONS


def test_current_stations_uses_requested_state_store_count(
    spark, empty_folder, tmp_path
):
    source = FileStreamSource(spark, "current-stations", empty_folder, tmp_path)
    source.deliver([update(1)])
    job, stream = prepare_stream(
        source.name, source.inputs, source.location, state_stores=3
    )
    job.drain(stream)
    assert len(list(Path(source.location).glob("checkpoint/state/0/[0-9]*"))) == 3


def test_checkpoint_mismatch_raises_instead_of_skipping_batches(
    spark, empty_folder, tmp_path
):
    source = FileStreamSource(spark, "distinct-versions", empty_folder, tmp_path)
    source.deliver([update(1)])
    source.run()
    other_query_metadata = '{"id":"00000000-0000-0000-0000-000000000000"}'
    Path(source.location, "checkpoint/.metadata.crc").unlink()
    Path(source.location, "checkpoint/metadata").write_text(other_query_metadata)
    with pytest.raises(CheckpointMismatch):
        source.run()
