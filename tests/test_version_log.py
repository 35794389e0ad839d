"""Check that the version log is deduplicated, range-partitioned by id and sorted within files."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from chargelens.storage import tables
from chargelens.streaming.logs import DistinctVersions
from tests.builders import (
    NO_COALESCE_CONF,
    at,
    to_multiset,
    make_df,
    settings,
    make_station,
)


@pytest.fixture
def job(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        yield DistinctVersions(spark, str(tmp_path))


def stringify_rows(df):
    """Return the rows as sorted strings, so NaN equals itself and -0.0 differs from 0.0."""
    return sorted(map(repr, to_multiset(df).elements()))


@pytest.mark.parametrize("hot_copies", [0, 3_000])
def test_deduplicates_edge_case_records_within_and_across_batches(
    spark, job, hot_copies
):
    id_only_row = dict.fromkeys(make_station()) | {"id": 1}
    initial_rows = [
        make_station(city=city) for city in ("Ashby", "ashby", "Ashby ", "", None)
    ]
    initial_rows += [
        id_only_row,
        make_station(updated_at=None),
        make_station(latitude=float("nan")),
    ]
    new_rows = [
        make_station(updated_at=at(microseconds=1)),
        make_station(city=None, street_address="Ashby"),
    ]
    null_id_row = make_station(None)
    zero_row, negative_zero_row = (
        make_station(latitude=value, longitude=value) for value in (0.0, -0.0)
    )
    batches = [
        [*initial_rows, null_id_row, negative_zero_row, zero_row] * 2,
        [],
        [*initial_rows, *new_rows, zero_row] * 2,
    ]

    for batch_id, rows in enumerate(batches):
        hot_key_rows = [id_only_row] * hot_copies if rows else []
        job.apply_batch(make_df(spark, rows + hot_key_rows, "stations"), batch_id)

    expected_df = make_df(
        spark, [*initial_rows, *new_rows, null_id_row, zero_row], "stations"
    )
    assert stringify_rows(job.result()) == stringify_rows(expected_df)


def test_deduplicates_negative_zero_coordinate_across_batches(spark, job):
    for batch_id in range(2):
        job.apply_batch(
            make_df(spark, [make_station(latitude=-0.0)], "stations"), batch_id
        )
    assert job.result().count() == 1


@pytest.mark.parametrize("appends_per_folder", [2, 16])
def test_writes_sorted_id_ranges_and_splits_hot_key_across_files(
    spark, job, monkeypatch, appends_per_folder
):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLDER", appends_per_folder)
    for batch_id in range(2):
        rows = [
            make_station(n if n % 2 else 7, zip=f"{batch_id}-{n}") for n in range(3_000)
        ]
        job.apply_batch(make_df(spark, rows, "stations"), batch_id)

    assert job.result().count() == 6_000
    for folder in job.log.folders():
        paths = pq.ParquetDataset(urlparse(folder).path).files
        ids_per_file = sorted(pq.read_table(path)["id"].to_pylist() for path in paths)
        ids = [station_id for file_ids in ids_per_file for station_id in file_ids]
        assert all(prev_id <= next_id for prev_id, next_id in pairwise(ids))
        assert max(map(len, ids_per_file)) < 0.3 * len(ids)
