"""Check that a hot key with a third of the rows causes no task skew, even without broadcasts."""

import pytest

from tests.event_log import SHUFFLE_RECORDS_METRIC, read_task_metrics, run_module

# Queries that join or sort by station id, location or state.
QUERIES = [
    "station_upsert",
    "repeated_station_ids",
    "repeated_key_combinations",
    "mart_top_cities",
    "snapshot_diff",
    "station_version_history",
    "stream_distinct_versions",
    "stream_state_totals",
    "stream_status_transitions",
    "nearest_fast_charger",
    "charging_sites",
]


@pytest.fixture(scope="module")
def stages(sample_folder, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("hot-keys")
    run_module("tests.hot_key_run", sample_folder, str(work_dir), *QUERIES)
    return read_task_metrics(work_dir, SHUFFLE_RECORDS_METRIC)


@pytest.mark.parametrize("name", QUERIES)
def test_large_shuffles_are_not_skewed(stages, name):
    large_stages = [counts for counts in stages[name] if sum(counts) > 10_000]
    assert large_stages
    assert max(max(counts) / sum(counts) for counts in large_stages) < 0.2
