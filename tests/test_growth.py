"""Check that incremental reads do not grow with history and large files are parallelized."""

import pytest

from tests.event_log import (
    INPUT_RECORDS_METRIC,
    SHUFFLE_RECORDS_METRIC,
    read_task_metrics,
    run_module,
)
from tests.growth_run import LARGE_FILE_RECORDS, LONG, SHORT


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("growth")
    run_module("tests.growth_run", str(work_dir))
    return work_dir


@pytest.mark.parametrize(
    "job",
    ["DistinctVersions", "StatusTransitions", "LiveStateTotals", "StationVersions"],
)
def test_small_batch_reads_do_not_scale_with_history_size(home, job):
    records_read = read_task_metrics(home, INPUT_RECORDS_METRIC)
    short_reads, long_reads = (
        sum(map(sum, records_read[f"{job} {size}"])) for size in (SHORT, LONG)
    )
    assert 0 < long_reads <= 1.5 * short_reads < 1.5 * SHORT


def test_large_file_validation_is_distributed_across_tasks(home):
    stages = read_task_metrics(home, SHUFFLE_RECORDS_METRIC)["large file"]
    (records_per_task,) = [
        counts for counts in stages if sum(counts) == LARGE_FILE_RECORDS
    ]
    assert max(records_per_task) < 0.2 * LARGE_FILE_RECORDS
