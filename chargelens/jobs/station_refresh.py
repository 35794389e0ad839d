"""The daily station job: overwrite the raw table whenever the feed reports a different version.

The steps are ordered so that rerunning the job recovers from a failure at any point:

1. evaluate the polls that are not yet logged, reading no files while the version is unchanged;
2. overwrite the table with the latest loadable pull, which supersedes earlier ones in a backlog;
3. request a model rebuild;
4. log the polls and store the version, in one commit.

The results of step 1 are committed together with the table. After a failure following step 2, the
job therefore resumes at step 3 without reading or loading the pull again.

A late-arriving poll is inserted in poll order, and the polls after it are re-evaluated. The log
records which pulls were valid, so none is audited twice.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from chargelens.frames import create_small_dataframe
from chargelens.jobs.rebuild_requests import RebuildRequests
from chargelens.schemas import STATIONS
from chargelens.sources.inputs import Inputs
from chargelens.sources.station_feed import Pulls, poll_version
from chargelens.storage.scratch import temporarily_stored
from chargelens.storage.tables import Table

log = logging.getLogger(__name__)

# A poll's id and the feed version it reported.
Poll = tuple[int, str | None]
# Maps each audited poll id to the row count its pull would load, or None if the pull is invalid.
Audits = Mapping[int, int | None]
FileReader = Callable[[Sequence[int]], DataFrame]

FAILED = "failed"
SKIPPED = "skipped"
REJECTED = "rejected"
LOADED = "loaded"

# Polls are the job's control records, one per day; a larger backlog is processed in several passes.
POLLS_PER_PASS = 1000

_LOG_SCHEMA = "poll_id bigint, version string, outcome string, stored_version string, table_rows bigint"


class PollResult(NamedTuple):
    """A poll's outcome, with the resulting stored version and table row count."""

    poll_id: int | None = None
    version: str | None = None
    outcome: str | None = None
    stored_version: str | None = None
    table_rows: int = 0


def evaluate_polls(
    polls: Sequence[Poll], last_run: PollResult, audits: Audits
) -> list[PollResult]:
    """Apply the version check to polls in order, starting from the state after `last_run`.

    Versions are opaque: any version that differs from the stored one is loaded, even an older one.
    """
    runs = []
    for poll_id, version in polls:
        previous_state = (last_run.stored_version, last_run.table_rows)
        if version is None:
            last_run = PollResult(poll_id, version, FAILED, *previous_state)
        elif version == last_run.stored_version:
            last_run = PollResult(poll_id, version, SKIPPED, *previous_state)
        elif audits[poll_id] is None:
            last_run = PollResult(poll_id, version, REJECTED, *previous_state)
        else:
            last_run = PollResult(poll_id, version, LOADED, version, audits[poll_id])
        runs.append(last_run)
    return runs


def _last_load(runs: Sequence[PollResult]) -> PollResult | None:
    return next((run for run in reversed(runs) if run.outcome == LOADED), None)


def _polls_to_audit(
    polls: Sequence[Poll], stored_version: str | None, audits: Audits
) -> list[int]:
    """Return the unaudited polls that pass the version check regardless of earlier pending audits."""
    possible_stored_versions = {stored_version}
    poll_ids = []
    for poll_id, version in polls:
        if audits.get(poll_id) is not None:
            possible_stored_versions = {version}
        elif (
            version is not None
            and version not in possible_stored_versions
            and poll_id not in audits
        ):
            possible_stored_versions.add(version)
            poll_ids.append(poll_id)
    return poll_ids


def _audit_polls(pulls: Pulls, poll_ids: Sequence[int]) -> Audits:
    audits = dict.fromkeys(poll_ids)
    for audit in pulls.audit().collect():
        if audit.is_sound:
            audits[audit.poll_id] = audit.records_in_scope
        else:
            log.info("Unsound pull: %s", audit.asDict())
    return audits


def _logged_audits(runs: Sequence[PollResult]) -> Audits:
    audited_runs = (run for run in runs if run.outcome in (LOADED, REJECTED))
    return {
        run.poll_id: run.table_rows if run.outcome == LOADED else None
        for run in audited_runs
    }


class StationRefresh:
    """The raw station table at `target`, with its run log and version under `version_store`.

    `on_load` is called after each load. By default it leaves a request in `rebuild_requests`.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        version_store: str,
        on_load: Callable[[PollResult], None] | None = None,
    ):
        self.spark = spark
        self.stations = Table(spark, target, STATIONS)
        self.run_log = Table(spark, f"{version_store}/run_log", _LOG_SCHEMA)
        self.rebuild_requests = RebuildRequests(spark, version_store)
        self._on_load = on_load or (lambda run: self.rebuild_requests.add())

    def last_run(self) -> PollResult:
        return PollResult(**self.run_log.note("last_run", {}))

    @property
    def is_current(self) -> bool:
        """Whether the table holds the version reported by the latest poll."""
        return self.last_run().outcome in (LOADED, SKIPPED)

    def run(self, polls: DataFrame, read_files: FileReader) -> None:
        """Process every poll that is not yet logged. `read_files` reads files by poll id."""
        self._complete(self._interrupted_runs())
        while self._settle_pass(polls, read_files) == POLLS_PER_PASS:
            log.info("More polls may be waiting")

    def _settle_pass(self, polls: DataFrame, read_files: FileReader) -> int:
        if self.run_log.exists():
            polls = polls.join(self.run_log.read(), "poll_id", "left_anti")
        new_polls = (
            polls.select("poll_id", poll_version())
            .orderBy("poll_id")
            .take(POLLS_PER_PASS)
        )
        if new_polls:
            last_run, later_runs = self._log_around(new_polls[0].poll_id)
            pending = sorted(
                [
                    *map(tuple, new_polls),
                    *((run.poll_id, run.version) for run in later_runs),
                ]
            )
            self._complete(
                self._load(pending, last_run, _logged_audits(later_runs), read_files)
            )
        return len(new_polls)

    def _is_late(self, poll_id: int) -> bool:
        return self.run_log.exists() and poll_id < self.last_run().poll_id

    def _log_around(self, poll_id: int) -> tuple[PollResult, list[PollResult]]:
        """Return the last logged run before a poll and all logged runs after it."""
        if not self._is_late(poll_id):
            return self.last_run(), []
        log_df = self.run_log.read()
        is_earlier = col("poll_id") < poll_id
        previous_row = log_df.filter(is_earlier).orderBy(desc("poll_id")).first() or ()
        return PollResult(*previous_row), [
            PollResult(*row) for row in log_df.filter(~is_earlier).collect()
        ]

    def _load(
        self,
        polls: Sequence[Poll],
        last_run: PollResult,
        audits: Audits,
        read_files: FileReader,
    ) -> list[PollResult]:
        """Audit the pulls that pass the version check and load the latest valid one into the table.

        If a pull is audited alone and is the candidate to load, as on a normal day, its parsed
        records are persisted for reuse.
        """
        with ExitStack() as stack:
            cached_pulls: dict[int, Pulls] = {}
            while poll_ids := _polls_to_audit(polls, last_run.stored_version, audits):
                pulls = Pulls.parse(read_files(poll_ids))
                valid_ids = [
                    poll_id
                    for poll_id, row_count in audits.items()
                    if row_count is not None
                ]
                if poll_ids == [max([*valid_ids, *poll_ids])]:
                    records = stack.enter_context(
                        temporarily_stored(pulls.records, "pull")
                    )
                    pulls = cached_pulls[poll_ids[0]] = Pulls(records)
                audits = {**audits, **_audit_polls(pulls, poll_ids)}
            runs = evaluate_polls(polls, last_run, audits)
            load = _last_load(runs)
            if load and load.poll_id != self.stations.note("poll_id"):
                pulls = cached_pulls.get(load.poll_id) or Pulls.parse(
                    read_files([load.poll_id])
                )
                metadata = {
                    "poll_id": load.poll_id,
                    "log_commit": self.run_log.current().number,
                }
                self.stations.replace(pulls.stations(), runs=runs, **metadata)
        return runs

    def _interrupted_runs(self) -> list[PollResult]:
        """Return the runs committed with the table, if the run log has not been updated since."""
        metadata = self.stations.current().notes
        if metadata.get("log_commit") == self.run_log.current().number:
            return [PollResult(*run) for run in metadata["runs"]]
        return []

    def _complete(self, runs: Sequence[PollResult]) -> None:
        if not runs:
            return
        if load := _last_load(runs):
            self._on_load(load)
        entries_df = create_small_dataframe(self.spark, runs, _LOG_SCHEMA)
        last_run = runs[-1]._asdict()
        if self._is_late(runs[0].poll_id):
            earlier_df = self.run_log.read().filter(col("poll_id") < runs[0].poll_id)
            self.run_log.replace(earlier_df.unionByName(entries_df), last_run=last_run)
        else:
            self.run_log.append(entries_df, last_run=last_run)
        for run in runs:
            log.info("Poll %d (version %s): %s", run.poll_id, run.version, run.outcome)


def refresh_stations(
    landing: Inputs, target: str, version_store: str
) -> StationRefresh:
    """Bring the raw station table at `target` up to date with the polls and files in `landing`."""
    refresh = StationRefresh(landing.spark, target, version_store)
    refresh.run(landing.read("feed_polls"), landing.read_pulls)
    return refresh
