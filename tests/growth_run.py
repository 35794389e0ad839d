"""Run small batches against a short history and a 10x longer one, and audit one large file.

python -m tests.growth_run <new folder>
"""

import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from chargelens.history.station_versions import StationVersions
from chargelens.sources import station_feed
from chargelens.sources.landed_files import LandedFiles
from chargelens.streaming.logs import DistinctVersions
from chargelens.streaming.state_totals import LiveStateTotals
from chargelens.streaming.transitions import StatusTransitions
from tests.builders import (
    STATES,
    at,
    make_feed_json,
    feed_record,
    make_df,
    may_date,
    make_station,
)
from tests.event_log import label_jobs, create_session_with_event_log

SHORT, LONG = 4_000, 40_000
LARGE_FILE_RECORDS = 2_000
# Scale down the Parquet page size in proportion to the small test histories.
SPARK_CONF = {
    "spark.hadoop.parquet.page.row.count.limit": "500",
    "spark.sql.shuffle.partitions": "4",
}


def make_updates(spark: SparkSession, ids: range, day: int, status: str) -> DataFrame:
    template_df = make_df(
        spark, [make_station(updated_at=at(days=day), status_code=status)], "stations"
    )
    df = template_df.withColumn(
        "id", explode(sequence(lit(ids.start), lit(ids.stop - 1)))
    )
    station_id = col("id").cast("long")
    return df.withColumns({"id": station_id, "update_id": station_id * 10 + day})


def run_streams(spark: SparkSession, work_dir: str, n_stations: int) -> None:
    history = make_updates(spark, range(n_stations), 1, "P").union(
        make_updates(spark, range(n_stations), 2, "E")
    )
    totals_job = LiveStateTotals(
        spark, f"{work_dir}/totals", make_df(spark, STATES, "dim_states")
    )
    totals_job.seed(history)
    log_jobs = [
        DistinctVersions(spark, f"{work_dir}/log"),
        StatusTransitions(spark, f"{work_dir}/changes"),
    ]
    for job in log_jobs:
        job.apply_batch(job.transform(history), 0)
    for job in (totals_job, *log_jobs):
        label_jobs(spark, f"{type(job).__name__} {n_stations}")
        job.apply_batch(job.transform(make_updates(spark, range(700, 710), 3, "T")), 1)
        label_jobs(spark, None)


def run_snapshots(spark: SparkSession, work_dir: str, n_stations: int) -> None:
    def make_snapshot(day: int, ids: range) -> DataFrame:
        return make_updates(spark, ids, day, "E").withColumn(
            "snapshot_date", lit(may_date(day))
        )

    versions = StationVersions(spark, f"{work_dir}/versions")
    versions.apply(
        make_snapshot(1, range(n_stations)).union(make_snapshot(2, range(10)))
    )
    label_jobs(spark, f"StationVersions {n_stations}")
    versions.apply(make_snapshot(3, range(15)))
    label_jobs(spark, None)


def check_large_file(spark: SparkSession, work_dir: str) -> None:
    file = Path(work_dir, "station_payloads", "poll_id=1", "all.json")
    file.parent.mkdir(parents=True)
    file.write_text(make_feed_json(*map(feed_record, range(LARGE_FILE_RECORDS))))
    station_feed.LARGE_PULL_BYTES = file.stat().st_size // 10
    label_jobs(spark, "large file")
    (audit,) = (
        station_feed.Pulls.parse(LandedFiles(spark, work_dir).read_pulls([1]))
        .audit()
        .collect()
    )
    assert audit.is_sound and audit.records == LARGE_FILE_RECORDS


def main(work_dir: str) -> None:
    spark = create_session_with_event_log(work_dir, SPARK_CONF)
    for n_stations in (SHORT, LONG):
        run_streams(spark, f"{work_dir}/{n_stations}", n_stations)
        run_snapshots(spark, f"{work_dir}/{n_stations}", n_stations)
    check_large_file(spark, work_dir)
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
