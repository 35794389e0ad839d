"""Queries that run a streaming job to completion on an input directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.sources.inputs import Inputs
from chargelens.storage.scratch import scratch_path
from chargelens.streaming.launch import prepare_stream


def _run_to_completion(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    job, stream = prepare_stream(
        name, Inputs(spark, input_dir), scratch_path(spark, name)
    )
    job.drain(stream)
    return job.result()


def stream_current_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest record per station, handling late, duplicate and out-of-order updates."""
    return _run_to_completion(spark, input_dir, "current-stations")


def stream_daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return station update counts and delivery delay by state and event date."""
    return _run_to_completion(spark, input_dir, "daily-activity")


def stream_distinct_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct station record exactly once."""
    return _run_to_completion(spark, input_dir, "distinct-versions")


def stream_quality_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the updates that fail staging validation, with their failure reasons."""
    return _run_to_completion(spark, input_dir, "quality-quarantine")


def stream_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return openings, outages and recoveries per station, based on event-time order."""
    return _run_to_completion(spark, input_dir, "status-transitions")


def stream_state_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return station and port totals per state from the raw table and subsequent updates."""
    return _run_to_completion(spark, input_dir, "state-totals")


def stream_station_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return state totals for the last successful full load triggered by the poll stream."""
    return _run_to_completion(spark, input_dir, "station-refresh")
