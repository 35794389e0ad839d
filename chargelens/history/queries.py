"""Snapshot history queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chargelens.defaults import AS_OF
from chargelens.history import changes, outages
from chargelens.history.city_totals import CityTotals
from chargelens.history.station_versions import StationVersions
from chargelens.sources.inputs import Inputs
from chargelens.storage.scratch import scratch_path


def _read_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("station_snapshots")


def _read_states(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("dim_states")


def _split_backfill_and_daily(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return inputs for a backfill (all but the latest snapshot) and the next daily run (all)."""
    (latest_date,) = snapshots.agg(F.max("snapshot_date")).first()
    return snapshots.filter(col("snapshot_date") < latest_date), snapshots


def snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stations added, removed or changed by each full reload."""
    return changes.station_changes(_read_snapshots(spark, input_dir))


def state_stock_by_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stations actually present per state and snapshot, with gains and losses."""
    return changes.state_station_counts(
        _read_snapshots(spark, input_dir), _read_states(spark, input_dir)
    )


def series_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how each reload restated past years of the yearly station series."""
    return changes.restated_series(
        _read_snapshots(spark, input_dir), _read_states(spark, input_dir), AS_OF
    )


def outage_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """List temporary station outages with their duration and outcome."""
    return outages.find_outage_periods(_read_snapshots(spark, input_dir))


def network_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentage of days on which each network's operational stations were open."""
    return outages.compute_availability(_read_snapshots(spark, input_dir))


def outage_recovery_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how quickly each network recovers from outages, accounting for ongoing ones."""
    return outages.recovery_curves(_read_snapshots(spark, input_dir))


def station_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 station history, then apply the latest snapshot incrementally."""
    versions = StationVersions(spark, scratch_path(spark, "station-versions"))
    for batch in _split_backfill_and_daily(_read_snapshots(spark, input_dir)):
        versions.apply(batch)
    return versions.table.read()


def city_fact_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill city totals, then merge only the changes from the latest snapshot."""
    totals = CityTotals(spark, scratch_path(spark, "city-totals"))
    for batch in _split_backfill_and_daily(_read_snapshots(spark, input_dir)):
        totals.apply(batch, _read_states(spark, input_dir))
    return totals.table.read()
