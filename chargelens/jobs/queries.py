"""Queries that run each job once from an input folder into scratch space and return its output."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from chargelens.defaults import AS_OF, POPULATION_YEAR
from chargelens.jobs import merges
from chargelens.jobs.feed_archive import FeedArchive
from chargelens.jobs.full_run import run_all
from chargelens.jobs.rebuild import list_published_models, rebuild
from chargelens.jobs.small_loads import load_csv, refresh_population
from chargelens.jobs.station_refresh import PollResult, StationRefresh, refresh_stations
from chargelens.plans.models import SOURCE_LAYERS
from chargelens.schemas import STATE_KEYS
from chargelens.sources.csv_files import REGISTRATIONS_CSV, STATES_CSV, CsvFile
from chargelens.sources.inputs import Inputs
from chargelens.storage.scratch import scratch_path
from chargelens.storage.tables import Table
from chargelens.storage.warehouse import ANALYTICS, RAW, Warehouse


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a refresh."""


def _simulate_failure(run: PollResult) -> None:
    raise _SimulatedFailure(f"after loading poll {run.poll_id}")


def _load_csv_table(spark: SparkSession, input_dir: str, csv: CsvFile) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_csv(csv, Inputs(spark, input_dir).read("reference_files"), warehouse)
    return warehouse.read(SOURCE_LAYERS[csv.table], csv.table)


def _build_archive(spark: SparkSession, input_dir: str) -> FeedArchive:
    archive = FeedArchive(spark, scratch_path(spark, "feed-archive"))
    archive.backfill(Inputs(spark, input_dir).read("station_payloads"))
    return archive


def station_daily_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the daily job over all polls and return the raw station table."""
    base_path = scratch_path(spark, "station-refresh")
    refresh = refresh_stations(
        Inputs(spark, input_dir), f"{base_path}/stations", f"{base_path}/state"
    )
    return refresh.stations.read()


def station_refresh_resume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate a failure and restart of the station refresh, and return its run log.

    The polls arrive in two batches. The job fails at the most critical point of its first load,
    after replacing the table but before storing the version, then resumes from persisted state only.
    """
    inputs = Inputs(spark, input_dir)
    polls = inputs.read("feed_polls")
    base_path = scratch_path(spark, "station-refresh")
    locations = (f"{base_path}/stations", f"{base_path}/state")
    (median_poll_id,) = polls.agg(percentile_approx("poll_id", 0.5)).first()

    with suppress(_SimulatedFailure):
        for batch_df in (polls.filter(col("poll_id") <= median_poll_id), polls):
            StationRefresh(spark, *locations, on_load=_simulate_failure).run(
                batch_df, inputs.read_pulls
            )
    return refresh_stations(inputs, *locations).run_log.read()


def population_yearly_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the yearly job over all payloads and return the raw population table."""
    warehouse = Warehouse.temporary(spark)
    payloads = Inputs(spark, input_dir).read("population_payloads")
    refresh_population(payloads, warehouse, POPULATION_YEAR)
    return warehouse.read(RAW, "state_population")


def states_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the state dimension from the latest valid revision of its CSV file."""
    return _load_csv_table(spark, input_dir, STATES_CSV)


def registrations_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the raw registrations from the latest valid revision of their CSV file."""
    return _load_csv_table(spark, input_dir, REGISTRATIONS_CSV)


def warehouse_rebuild(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and check all eleven models, and list what was published."""
    warehouse = Warehouse.temporary(spark)
    rebuild(Inputs(spark, input_dir), warehouse, AS_OF)
    return list_published_models(warehouse)


def feeds_to_marts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the full pipeline from the landed files and return supply and demand metrics per state."""
    warehouse = Warehouse.temporary(spark)
    run_all(Inputs(spark, input_dir), warehouse, AS_OF, POPULATION_YEAR)
    return warehouse.read(ANALYTICS, "mart_state_ev_overview").select(
        *STATE_KEYS,
        "total_stations",
        "stations_open",
        "total_ports",
        "ev_data_year",
        "total_ev_count",
        "population",
        "stations_per_100k_pop",
        "evs_per_open_station",
    )


def station_feed_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the typed archive from all landed files and return its valid, in-scope records."""
    return _build_archive(spark, input_dir).records()


def station_feed_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archive's quarantined files and records with their rejection reasons."""
    return _build_archive(spark, input_dir).quarantine().drop("content")


def station_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the raw station table, keeping the latest row per id."""
    target = Table.temporary(spark, "unique-stations")
    merges.deduplicate_stations(Inputs(spark, input_dir).read("stations"), target)
    return target.read()


def station_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the station updates into the raw station table and return the result."""
    inputs = Inputs(spark, input_dir)
    target = merges.init_station_table(
        inputs.read("stations"), scratch_path(spark, "stations")
    )
    merges.upsert_stations(inputs.read("station_updates"), target)
    return target.read()


def registrations_annual_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the latest published file into the long-format registration table and return it."""
    inputs = Inputs(spark, input_dir)
    target = Table.temporary(spark, "registrations")
    registrations = inputs.read("ev_registrations")
    revisions = inputs.read("reference_files")
    merges.merge_registrations(registrations, revisions, target)
    return target.read()
