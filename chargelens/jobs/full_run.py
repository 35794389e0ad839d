"""The end-to-end pipeline, from landed JSON and CSV files to published and validated marts."""

from datetime import date
from functools import partial
from operator import call
from typing import NamedTuple

from chargelens.concurrency import map_concurrently
from chargelens.jobs.rebuild import build_models
from chargelens.jobs.rebuild_requests import RebuildRequests
from chargelens.jobs.small_loads import DeliveryStatus, load_csv, refresh_population
from chargelens.jobs.station_refresh import StationRefresh, refresh_stations
from chargelens.quality.report import CheckReport
from chargelens.schemas import STATIONS
from chargelens.sources.csv_files import REGISTRATIONS_CSV, STATES_CSV
from chargelens.sources.inputs import Inputs
from chargelens.storage.warehouse import RAW, Warehouse

CSV_FILES = (STATES_CSV, REGISTRATIONS_CSV)


class FullRunResult(NamedTuple):
    """The stale sources (latest delivery missing or not loaded) and the data quality report."""

    behind: list[str]
    report: CheckReport


def version_store_path(warehouse: Warehouse) -> str:
    """Where a warehouse keeps the station feed's version, run log and rebuild requests."""
    return f"{warehouse.location}/state/station_feed"


def refresh_raw_stations(landing: Inputs, warehouse: Warehouse) -> StationRefresh:
    """Run the daily station job on the warehouse's raw layer."""
    target_path = warehouse.table(RAW, "stations").location
    result = refresh_stations(landing, target_path, version_store_path(warehouse))
    warehouse.ensure_table(RAW, "stations", STATIONS)
    return result


def load_reference_files(landing: Inputs, warehouse: Warehouse) -> list[DeliveryStatus]:
    """Load the two reference CSV files and request a rebuild if either revision has changed."""
    revisions = landing.read("reference_files")
    requests = RebuildRequests(warehouse.spark, version_store_path(warehouse))
    return [
        load_csv(csv, revisions, warehouse, on_change=requests.add) for csv in CSV_FILES
    ]


def process_rebuild_requests(
    warehouse: Warehouse, as_of: date, always: bool = False
) -> CheckReport | None:
    """Build the models if a rebuild request is pending or `always` is set."""
    requests = RebuildRequests(warehouse.spark, version_store_path(warehouse))
    request = requests.pending()
    if request is None and not always:
        return None
    report = build_models(warehouse, as_of)
    if request is not None:
        requests.complete(request)
    return report


def run_all(
    landing: Inputs, warehouse: Warehouse, as_of: date, acs_year: int
) -> FullRunResult:
    """Load the four sources concurrently, then build and validate all models.

    If a source's latest delivery fails to load, its existing rows are kept and used by the models.
    """
    revisions = landing.read("reference_files")
    payloads = landing.read("population_payloads")
    loaders = {
        "stations": partial(refresh_raw_stations, landing, warehouse),
        "population": partial(refresh_population, payloads, warehouse, acs_year),
        **{
            csv.file_name: partial(load_csv, csv, revisions, warehouse)
            for csv in CSV_FILES
        },
    }
    results = map_concurrently(warehouse.spark, call, list(loaders.values()))
    stale_sources = [
        source for source, result in zip(loaders, results) if not result.is_current
    ]
    return FullRunResult(
        stale_sources, process_rebuild_requests(warehouse, as_of, always=True)
    )
