"""Factory that builds a streaming job and its source stream by name."""

from pyspark.sql import DataFrame

from chargelens.sources.inputs import Inputs
from chargelens.streaming.aggregates import CurrentStations, DailyActivity
from chargelens.streaming.job import StreamJob
from chargelens.streaming.logs import DistinctVersions, QualityGate
from chargelens.streaming.state_totals import LiveStateTotals, StationRefreshJob
from chargelens.streaming.transitions import StatusTransitions

STREAM_NAMES = (
    "current-stations",
    "daily-activity",
    "distinct-versions",
    "quality-quarantine",
    "state-totals",
    "station-refresh",
    "status-transitions",
)


def prepare_stream(
    name: str,
    inputs: Inputs,
    location: str,
    state_stores: int | None = None,
    **source_options: str | int,
) -> tuple[StreamJob, DataFrame]:
    """Return the named job, with its tables and checkpoint at `location`, and its source stream.

    For `current-stations`, the default `state_stores` is derived from the size of the raw station
    table or, if that table is missing, of the updates received so far.
    """
    spark, source = inputs.spark, "station_updates"
    match name:
        case "current-stations":
            sizing_df = inputs.read("stations" if inputs.has("stations") else source)
            num_stores = state_stores or CurrentStations.stores_for(sizing_df)
            job = CurrentStations(spark, location, num_stores)
        case "daily-activity":
            job = DailyActivity(spark, location, inputs.read("dim_states"))
        case "distinct-versions":
            job = DistinctVersions(spark, location)
        case "quality-quarantine":
            job = QualityGate(spark, location, inputs.read("dim_states"))
        case "state-totals":
            job = LiveStateTotals(spark, location, inputs.read("dim_states"))
            job.seed(inputs.read("stations"))
        case "station-refresh":
            job = StationRefreshJob(spark, location, inputs)
            source = "feed_polls"
        case "status-transitions":
            job = StatusTransitions(spark, location)
        case _:
            raise ValueError(f"{name!r} is not one of {STREAM_NAMES}")
    return job, inputs.stream(source, **source_options)
