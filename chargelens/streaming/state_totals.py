"""Live station and port totals per state, maintained from incremental updates or full loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from chargelens.functions.measures import all_ports, has_dcfast, is_open, measures, sums
from chargelens.jobs.merges import DELIVERY_ORDER
from chargelens.jobs.station_refresh import PollResult, StationRefresh
from chargelens.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    key_range_predicate,
    union_all,
)
from chargelens.operators.latest import greatest_per_key
from chargelens.plans.staging import with_state_keys
from chargelens.sources.inputs import Inputs
from chargelens.storage.scratch import temporarily_stored
from chargelens.storage.tables import KeyedTable, Table
from chargelens.streaming.job import StreamJob, is_new_batch

MEASURES = ("total_stations", "stations_open", "stations_with_dcfast", "total_ports")
_MEASURE_SCHEMA = ", ".join(f"{name} bigint" for name in MEASURES)
_CONTRIBUTION_COLUMNS = ("state_fips", *MEASURES)
_CONTRIBUTION_SCHEMA = f"state_fips string, {_MEASURE_SCHEMA}"

# Seed rows get the maximum update_id, so only an update with a later timestamp replaces them.
_STARTING_ROW = 2**63 - 1


def _station_measures() -> list[Column]:
    """Return one station row's contribution to each of `MEASURES`."""
    values = (lit(1), is_open().eqNullSafe(True), has_dcfast(), all_ports())
    return [value.cast("long").alias(name) for name, value in zip(MEASURES, values)]


class LiveStateTotals(StreamJob):
    """Maintains state totals by adding each newer record and retracting the rows it replaces.

    `stations` stores each id's current contribution per state, sorted by id. Totals are updated
    incrementally for the ids in each batch and are never fully recomputed.
    """

    def __init__(self, spark: SparkSession, location: str, states: DataFrame):
        super().__init__(spark, location)
        self.states = states
        self.totals = Table(spark, f"{location}/totals", _CONTRIBUTION_SCHEMA)
        schema = (
            f"id bigint, updated_at timestamp, update_id bigint, {_CONTRIBUTION_SCHEMA}"
        )
        self.stations = KeyedTable(
            spark, f"{location}/stations", ["id"], schema, sorted_by=["id"]
        )

    def seed(self, stations: DataFrame) -> None:
        """Initialize the job's tables from a raw station table, unless already initialized."""
        if not self.totals.exists():
            contributions = self._shares(
                stations.withColumn("update_id", lit(_STARTING_ROW))
            )
            max_exprs = (F.max(name).alias(name) for name in DELIVERY_ORDER)
            per_state = contributions.groupBy("id", "state_fips").agg(
                *max_exprs, *sums(*MEASURES)
            )
            self.stations.replace(per_state.select(*contributions.columns))
            self.totals.replace(_sum_contributions(self.stations.read()))

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._shares(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with (
            temporarily_stored(
                greatest_per_key(batch, ["id"], DELIVERY_ORDER), "newest"
            ) as latest,
            temporarily_stored(self._winners(latest), "winners") as upserts,
        ):
            # Write totals first: until stations is merged, a replay computes the same upserts.
            if is_new_batch(self.totals, batch_id):
                retractions = upserts.select(inline("replaced")).withColumns(
                    {name: -col(name) for name in MEASURES}
                )
                contributions = union_all(
                    [
                        self.totals.read(),
                        upserts.select(*_CONTRIBUTION_COLUMNS),
                        retractions,
                    ]
                )
                self.totals.replace(
                    _sum_contributions(contributions), batch_id=batch_id
                )
            self.stations.merge(upserts.select(*batch.columns))

    def result(self) -> DataFrame:
        return self.totals.read()

    def _shares(self, records: DataFrame) -> DataFrame:
        enriched = with_state_keys(records, self.states, "left")
        return enriched.select(
            "id", *DELIVERY_ORDER, "state_fips", *_station_measures()
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that have a new id or are newer than their id's stored rows.

        `replaced` holds those rows summed by state, so the state dimension bounds its length.
        """
        version = struct(*DELIVERY_ORDER)
        affected_ids = broadcast_if_small(candidates.select("id"))
        in_range = self.stations.read(key_range_predicate(candidates, "id"))
        existing = (
            join_null_safe(in_range, affected_ids, ["id"], "left_semi")
            .groupBy("id", "state_fips")
            .agg(F.max(version).alias("rank"), *sums(*MEASURES))
            .groupBy("id")
            .agg(
                F.max("rank").alias("rank"),
                collect_list(struct(*_CONTRIBUTION_COLUMNS)).alias("replaced"),
            )
        )
        is_newer = col("rank").isNull() | (version > col("rank"))
        return candidates.join(existing, "id", "left").filter(is_newer)


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    totals = (
        contributions.dropna(subset="state_fips")
        .groupBy("state_fips")
        .agg(*sums(*MEASURES))
    )
    return totals.filter(col("total_stations") > 0)


class StationRefreshJob(StreamJob):
    """Runs the station refresh on a stream of polls and recomputes the totals after each load."""

    def __init__(self, spark: SparkSession, location: str, landing: Inputs):
        super().__init__(spark, location)
        self.landing = landing
        self.refresh = StationRefresh(
            spark, f"{location}/stations", f"{location}/state", on_load=self._recount
        )
        schema = f"state_fips string, poll_id bigint, version string, {_MEASURE_SCHEMA}"
        self.totals = Table(spark, f"{location}/totals", schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.refresh.run(batch, self.landing.read_pulls)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _recount(self, poll_result: PollResult) -> None:
        stations = with_state_keys(
            self.refresh.stations.read(), self.landing.read("dim_states")
        )
        totals = stations.groupBy("state_fips").agg(
            lit(poll_result.poll_id).cast("long").alias("poll_id"),
            lit(poll_result.version).alias("version"),
            *measures(*MEASURES),
        )
        self.totals.replace(totals)
