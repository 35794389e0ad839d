"""Streaming aggregations that upsert updated groups into a stored table.

Spark keeps the running aggregates in its state store and partially aggregates hot keys within each
task. Replaying a batch upserts the same values, so writes are idempotent.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from chargelens.functions.clock import seconds_between, to_utc_date
from chargelens.functions.measures import has_status
from chargelens.jobs.merges import DELIVERY_ORDER
from chargelens.operators.joins import estimate_size_bytes
from chargelens.operators.latest import greatest_per_key
from chargelens.plans.staging import with_state_keys
from chargelens.quality.freshness import STATION_THRESHOLDS
from chargelens.schemas import STATION_COLUMNS, STATIONS, UNAVAILABLE
from chargelens.storage.tables import KeyedTable
from chargelens.streaming.job import StreamJob

# A streaming query has one state store per shuffle partition, and AQE cannot coalesce them.
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class AggregateUpsertJob(StreamJob):
    """Base class for jobs whose `transform` aggregates the stream by the key of `table`."""

    output_mode = "update"
    table: KeyedTable

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentStations(AggregateUpsertJob):
    """Maintains the latest record and the `deliveries` count for each station.

    State grows with the number of stations and is stored off-heap in `state_stores` partitions.
    The partition count cannot change after the first run.
    """

    # Target size per state store, measured in bytes of the raw table's Parquet files.
    STORE_BYTES = 256 << 20
    FEWEST_STORES = 8

    def __init__(self, spark: SparkSession, location: str, state_stores: int):
        super().__init__(spark, location)
        self.state_stores = state_stores
        schema = (
            StructType([*STATIONS]).add("update_id", "long").add("deliveries", "long")
        )
        self.table = KeyedTable(spark, f"{location}/stations", ["id"], schema)

    @classmethod
    def stores_for(cls, stations: DataFrame) -> int:
        """Return the state store count for `stations`, independent of initial cluster size."""
        return max(
            cls.FEWEST_STORES,
            math.ceil(estimate_size_bytes(stations) / cls.STORE_BYTES),
        )

    def settings(self) -> dict[str, str]:
        provider = (
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
        return {
            _STATE_STORE_PROVIDER_KEY: provider,
            _SHUFFLE_PARTITIONS_KEY: str(self.state_stores),
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = stream.select(*STATION_COLUMNS, "update_id")
        return greatest_per_key(updates, ["id"], DELIVERY_ORDER, count_as="deliveries")


class DailyActivity(AggregateUpsertJob):
    """Aggregates update counts and delay by state and UTC event date.

    Late-arriving rows update the aggregates for past dates.
    """

    KEY = ("state_fips", "change_day")
    STATE_PARTITIONS = 8
    SCHEMA = (
        "state_fips string, change_day date, deliveries bigint, unavailable_deliveries bigint, "
        "late_deliveries bigint, max_delay_seconds bigint"
    )

    def __init__(self, spark: SparkSession, location: str, states: DataFrame):
        super().__init__(spark, location)
        self.states = states
        self.table = KeyedTable(spark, f"{location}/activity", self.KEY, self.SCHEMA)

    def settings(self) -> dict[str, str]:
        """Use a fixed partition count, as the state store has only one row per state and day."""
        return {_SHUFFLE_PARTITIONS_KEY: str(self.STATE_PARTITIONS)}

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = seconds_between(col("updated_at"), col("received_at"))
        return (
            with_state_keys(stream.dropna(subset="updated_at"), self.states)
            .withColumn("change_day", to_utc_date(col("updated_at")))
            .groupBy(*self.KEY)
            .agg(
                count("*").alias("deliveries"),
                count_if(has_status(UNAVAILABLE)).alias("unavailable_deliveries"),
                count_if(delay > STATION_THRESHOLDS.warn.total_seconds()).alias(
                    "late_deliveries"
                ),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
