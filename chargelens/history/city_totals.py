"""City totals updated incrementally from snapshots. Only changed cities are rewritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lead, lit, when

from chargelens.functions.measures import measures
from chargelens.history.snapshots import (
    WATERMARK_KEY,
    get_pending_snapshots,
    runs,
    snapshot_dates,
    snapshot_window,
    with_adjacent_dates,
)
from chargelens.plans.facts import filter_stations_with_city
from chargelens.plans.staging import with_state_keys
from chargelens.storage.tables import DELETED_COLUMN, KeyedTable

KEY = ("state_fips", "city_key")
MEASURES = ("total_stations", "stations_open", "total_ports")
SCHEMA = (
    "state_fips string, city_key string, "
    "total_stations bigint, stations_open bigint, total_ports bigint, last_changed date"
)


class CityTotals:
    """Per-city totals as of the last applied snapshot, with the date each city last changed."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, KEY, SCHEMA)

    def apply(self, snapshots: DataFrame, states: DataFrame) -> None:
        """Insert, update and delete cities for all snapshots after the watermark."""
        snapshots = get_pending_snapshots(snapshots, self.table)
        dates = snapshot_dates(snapshots)
        if not dates:
            return
        incoming = (
            filter_stations_with_city(with_state_keys(snapshots, states))
            .groupBy(*KEY, "snapshot_date")
            .agg(*measures(*MEASURES), lit(False).alias("is_stored"))
        )
        # Prepend each stored row as a single snapshot that is valid until the first pending date.
        stored = self.table.read().withColumnRenamed("last_changed", "snapshot_date")
        stored = stored.withColumns(
            {"next_date": lit(dates[0]), "is_stored": lit(True)}
        )
        combined = (
            with_adjacent_dates(incoming, dates)
            .drop("previous_date")
            .unionByName(stored)
        )

        window = snapshot_window(*KEY)
        is_deleted = col("ended_on").isNotNull()
        changes = (
            runs(combined, KEY, MEASURES)
            .withColumns(
                {
                    "is_last": lead("snapshot_date").over(window).isNull(),
                    "was_stored": first("is_stored").over(window),
                }
            )
            .filter("is_last")
            .filter(when(is_deleted, col("was_stored")).otherwise(~col("is_stored")))
            .withColumnRenamed("snapshot_date", "last_changed")
            .select(*KEY, *MEASURES, "last_changed", is_deleted.alias(DELETED_COLUMN))
        )
        self.table.merge(changes, **{WATERMARK_KEY: str(dates[-1])})
