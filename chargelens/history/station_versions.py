"""A Type 2 slowly changing dimension (SCD) of stations, built incrementally from snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, lit, row_number

from chargelens.functions.measures import PORT_TIERS, all_ports
from chargelens.history.snapshots import (
    WATERMARK_KEY,
    get_pending_snapshots,
    deduplicate_snapshots,
    runs,
    snapshot_dates,
    snapshot_window,
    with_adjacent_dates,
)
from chargelens.operators.joins import broadcast_if_small, key_range_predicate
from chargelens.operators.latest import greatest_per_key
from chargelens.storage.scratch import materialize, temporarily_stored
from chargelens.storage.tables import KeyedTable

_RAW_TRACKED_COLUMNS = ("state", "status_code", "ev_network")
TRACKED_COLUMNS = (*_RAW_TRACKED_COLUMNS, "total_ports")
SCHEMA = (
    "id bigint, version_number int, valid_from date, valid_to date, is_current boolean, "
    "state string, status_code string, ev_network string, total_ports bigint"
)


class StationVersions:
    """SCD Type 2 table with one row per station and run of snapshots with equal tracked values.

    `valid_to` is exclusive. A station that is removed and reappears starts a new version. Current
    versions are stored apart from closed ones, which are read only for ids with no current version.
    """

    def __init__(self, spark: SparkSession, location: str):
        key = ["id", "version_number"]
        self.table = KeyedTable(
            spark, location, key, SCHEMA, sorted_by=["is_current", "id"]
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Close and insert versions for all snapshots after the watermark, in a single pass."""
        snapshots = get_pending_snapshots(snapshots, self.table)
        dates = snapshot_dates(snapshots)
        if not dates:
            return
        columns = [*_RAW_TRACKED_COLUMNS, *PORT_TIERS.values()]
        # A backfill has no stored versions to union, so its windows can reuse this shuffle.
        stations = deduplicate_snapshots(
            snapshots, columns, partition_by_id=not self.table.exists()
        )
        incoming = with_adjacent_dates(
            stations.withColumn("total_ports", all_ports()), dates
        )
        # Prepend each station's latest stored version as one snapshot spanning its validity range.
        stored = self._last_versions(snapshots).withColumns(
            {
                "snapshot_date": col("valid_from"),
                "next_date": coalesce("valid_to", lit(dates[0])),
            }
        )
        window = snapshot_window("id")
        base_version = coalesce(first("version_number").over(window), lit(1))
        is_ongoing = col("ended_on").isNull()
        is_new = col("version_number").isNull()
        is_newly_closed = col("is_current") & ~is_ongoing
        changes = (
            runs(
                incoming.unionByName(stored, allowMissingColumns=True),
                ["id"],
                TRACKED_COLUMNS,
            )
            .withColumn("number", base_version + row_number().over(window) - 1)
            .filter(is_new | is_newly_closed)
            .select(
                "id",
                col("number").alias("version_number"),
                col("snapshot_date").alias("valid_from"),
                col("ended_on").alias("valid_to"),
                is_ongoing.alias("is_current"),
                *TRACKED_COLUMNS,
            )
        )
        # Materialize first: a sorted write samples its input, which would recompute the windows.
        with temporarily_stored(changes, "version-changes") as materialized_changes:
            self.table.merge(materialized_changes, **{WATERMARK_KEY: str(dates[-1])})

    def _last_versions(self, snapshots: DataFrame) -> DataFrame:
        """Return all current versions and the last closed one per id reappearing in `snapshots`."""
        current = self.table.read().filter("is_current")
        if not self.table.exists():
            # limit(0) lets the optimizer prune this side of the union, preserving the partitioning.
            return current.limit(0)
        unmatched_ids = (
            snapshots.select("id").distinct().join(current, "id", "left_anti")
        )
        unmatched_ids = materialize(unmatched_ids, "newcomers")
        closed = self.table.read(key_range_predicate(unmatched_ids, "id")).filter(
            "NOT is_current"
        )
        prior_versions = closed.join(
            broadcast_if_small(unmatched_ids), "id", "left_semi"
        )
        return current.unionByName(
            greatest_per_key(prior_versions, ["id"], ["version_number"])
        )
