"""Status transitions per station, based on event time rather than arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from chargelens.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    key_range_predicate,
)
from chargelens.operators.latest import greatest_per_key
from chargelens.operators.sequences import detect_value_changes
from chargelens.storage.scratch import temporarily_stored
from chargelens.storage.tables import DELETED_COLUMN, KeyedTable, Table
from chargelens.streaming.job import StreamJob, is_new_batch

_KEY_COLUMNS = ["id", "changed_at"]
_DETAIL_COLUMNS = ["from_status", "to_status", "previous_seen_at"]
_OBSERVATION_SCHEMA = (
    "id bigint, updated_at timestamp, update_id bigint, status_code string"
)
_TRANSITION_SCHEMA = (
    "id bigint, changed_at timestamp, from_status string, to_status string, "
    "previous_seen_at timestamp"
)


def status_transitions(observations: DataFrame) -> DataFrame:
    """Return each station's status changes, breaking timestamp ties by highest `update_id`."""
    timeline = greatest_per_key(observations, ["id", "updated_at"], ["update_id"])
    return detect_value_changes(timeline, "id", "updated_at", "status_code").selectExpr(
        "id",
        "updated_at AS changed_at",
        "previous.status_code AS from_status",
        "status_code AS to_status",
        "previous.updated_at AS previous_seen_at",
    )


class StatusTransitions(StreamJob):
    """Maintains the status transitions of each station.

    A late record can insert, update or delete transitions, so `sightings` keeps every observation.
    Each batch recomputes the transitions of the affected stations and writes only the differences.
    Both tables are sorted by id, so scans can skip unaffected stations.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.sightings = Table(
            spark,
            f"{location}/sightings",
            _OBSERVATION_SCHEMA,
            sorted_by=["id", "update_id"],
        )
        self.table = KeyedTable(
            spark,
            f"{location}/transitions",
            _KEY_COLUMNS,
            _TRANSITION_SCHEMA,
            sorted_by=_KEY_COLUMNS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", "updated_at", "update_id", "status_code").dropna()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.sightings, batch_id):
            self.sightings.append(batch, batch_id=batch_id)
        if not self.table.exists():
            self.table.replace(status_transitions(self.sightings.read()))
            return
        with temporarily_stored(
            batch.select("id").distinct(), "touched"
        ) as affected_ids:
            range_filter = key_range_predicate(affected_ids, "id")
            observations, existing = (
                join_null_safe(
                    df, broadcast_if_small(affected_ids), ["id"], "left_semi"
                )
                for df in (
                    self.sightings.read().filter(range_filter),
                    self.table.read(range_filter),
                )
            )
            self.table.merge(
                _diff_transitions(status_transitions(observations), existing)
            )

    def result(self) -> DataFrame:
        return self.table.read()


def _diff_transitions(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    before = existing.select(*_KEY_COLUMNS, struct(*_DETAIL_COLUMNS).alias("before"))
    return (
        recomputed.join(before, _KEY_COLUMNS, "full")
        .filter(~struct(*_DETAIL_COLUMNS).eqNullSafe(col("before")))
        .select(
            *_KEY_COLUMNS,
            *_DETAIL_COLUMNS,
            col("to_status").isNull().alias(DELETED_COLUMN),
        )
    )
