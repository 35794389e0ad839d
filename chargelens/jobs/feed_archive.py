"""A typed archive of all landed station files, with a quarantine for data that fails parsing."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    to_json,
    transform,
    when,
)

from chargelens.schemas import STATION_COLUMNS
from chargelens.sources import station_feed
from chargelens.storage.tables import PartitionedTable

_RECORDS, _QUARANTINE = "records", "quarantine"
_LINEAGE_COLUMNS = ("file_id", "record_index", "poll_id")


class FeedArchive:
    """Station feed archive, partitioned by poll so each can be read or overwritten independently.

    Unlike the daily refresh, the archive validates records individually: an invalid record or a
    mismatched declared count does not cause the rest of the file to be rejected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(spark, location, ["poll_id", "shelf"])

    def backfill(self, files: DataFrame) -> None:
        """Parse `files` once and overwrite the partitions for their polls."""
        error_messages = transform(
            station_feed.field_errors(),
            lambda e: concat_ws(" ", e["fault"], e["field_name"]),
        )
        reason = when(col("actual_count").isNull(), col("verdict")).when(
            station_feed.is_faulty(), array_join(error_messages, ",")
        )
        is_quarantined = col("reason").isNotNull()
        content = coalesce(to_json("record"), "unopened_body")
        records = (
            station_feed.parse_records(files)
            # Emit the reason through a generator so the filter does not re-evaluate the expression.
            .withColumn("reason", explode(array(reason)))
            .filter(is_quarantined | station_feed.in_scope())
            .select(
                *_LINEAGE_COLUMNS,
                *station_feed.station_columns(),
                "reason",
                when(is_quarantined, content).alias("content"),
            )
        )
        partition_value = when(is_quarantined, _QUARANTINE).otherwise(_RECORDS)
        # A poll with no records produces no rows, but its existing partitions must still be replaced.
        poll_ids = [
            poll_id for (poll_id,) in files.select("poll_id").distinct().collect()
        ]
        self._table.replace_partitions(
            records.withColumn("shelf", partition_value), also=poll_ids
        )

    def records(self, poll_ids: Collection[int] | None = None) -> DataFrame:
        """Return the valid, in-scope records for the given polls (all polls by default)."""
        return self._shelf(_RECORDS, poll_ids).select(
            *_LINEAGE_COLUMNS, *STATION_COLUMNS
        )

    def quarantine(self, poll_ids: Collection[int] | None = None) -> DataFrame:
        """Return invalid records, and files with no record list (these have a null `record_index`)."""
        return self._shelf(_QUARANTINE, poll_ids).select(
            *_LINEAGE_COLUMNS, "reason", "content"
        )

    def _shelf(
        self, partition_value: str, poll_ids: Collection[int] | None
    ) -> DataFrame:
        return self._table.read_partitions(poll_id=poll_ids, shelf=[partition_value])
