"""Streaming jobs that write to append-only tables with exactly-once semantics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType

from chargelens.concurrency import map_concurrently
from chargelens.functions.text import join_matching_names
from chargelens.operators.hot_keys import split_hot_keys
from chargelens.operators.joins import prefilter_by_keys, key_range_predicate
from chargelens.plans.staging import with_state_keys
from chargelens.quality.station_audits import REQUIRED_COLUMNS
from chargelens.schemas import (
    DIM_STATES,
    STATE_KEYS,
    STATION_COLUMNS,
    STATION_UPDATES,
    STATIONS,
    STATUS_CODES,
)
from chargelens.storage.tables import Table
from chargelens.streaming.job import StreamJob, is_new_batch


def _fingerprint() -> Column:
    record = struct(*STATION_COLUMNS).withField("updated_at", unix_micros("updated_at"))
    return unhex(sha2(to_json(record), 256))


def _deduplicate_and_sort_by_id(records: DataFrame) -> DataFrame:
    """Deduplicate, range-partition and sort records by id, using one shuffle and one sort."""
    # The hash co-locates duplicates while letting a hot id span several partitions.
    range_keys = ["id", F.hash(*STATION_COLUMNS)]
    dedup_window = Window.partitionBy(*range_keys, *STATION_COLUMNS).orderBy("id")
    return (
        records.repartitionByRange(*range_keys)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select(*STATION_COLUMNS)
    )


class DistinctVersions(StreamJob):
    """Deduplicates station records across batches, no matter how late a duplicate arrives.

    A streaming `dropDuplicates` would shuffle all duplicates of a record to one task and keep full
    records in state. Instead, hot records are deduplicated within each task and the rest in the
    shuffle that sorts the log. The log itself serves as the deduplication state: only the SHA-256
    fingerprints in the batch's id range are read.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = StructType([*STATIONS]).add("fingerprint", "binary")
        self.log = Table(
            spark, f"{location}/versions", schema, sorted_by=["id", "fingerprint"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*STATION_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.log, batch_id):
            return
        # Adding zero normalizes -0.0 to 0.0, so these equal values get the same fingerprint.
        normalized_coords = {
            name: col(name) + 0.0 for name in ("latitude", "longitude")
        }
        non_hot, hot = split_hot_keys(
            batch.withColumns(normalized_coords), STATION_COLUMNS
        )
        records = non_hot.unionByName(hot.distinct())
        if self.log.exists():
            in_range = self.log.read().filter(key_range_predicate(batch, "id"))
            existing = prefilter_by_keys(in_range, batch, "id").selectExpr(
                "fingerprint AS known"
            )
            hashed = records.withColumn("fingerprint", _fingerprint())
            records = hashed.join(
                existing, col("fingerprint") == col("known"), "left_anti"
            )
        versions = _deduplicate_and_sort_by_id(records).withColumn(
            "fingerprint", _fingerprint()
        )
        self.log.append(versions, is_sorted=True, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.log.read().select(*STATION_COLUMNS)


class QualityGate(StreamJob):
    """Routes valid updates to `accepted` with state keys, others to `quarantine` with `reasons`."""

    def __init__(self, spark: SparkSession, location: str, states: DataFrame):
        super().__init__(spark, location)
        self.states = states
        accepted_schema = StructType(
            [*STATION_UPDATES, *(DIM_STATES[key] for key in STATE_KEYS)]
        )
        quarantine_schema = StructType([*STATION_UPDATES]).add("reasons", "string")
        self.accepted = Table(spark, f"{location}/accepted", accepted_schema)
        self.quarantine = Table(spark, f"{location}/quarantine", quarantine_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        reasons = join_matching_names(
            {
                "unknown_state": col("state_fips").isNull(),
                **{
                    f"null_{column}": col(column).isNull()
                    for column in REQUIRED_COLUMNS
                },
                "bad_status_code": ~col("status_code").isin(*STATUS_CODES),
            }
        )
        return with_state_keys(stream, self.states, "left").withColumn(
            "reasons", reasons
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = col("reasons").isNull()
        outputs = {
            self.accepted: batch.filter(is_valid).drop("reasons"),
            self.quarantine: batch.filter(~is_valid).drop(*STATE_KEYS),
        }
        pending = [table for table in outputs if is_new_batch(table, batch_id)]
        map_concurrently(
            self.spark,
            lambda table: table.append(outputs[table], batch_id=batch_id),
            pending,
        )

    def result(self) -> DataFrame:
        return self.quarantine.read().select("update_id", "id", "reasons")
