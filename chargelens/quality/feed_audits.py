"""Data quality and schema drift audits for landed station files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    inline,
    map_keys,
    posexplode_outer,
    size,
    when,
)

from chargelens.functions.measures import zero_if_null
from chargelens.operators.joins import measure_and_broadcast_if_small
from chargelens.schemas import STATION_COLUMNS
from chargelens.sources import station_feed
from chargelens.storage.scratch import materialize


def reconcile_counts(files: DataFrame) -> DataFrame:
    """Compare each file's declared and actual record counts."""
    return station_feed.parse_envelopes(files, "struct<id: variant>").select(
        "file_id", "poll_id", "declared_count", "actual_count", "verdict"
    )


def find_field_errors(files: DataFrame) -> DataFrame:
    """List missing keys and invalid values for all records, including out-of-scope ones."""
    return (
        station_feed.parse_records(files)
        .filter(station_feed.is_faulty())
        .select("file_id", "record_index", inline(station_feed.field_errors()))
    )


def profile_schema_drift(files: DataFrame) -> DataFrame:
    """Count how often each top-level field is present, absent, null or empty in each pull."""
    name = col("field_name")
    value = col("value")
    pos = col("place")
    keys = map_keys("record")
    # Parse values as strings so only JSON null counts as null and only "" counts as empty.
    fields = (
        station_feed.parse_records(files, "map<string, string>")
        .filter(station_feed.is_record())
        .withColumn("repeats_a_key", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode_outer("record").alias("place", "field_name", "value"))
        .filter(
            when(col("repeats_a_key"), array_position(keys, name) > pos).otherwise(True)
        )
    )
    field_counts = fields.groupBy("poll_id", "field_name").agg(
        count("*").alias("present"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value == "").alias("empty_strings"),
        count_if(zero_if_null(pos) == 0).alias("records_begun"),
    )
    field_counts = materialize(field_counts, "key-counts")
    record_counts = field_counts.groupBy("poll_id").agg(
        F.sum("records_begun").alias("records")
    )
    return (
        field_counts.filter(name.isNotNull())
        .join(measure_and_broadcast_if_small(record_counts), "poll_id")
        .select(
            "poll_id",
            "field_name",
            "present",
            (col("records") - col("present")).alias("absent"),
            "null_values",
            "empty_strings",
            name.isin(*STATION_COLUMNS).alias("is_stored"),
        )
    )
