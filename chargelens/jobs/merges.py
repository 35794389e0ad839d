"""Deduplicate and upsert raw tables by key instead of fully reloading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when

from chargelens.jobs.small_loads import read_latest_valid_revision
from chargelens.operators.joins import (
    is_small,
    join_null_safe,
    prefilter_by_keys,
    anti_join,
)
from chargelens.operators.latest import greatest_per_key
from chargelens.schemas import STATION_COLUMNS
from chargelens.sources.csv_files import REGISTRATIONS_CSV
from chargelens.storage.scratch import materialize
from chargelens.storage.tables import KeyedTable, Table

# Order a station's updates by modification time, breaking ties in favour of the later delivery.
DELIVERY_ORDER = ("updated_at", "update_id")
REGISTRATION_KEY = ("state_name", "registration_year")


def deduplicate_stations(stations: DataFrame, target: Table) -> None:
    """Write the latest record for each id, with its number of source rows as `row_count`.

    Rows are counted per id first. If few ids are duplicated, only those are sorted and shuffled.
    """
    duplicate_ids = stations.groupBy("id").count().filter("count > 1").select("id")
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    candidates = stations
    unique_rows = stations.limit(0)
    if is_small(duplicate_ids):
        candidates, unique_rows = (
            join_null_safe(stations, broadcast(duplicate_ids), ["id"], how)
            for how in ("left_semi", "left_anti")
        )
    latest_rows = greatest_per_key(
        candidates, ["id"], ["updated_at"], count_as="row_count"
    )
    target.replace(latest_rows.unionByName(unique_rows.withColumn("row_count", lit(1))))


def init_station_table(stations: DataFrame, location: str) -> KeyedTable:
    """Return the target table for `upsert_stations`, seeding it from `stations` if missing."""
    target = KeyedTable(stations.sparkSession, location, ["id"])
    if not target.exists():
        target.replace(stations.withColumn("action", lit("kept")))
    return target


def upsert_stations(updates: DataFrame, target: KeyedTable) -> None:
    """Insert new stations and replace those whose update is strictly newer than all stored rows.

    Only changed rows are written, and only ids and timestamps are read from the target table.
    `action` records the last operation applied to each row.
    """
    candidates = greatest_per_key(
        updates.select(*STATION_COLUMNS, "update_id"), ["id"], DELIVERY_ORDER
    )
    stored = (
        prefilter_by_keys(target.read(), updates, "id")
        .groupBy("id")
        .agg(struct(F.max("updated_at").alias("at")).alias("stored"))
    )
    # Compare structs so a null timestamp sorts lowest instead of making the comparison null.
    is_newer = struct(col("updated_at").alias("at")) > col("stored")
    action = when(col("stored").isNull(), "inserted").when(is_newer, "updated")
    changes = candidates.join(stored, "id", "left").select(
        *STATION_COLUMNS, action.alias("action")
    )
    target.merge(changes.dropna(subset="action"))


def merge_registrations(
    registrations: DataFrame, revisions: DataFrame, target: Table
) -> None:
    """Merge the latest valid registration file into the long-format table and write the result.

    Incoming rows replace all existing rows for the same state and year. Other rows are retained.
    """
    incoming, _ = read_latest_valid_revision(REGISTRATIONS_CSV, revisions)
    registrations = registrations.select(*incoming.columns)
    existing_keys = registrations.select(
        *REGISTRATION_KEY, lit("restated").alias("action")
    ).distinct()
    upserts = join_null_safe(incoming, existing_keys, REGISTRATION_KEY, "left").fillna(
        "added", "action"
    )
    unchanged_rows = anti_join(registrations, incoming, REGISTRATION_KEY)
    target.replace(
        upserts.unionByName(unchanged_rows.withColumn("action", lit("kept")))
    )
