"""Nearest-neighbour search and clustering of stations by great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from chargelens.functions.measures import has_dcfast, is_open
from chargelens.functions.sphere import (
    AXES,
    chord_to_arc_km,
    cartesian,
    arc_to_chord_km,
    has_position,
)
from chargelens.operators.joins import join_null_safe, measure_and_broadcast_if_small
from chargelens.operators.linkage import cluster_by_distance
from chargelens.operators.nearest import nearest_join

CHARGER_RANGE_KM = 80.0
SITE_LINK_DISTANCE_KM = 0.05
_LOCATION_COLUMNS = ("id", "latitude", "longitude")


def _points(stations: DataFrame) -> DataFrame:
    return (
        stations.filter(has_position())
        .select(*_LOCATION_COLUMNS)
        .withColumns(cartesian())
    )


def nearest_fast_chargers(
    stations: DataFrame, range_km: float = CHARGER_RANGE_KM
) -> DataFrame:
    """Find each open slow station's nearest open DC fast charger, or nulls if none is in range."""
    chargers = _points(stations.filter(is_open() & has_dcfast())).withColumnRenamed(
        "id", "label"
    )
    slow_stations = _points(stations.filter(is_open() & ~has_dcfast()))
    return nearest_join(
        slow_stations, chargers, AXES, arc_to_chord_km(range_km)
    ).select(
        *_LOCATION_COLUMNS,
        col("label").alias("charger_id"),
        chord_to_arc_km(col("distance")).alias("distance_km")
    )


def cluster_sites(
    stations: DataFrame, threshold_km: float = SITE_LINK_DISTANCE_KM
) -> DataFrame:
    """Assign each station id to a physical site by single-linkage clustering at `threshold_km`."""
    points = _points(stations)
    members = cluster_by_distance(
        points, arc_to_chord_km(threshold_km)
    ).withColumnRenamed("node", "id")
    sites = members.groupBy("component").agg(
        F.min("id").alias("site_id"), count("*").alias("site_stations")
    )
    site_lookup = join_null_safe(
        members, measure_and_broadcast_if_small(sites), ["component"], "inner"
    )
    return (
        points.select("id")
        .distinct()
        .join(site_lookup, "id", "left")
        .withColumn("site_id", coalesce("site_id", "id"))
        .fillna(1, "site_stations")
        .drop("component")
    )
