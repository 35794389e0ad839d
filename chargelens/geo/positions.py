"""Detect invalid station coordinates and identify the likely data entry error, if any.

The geospatial analyses skip stations without a valid position, and place those with swapped or
wrongly signed coordinates on another continent. Report these stations to the upstream source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from chargelens.functions.sphere import (
    cartesian,
    arc_to_chord_km,
    has_position,
    in_range,
    euclidean_distance_km,
)
from chargelens.operators.joins import measure_and_broadcast_if_small
from chargelens.operators.latest import greatest_per_key

# Covers the populated area of any state, but is far below the shift caused by a swap or sign error.
MAX_STATE_DISTANCE_KM = 1500.0


def find_misplaced_stations(
    stations: DataFrame, radius_km: float = MAX_STATE_DISTANCE_KM
) -> DataFrame:
    """Return the staged stations that are not within `radius_km` of their state's centre.

    `problem` is `missing`, `placeholder`, `out_of_range` or `outside_state`. `slip` is the data
    entry error that, once corrected, puts the station in its state, or null if no correction does.
    """
    latitude = col("latitude")
    longitude = col("longitude")

    def is_in_state(lat: Column, lon: Column) -> Column:
        distance_to_centre = euclidean_distance_km(cartesian(lat, lon), col("centre"))
        return in_range(lat, lon) & (distance_to_centre <= arc_to_chord_km(radius_km))

    def try_repair(error_type: str, lat: Column, lon: Column) -> Column:
        position = (lat.alias("repaired_latitude"), lon.alias("repaired_longitude"))
        return when(
            is_in_state(lat, lon), struct(lit(error_type).alias("slip"), *position)
        )

    problem = (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(~in_range(latitude, longitude), "out_of_range")
        .when(~has_position(), "placeholder")
        .when(~is_in_state(latitude, longitude), "outside_state")
    )
    first_repair = coalesce(
        try_repair("swapped", longitude, latitude),
        try_repair("longitude_sign", latitude, -longitude),
        try_repair("latitude_sign", -latitude, longitude),
        try_repair("longitude_0_to_360", latitude, longitude - 360),
    )
    return (
        stations.join(
            measure_and_broadcast_if_small(_state_centres(stations)),
            "state_fips",
            "left",
        )
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .withColumn("repair", when(col("problem") != "placeholder", first_repair))
        .select(
            "station_id", "state_fips", "latitude", "longitude", "problem", "repair.*"
        )
    )


def _state_centres(stations: DataFrame) -> DataFrame:
    """Return the midpoint of each state's 1-degree cell with most stations (robust to outliers)."""
    midpoints = [(floor(name) + 0.5).alias(name) for name in ("latitude", "longitude")]
    cell_counts = (
        stations.filter(has_position()).groupBy("state_fips", *midpoints).count()
    )
    centre = struct(*(value.alias(axis) for axis, value in cartesian().items()))
    densest_cells = greatest_per_key(cell_counts, ["state_fips"], ["count"])
    return densest_cells.select("state_fips", centre.alias("centre"))
