"""Geospatial queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.geo import distances, grid, positions
from chargelens.plans.models import Models
from chargelens.sources.inputs import Inputs


def coverage_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate open charging supply on a grid to show cells with no fast charging nearby."""
    return grid.compute_coverage(Inputs(spark, input_dir).read("stations"))


def fast_charging_corridors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected areas of DC fast coverage, including isolated ones."""
    return grid.find_corridors(Inputs(spark, input_dir).read("stations"))


def nearest_fast_charger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each open slow station's distance to the nearest open DC fast charger within 80 km."""
    return distances.nearest_fast_chargers(Inputs(spark, input_dir).read("stations"))


def charging_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster stations into physical sites at a 50-metre link distance, so a hub counts once."""
    return distances.cluster_sites(Inputs(spark, input_dir).read("stations"))


def misplaced_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List stations with missing or invalid coordinates, with corrections where possible."""
    return positions.find_misplaced_stations(
        Models.of_folder(spark, input_dir)["stg_stations"]
    )
