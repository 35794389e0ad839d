"""Entry points that build one model from an input directory, publish it and read it back."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.defaults import AS_OF
from chargelens.jobs.rebuild import build_model
from chargelens.sources.inputs import Inputs
from chargelens.storage.warehouse import Warehouse


def _build_published_model(
    spark: SparkSession, input_dir: str, model: str
) -> DataFrame:
    return build_model(
        Inputs(spark, input_dir), Warehouse.temporary(spark), model, AS_OF
    )


def stg_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return raw stations in known states, with all three state keys."""
    return _build_published_model(spark, input_dir, "stg_stations")


def stg_population(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return raw population rows for known states, joined on the zero-padded FIPS code."""
    return _build_published_model(spark, input_dir, "stg_population")


def stg_registrations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return EV registrations for known states, joined on the exact state name."""
    return _build_published_model(spark, input_dir, "stg_registrations")


def fct_stations_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return current station, port and network counts per state."""
    return _build_published_model(spark, input_dir, "fct_stations_by_state")


def fct_stations_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return current station and port counts per state and normalised city."""
    return _build_published_model(spark, input_dir, "fct_stations_by_city")


def fct_stations_by_state_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return gap-filled yearly openings and cumulative totals per state."""
    return _build_published_model(spark, input_dir, "fct_stations_by_state_year")


def fct_ev_adoption_by_state_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return EV totals, powertrain shares and growth per state and year."""
    return _build_published_model(spark, input_dir, "fct_ev_adoption_by_state_year")


def mart_state_ev_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare charging supply with EV demand and population per state."""
    return _build_published_model(spark, input_dir, "mart_state_ev_overview")


def mart_ev_growth_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare station growth with EV growth per state and year."""
    return _build_published_model(spark, input_dir, "mart_ev_growth_trends")


def mart_stations_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return regional totals and coverage ratios."""
    return _build_published_model(spark, input_dir, "mart_stations_by_region")


def mart_top_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every city with its national and state rank by station count."""
    return _build_published_model(spark, input_dir, "mart_top_cities")
