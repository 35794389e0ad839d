"""City leaderboards, coverage gaps and drill-downs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_if, grouping_id, lit, when

from chargelens.functions.measures import (
    all_ports,
    has_dcfast,
    has_status,
    is_open,
    measures,
    ratios,
    sums,
)
from chargelens.functions.text import city_key, zip5
from chargelens.operators.ranking import top_n
from chargelens.plans.facts import filter_stations_with_city
from chargelens.plans.marts import city_order
from chargelens.plans.staging import with_region
from chargelens.schemas import PLANNED, UNAVAILABLE

DEFAULT_TOP_N = 20
_TOP_CITY_COLUMNS = ("city", "total_stations", "stations_open", "total_ports")


def top_nationwide(by_city: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` cities by station count, breaking ties by name."""
    top = top_n(by_city, n, city_order(), "national_rank")
    return top.select("national_rank", "state_fips", "state_abbr", *_TOP_CITY_COLUMNS)


def top_per_state(by_city: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each state's top `n` cities by station count, breaking ties by name."""
    top = top_n(by_city, n, city_order(), "state_rank", keys=["state_fips"])
    return top.select("state_fips", "state_rank", *_TOP_CITY_COLUMNS)


def without_fast_charging(stations: DataFrame) -> DataFrame:
    """Return cities with open stations but no open DC fast station.

    Includes counts of each city's planned and unavailable DC fast stations.
    """
    return (
        filter_stations_with_city(stations.filter(is_open() | has_dcfast()))
        .groupBy("state_fips", "city_key")
        .agg(
            *measures("stations_open"),
            F.sum(when(is_open(), all_ports())).alias("open_ports"),
            count_if(has_dcfast() & is_open()).alias("fast_open"),
            count_if(has_dcfast() & has_status(PLANNED)).alias("fast_planned"),
            count_if(has_dcfast() & has_status(UNAVAILABLE)).alias("fast_unavailable"),
        )
        .filter("stations_open > 0 AND fast_open = 0")
        .drop("fast_open")
    )


def by_zip(stations: DataFrame) -> DataFrame:
    """Aggregate supply by state and five-digit ZIP code to expose gaps within large cities.

    Stations without a valid ZIP code are grouped under null, so state totals still reconcile.
    """
    return stations.groupBy("state_fips", zip5("zip").alias("zip5")).agg(
        *measures(
            "total_stations", "stations_open", "stations_with_dcfast", "total_ports"
        )
    )


def port_mix(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up port tiers and DC fast penetration by city, state, region and nation.

    Stations without a city are grouped under a null city per state, so totals reconcile across
    levels. The rollup runs on pre-aggregated city totals rather than station rows.
    """
    geo_keys = ("census_region", "state_fips", "city_key")
    totals = (
        "total_stations",
        "total_level1_ports",
        "total_level2_ports",
        "total_dcfast_ports",
    )
    by_city = stations.groupBy("state_fips", city_key().alias("city_key")).agg(
        *measures(*totals, "stations_with_dcfast")
    )
    geo_level = lit(["city", "state", "region", "nation"])[bit_count(grouping_id())]
    return (
        with_region(by_city, states)
        .rollup(*geo_keys)
        .agg(geo_level.alias("geo_level"), *sums(*totals, "stations_with_dcfast"))
        .select("geo_level", *geo_keys, *totals, *ratios("dcfast_penetration_pct"))
    )
