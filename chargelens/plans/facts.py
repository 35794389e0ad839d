"""The curated layer: station and registration facts, built from the staging views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, year

from chargelens.defaults import FIRST_YEAR
from chargelens.functions.measures import (
    growth_pct,
    is_operational,
    measure,
    measures,
    ratios,
    sums,
)
from chargelens.functions.text import city_key, title_case
from chargelens.operators.series import (
    densify,
    previous_value,
    with_running_totals,
    explode_years,
)
from chargelens.plans.staging import with_state_names
from chargelens.schemas import STATE_KEYS

PORT_TOTALS = (
    "total_level1_ports",
    "total_level2_ports",
    "total_dcfast_ports",
    "total_ports",
)

# Sort order for a state's registrations (nulls first); the last row is the latest.
REGISTRATION_ORDER = ("registration_year", "bev_count", "phev_count")

# Maps the suffix of each yearly `new_<name>` and `cumulative_<name>` column to its measure.
_YEARLY_MEASURES = {
    "stations": "total_stations",
    "level1_ports": "total_level1_ports",
    "level2_ports": "total_level2_ports",
    "dcfast_ports": "total_dcfast_ports",
    "total_ports": "total_ports",
}


def has_city() -> Column:
    return trim("city") != ""


def filter_stations_with_city(stations: DataFrame) -> DataFrame:
    """Keep stations with a non-blank city and add `city_key`."""
    return stations.filter(has_city()).withColumn("city_key", city_key())


def in_yearly_series(as_of: date) -> Column:
    """Match operational stations opened from `FIRST_YEAR` through the end of the as-of year."""
    date_range = (date(FIRST_YEAR, 1, 1), date(as_of.year, 12, 31))
    return is_operational() & col("open_date").between(*date_range)


def stations_by_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate stations, ports and networks for each state with a station of any status."""
    totals = stations.groupBy("state_fips").agg(
        *measures(
            "total_stations", "stations_open", "stations_planned", "stations_temporary"
        ),
        *measures("stations_with_dcfast", *PORT_TOTALS),
        *measures(
            "distinct_networks", "earliest_station_opened", "latest_station_opened"
        ),
    )
    return with_state_names(totals, states)


def stations_by_city(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Count stations and ports by state and title-cased city, excluding stations with no city."""
    totals = ("total_stations", "stations_open", "stations_with_dcfast", *PORT_TOTALS)
    # Title-casing is expensive, so apply it per city instead of per station. A few rare letters
    # share an uppercase form, so distinct keys can yield the same label and need re-aggregating.
    by_key = (
        filter_stations_with_city(stations)
        .groupBy("state_fips", "city_key")
        .agg(*measures(*totals))
    )
    label = title_case("city_key").alias("city")
    return with_state_names(
        by_key.groupBy("state_fips", label).agg(*sums(*totals)), states
    )


def stations_by_state_year(
    stations: DataFrame, states: DataFrame, as_of: date
) -> DataFrame:
    """Compute openings and cumulative totals for every state and year through the as-of year.

    There is no opening balance: stations that are undated or predate the series are excluded.
    """
    openings = (
        stations.filter(in_yearly_series(as_of))
        .groupBy("state_fips", year("open_date").alias("vintage_year"))
        .agg(
            *(
                measure(total).alias(f"new_{name}")
                for name, total in _YEARLY_MEASURES.items()
            )
        )
    )
    grid = explode_years(
        states.select(*STATE_KEYS), "vintage_year", FIRST_YEAR, as_of.year
    )
    return with_running_totals(
        densify(openings, grid, ["state_fips", "vintage_year"]),
        ["state_fips"],
        "vintage_year",
        {f"cumulative_{name}": f"new_{name}" for name in _YEARLY_MEASURES},
    )


def ev_adoption_by_state_year(registrations: DataFrame) -> DataFrame:
    """Add the EV total, powertrain shares and growth over the state's previous registration row."""
    total = col("total_ev_count")
    prior = col("prior_year_total")
    return (
        registrations.withColumn("total_ev_count", col("bev_count") + col("phev_count"))
        .select("*", *ratios("bev_share", "phev_share"))
        .withColumn(
            "prior_year_total",
            previous_value(total, ["state_fips"], REGISTRATION_ORDER),
        )
        .withColumn("yoy_growth_pct", growth_pct(total, prior))
    )
