"""The analytics layer: marts comparing charging supply with EV demand, built from the facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc

from chargelens.functions.measures import growth_pct, ratios, sums
from chargelens.operators.latest import greatest_per_key
from chargelens.operators.ranking import with_ranks
from chargelens.operators.series import previous_value
from chargelens.plans.facts import PORT_TOTALS, REGISTRATION_ORDER
from chargelens.plans.staging import with_region
from chargelens.schemas import STATE_KEYS

_EV_COUNT_COLUMNS = ("bev_count", "phev_count", "total_ev_count")


def city_order() -> list[Column]:
    """Return the city sort order: station count descending, with name and state as tiebreakers."""
    return [desc("total_stations"), asc("city"), asc("state_fips")]


def latest_adoption(adoption: DataFrame) -> DataFrame:
    """Return the latest adoption row for each state. The latest year may vary by state."""
    # Tiebreaker: the last of several duplicate registrations has a prior total equal to its own.
    follows_duplicate = col("prior_year_total").eqNullSafe(col("total_ev_count"))
    return greatest_per_key(
        adoption.withColumn("follows_copy", follows_duplicate),
        ["state_fips"],
        [*REGISTRATION_ORDER, "follows_copy"],
    ).drop("follows_copy")


def latest_population(population: DataFrame) -> DataFrame:
    """Return each state's latest population, taking the largest if that year is duplicated."""
    counts = population.selectExpr(
        "state_fips", "acs_year AS population_year", "population"
    )
    return greatest_per_key(counts, ["state_fips"], ["population_year", "population"])


def state_ev_overview(
    by_state: DataFrame, adoption: DataFrame, population: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each state that has a station to its latest EV count and population."""
    supply = with_region(by_state, states).select(
        *STATE_KEYS,
        "census_region",
        *by_state.drop(*STATE_KEYS, "stations_temporary").columns,
    )
    demand = latest_adoption(adoption).selectExpr(
        "state_fips",
        "registration_year AS ev_data_year",
        *_EV_COUNT_COLUMNS,
        "bev_share",
        "phev_share",
        "yoy_growth_pct AS ev_yoy_growth_pct",
    )
    return (
        supply.join(demand, "state_fips", "left")
        .join(latest_population(population), "state_fips", "left")
        .select(
            "*",
            *ratios("stations_per_100k_pop", "dcfast_ports_per_100k_pop"),
            *ratios("total_ports_per_100k_pop", "evs_per_1k_pop"),
            *ratios("evs_per_open_station", "ports_per_ev"),
            *ratios("dcfast_penetration_pct", "avg_l2_per_open_station"),
        )
    )


def ev_growth_trends(
    by_year: DataFrame, adoption: DataFrame, population: DataFrame
) -> DataFrame:
    """Join the yearly station series to same-year EV counts and each state's latest population."""
    series = by_year.withColumnRenamed("vintage_year", "year")
    demand = adoption.selectExpr(
        "state_fips",
        "registration_year AS year",
        *_EV_COUNT_COLUMNS,
        "yoy_growth_pct AS ev_yoy_growth_pct",
    )
    latest_pop = latest_population(population).withColumnRenamed(
        "population", "population_latest"
    )
    running_total = col("cumulative_stations")
    prior_total_col = "prior_year_cumulative_stations"
    # Compute the prior total before the join, which fans out years with duplicate registrations.
    return (
        series.withColumn(
            prior_total_col, previous_value(running_total, ["state_fips"], ["year"])
        )
        .join(latest_pop, "state_fips", "left")
        .join(demand, ["state_fips", "year"], "left")
        .select(
            *series.columns,
            *_EV_COUNT_COLUMNS,
            "ev_yoy_growth_pct",
            "population_latest",
            "population_year",
            *ratios("cumulative_stations_per_100k_pop", "evs_per_station"),
            prior_total_col,
            growth_pct(running_total, col(prior_total_col)).alias(
                "stations_yoy_growth_pct"
            ),
        )
    )


def stations_by_region(overview: DataFrame) -> DataFrame:
    """Roll up the state overview by region. Ratios use regional sums, not means of state ratios."""
    totals = overview.groupBy("census_region").agg(
        count("*").alias("state_count"),
        *sums("total_stations", "stations_open", "stations_with_dcfast", *PORT_TOTALS),
        *sums("total_ev_count", "bev_count", "phev_count", "population"),
    )
    return totals.select(
        "*",
        *ratios("stations_per_100k_pop", "evs_per_1k_pop"),
        *ratios("evs_per_open_station", "dcfast_penetration_pct"),
    )


def ranked_cities(by_city: DataFrame) -> DataFrame:
    """Rank every city nationally and within its state."""
    return with_ranks(
        by_city.drop("total_level1_ports"),
        city_order(),
        {"national_rank": [], "state_rank": ["state_fips"]},
    )
