"""Gap-filled station time series by region, city and month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from chargelens.defaults import FIRST_YEAR
from chargelens.functions.measures import (
    is_operational,
    measure,
    ratios,
    safe_ratio,
    sums,
)
from chargelens.operators.latest import greatest_per_key
from chargelens.operators.ranking import with_ranks
from chargelens.operators.series import (
    densify,
    month_start,
    explode_months,
    with_running_totals,
)
from chargelens.plans.facts import filter_stations_with_city, in_yearly_series
from chargelens.plans.staging import with_region


def _with_growth(series: DataFrame) -> DataFrame:
    new_stations = col("new_stations")
    growth = safe_ratio(new_stations, col("cumulative_stations") - new_stations, 100)
    return series.withColumn("stations_yoy_growth_pct", growth)


def by_region(
    by_year: DataFrame, registrations: DataFrame, states: DataFrame
) -> DataFrame:
    """Compare cumulative stations with registered EVs by region and year.

    EV totals include only the states that reported registrations for that year.
    """
    join_keys = ["state_fips", "year"]
    yearly_registrations = registrations.withColumnRenamed("registration_year", "year")
    demand = greatest_per_key(
        yearly_registrations, join_keys, ["bev_count", "phev_count"]
    ).selectExpr(*join_keys, "bev_count + phev_count AS total_ev_count")
    totals = (
        with_region(by_year.withColumnRenamed("vintage_year", "year"), states)
        .join(demand, join_keys, "left")
        .groupBy("census_region", "year")
        .agg(
            *sums("new_stations", "cumulative_stations"),
            count("total_ev_count").alias("ev_states"),
            *sums("total_ev_count"),
        )
    )
    return _with_growth(totals.select("*", *ratios("evs_per_station")))


def by_city(stations: DataFrame, as_of: date) -> DataFrame:
    """Return each city's yearly cumulative stations, growth and state rank since first opening."""
    city_keys = ["state_fips", "city_key"]
    openings = (
        filter_stations_with_city(stations.filter(in_yearly_series(as_of)))
        .groupBy(*city_keys, year("open_date").alias("opened_in"))
        .agg(count("*").alias("opened"))
    )
    # Forward-fill each year with openings until the city's next opening.
    next_opening = lead("opened_in").over(
        Window.partitionBy(*city_keys).orderBy("opened_in")
    )
    new_stations = when(col("year") == col("opened_in"), col("opened")).otherwise(0)
    series = (
        with_running_totals(
            openings, city_keys, "opened_in", {"cumulative_stations": "opened"}
        )
        .withColumn("quiet_until", coalesce(next_opening - 1, lit(as_of.year)))
        .withColumn("year", explode(sequence("opened_in", "quiet_until")))
        .select(
            *city_keys,
            "year",
            new_stations.alias("new_stations"),
            "cumulative_stations",
        )
    )
    return with_ranks(
        _with_growth(series),
        [desc("cumulative_stations"), "city_key"],
        {"state_rank": ["state_fips", "year"]},
    )


def by_month(stations: DataFrame, states: DataFrame, as_of: date) -> DataFrame:
    """Return each state's new and cumulative stations for every complete month before `as_of`."""
    start_date = date(FIRST_YEAR, 1, 1)
    open_date = col("open_date")
    openings = (
        stations.filter(
            is_operational()
            & (open_date >= start_date)
            & (open_date < month_start(as_of))
        )
        .groupBy("state_fips", trunc(open_date, "month").alias("month_start"))
        .agg(
            count("*").alias("new_stations"),
            measure("total_ports").alias("new_total_ports"),
        )
    )
    date_spine = explode_months(
        states.select("state_fips"), "month_start", start_date, month_start(as_of, -1)
    )
    series = with_running_totals(
        densify(openings, date_spine, date_spine.columns),
        ["state_fips"],
        "month_start",
        {"cumulative_stations": "new_stations"},
    )
    trailing_window = (
        Window.partitionBy("state_fips").orderBy("month_start").rowsBetween(-11, 0)
    )
    return series.withColumn(
        "trailing_12m_stations", F.sum("new_stations").over(trailing_window)
    )
