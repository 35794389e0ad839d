"""Supply and demand reports: national totals, underserved states and new station allocation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    count_if,
    desc,
    exp,
    explode,
    first,
    greatest,
    inline,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
)

from chargelens.functions.exact import fraction_sort_key, ceil_div, to_wide_decimal
from chargelens.functions.measures import (
    has_status,
    is_open,
    measures,
    ratios,
    safe_ratio,
)
from chargelens.plans.marts import latest_adoption
from chargelens.schemas import OPEN, PLANNED, TERRITORY

OPEN_STATIONS_PER_NEW_STATION = 10


def _over_all_states(aggregate: Column) -> Column:
    """Apply `aggregate` over an unpartitioned window, safe here as inputs have a row per state."""
    return aggregate.over(Window.partitionBy())


def national_totals(overview: DataFrame) -> DataFrame:
    """Aggregate the state overview into national and mainland totals."""
    sum_cols = (
        "total_stations",
        "stations_open",
        "stations_with_dcfast",
        "total_ports",
    )
    sum_cols += ("total_ev_count", "population")
    scopes = {"all": lit(True), "mainland": col("census_region") != TERRITORY}
    per_scope = [
        struct(
            lit(scope).alias("scope"),
            count_if(in_scope).alias("state_count"),
            *(F.sum(when(in_scope, col(name))).alias(name) for name in sum_cols),
        )
        for scope, in_scope in scopes.items()
    ]
    totals = overview.agg(array(*per_scope).alias("scopes")).select(inline("scopes"))
    return totals.select(
        "*",
        *ratios(
            "stations_per_100k_pop", "evs_per_open_station", "dcfast_penetration_pct"
        ),
    )


def supply_and_demand(stations: DataFrame, adoption: DataFrame) -> DataFrame:
    """Return open station counts, possibly zero, for states whose latest EV count is positive."""
    supply = (
        stations.filter(is_open()).groupBy("state_fips").agg(*measures("stations_open"))
    )
    return (
        latest_adoption(adoption)
        .filter(col("total_ev_count") > 0)
        .join(supply, "state_fips", "left")
        .fillna(0, "stations_open")
        .select("state_fips", "stations_open", "total_ev_count")
    )


def planned_buildout(
    stations: DataFrame, adoption: DataFrame, as_of: date
) -> DataFrame:
    """Bucket each state's planned stations by due date and project EVs per station once all open.

    A planned station is overdue if its opening date is on or before `as_of`.
    """
    open_date = col("open_date")
    one_year_later = add_months(lit(as_of), 12)
    due_buckets = {
        "overdue": open_date <= as_of,
        "due_in_12_months": (open_date > as_of) & (open_date <= one_year_later),
        "due_later": open_date > one_year_later,
        "undated": open_date.isNull(),
    }
    supply = (
        stations.filter(has_status(OPEN, PLANNED))
        .groupBy("state_fips")
        .agg(
            *measures("stations_open", "stations_planned"),
            *(
                count_if(has_status(PLANNED) & condition).alias(name)
                for name, condition in due_buckets.items()
            ),
        )
    )
    demand = latest_adoption(adoption).select("state_fips", "total_ev_count")
    projected_stations = col("stations_open") + col("stations_planned")
    return supply.join(demand, "state_fips", "left").select(
        "*",
        *ratios("evs_per_open_station"),
        safe_ratio(col("total_ev_count"), projected_stations).alias(
            "evs_per_station_when_built"
        ),
    )


def rank_shortfalls(supply_demand: DataFrame) -> DataFrame:
    """Rank states by EVs per open station and compute shortfalls against the national ratio."""
    stations = col("stations_open")
    evs = col("total_ev_count")
    target_stations = ceil_div(
        to_wide_decimal(evs) * _over_all_states(F.sum(stations)),
        _over_all_states(F.sum(to_wide_decimal(evs))),
    )
    rank_window = Window.orderBy(desc("evs_per_open_station"), "state_fips")
    return (
        supply_demand.filter(stations > 0)
        .select("*", *ratios("evs_per_open_station"))
        .withColumn("gap_rank", row_number().over(rank_window))
        .withColumn("station_shortfall", greatest(target_stations - stations, lit(0)))
    )


def fit_supply_to_demand(supply_demand: DataFrame) -> DataFrame:
    """Fit a log-log regression of open stations on EVs across states.

    A `supply_ratio` below 1 means that a state has fewer stations than the fit predicts.
    """
    log_stations = ln("stations_open")
    log_evs = ln("total_ev_count")
    has_variance = _over_all_states(F.min(log_evs)) < _over_all_states(F.max(log_evs))
    slope = when(has_variance, _over_all_states(regr_slope(log_stations, log_evs)))
    intercept = _over_all_states(regr_intercept(log_stations, log_evs))
    return (
        supply_demand.filter(col("stations_open") > 0)
        .withColumns(
            {"elasticity": slope, "expected_stations": exp(intercept + slope * log_evs)}
        )
        .withColumn("supply_ratio", col("stations_open") / col("expected_stations"))
    )


def allocate_stations(
    supply_demand: DataFrame, stations_per_new: int = OPEN_STATIONS_PER_NEW_STATION
) -> DataFrame:
    """Allocate new stations greedily, assigning each to the state with the most EVs per station.

    The budget is one new station per `stations_per_new` open ones, so it grows with the data and
    iterating over it would not scale. The greedy algorithm amounts to water-filling: it raises the
    most underserved states to a common level of stations per EV, which has a closed form. Filling
    every state to just above that level exceeds the budget by a few stations, so those that the
    greedy algorithm would assign last are removed. Ratios are compared as exact fractions, and the
    smaller state code wins ties.
    """
    stations = col("stations_open")
    evs = col("total_ev_count")
    budget = col("budget")
    provisional = col("offered")
    excess = col("excess")
    supply_window = Window.orderBy(stations / evs)
    # Stations per EV reached if only this state and the more underserved ones share the budget.
    pooled_stations = budget + F.sum(stations).over(supply_window)
    candidate_level = pooled_stations / F.sum(evs * 1.0).over(supply_window)
    upper_bound = ceil(_over_all_states(F.min("level")) * evs) + 1
    provisional_allocations = (
        supply_demand.withColumn(
            "budget", ceil_div(_over_all_states(F.sum(stations)), lit(stations_per_new))
        )
        .withColumn("level", candidate_level)
        .withColumn("offered", greatest(upper_bound - stations, lit(1)))
        .withColumn("excess", _over_all_states(F.sum(provisional)) - budget)
    )
    # A state's station count just before each of its last provisional stations is assigned.
    prior_counts = sequence(
        stations + greatest(provisional - excess, lit(0)), stations + provisional - 1
    )
    removal_window = Window.orderBy(
        fraction_sort_key(col("held"), evs).desc(), desc("state_fips")
    )
    return (
        provisional_allocations.withColumn("held", explode(prior_counts))
        .withColumn("taken_back", row_number().over(removal_window) <= excess)
        .groupBy(*supply_demand.columns)
        .agg((first(provisional) - count_if("taken_back")).alias("allocated"))
        .withColumn(
            "evs_per_station_after", safe_ratio(evs, stations + col("allocated"))
        )
    )
