"""Entry points that run each report on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.defaults import AS_OF
from chargelens.plans.models import Models
from chargelens.reports import cities, city_aliases, equipment, prices, states, trends


def _model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Models.of_folder(spark, folder)[name]


def _load_supply_and_demand(spark: SparkSession, folder: str) -> DataFrame:
    models = Models.of_folder(spark, folder)
    return states.supply_and_demand(
        models["stg_stations"], models["fct_ev_adoption_by_state_year"]
    )


def top_cities_national(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 cities with the most stations nationwide."""
    return cities.top_nationwide(_model(spark, folder, "fct_stations_by_city"))


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 cities with the most stations in each state."""
    return cities.top_per_state(_model(spark, folder, "fct_stations_by_city"))


def cities_without_fast_charging(spark: SparkSession, folder: str) -> DataFrame:
    """Return cities with open stations but no open DC fast station, and how many are planned."""
    return cities.without_fast_charging(_model(spark, folder, "stg_stations"))


def coverage_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations and ports by state and normalized five-digit ZIP code."""
    return cities.by_zip(_model(spark, folder, "stg_stations"))


def port_mix_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up port tiers and DC fast penetration at city, state, region and national level."""
    models = Models.of_folder(spark, folder)
    return cities.port_mix(models["stg_stations"], models["dim_states"])


def city_alias_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each city name, including variants and misspellings, to its canonical name."""
    return city_aliases.resolve_aliases(_model(spark, folder, "stg_stations"))


def national_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return national supply and demand KPIs, with and without the territory."""
    return states.national_totals(_model(spark, folder, "mart_state_ev_overview"))


def underserved_states(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by EVs per open station and compute each state's station shortfall."""
    return states.rank_shortfalls(_load_supply_and_demand(spark, folder))


def supply_demand_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress open stations on registered EVs to find states with fewer stations than expected."""
    return states.fit_supply_to_demand(_load_supply_and_demand(spark, folder))


def new_station_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate 10% more stations greedily, assigning each to the most underserved state."""
    return states.allocate_stations(_load_supply_and_demand(spark, folder))


def planned_buildout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's planned stations by due date and their effect on EVs per station."""
    models = Models.of_folder(spark, folder)
    adoption = models["fct_ev_adoption_by_state_year"]
    return states.planned_buildout(models["stg_stations"], adoption, AS_OF)


def region_growth_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cumulative stations with registered EVs by region and year."""
    models = Models.of_folder(spark, folder)
    return trends.by_region(
        models["fct_stations_by_state_year"],
        models["stg_registrations"],
        models["dim_states"],
    )


def city_growth_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled yearly series of cumulative stations, growth and rank per city."""
    return trends.by_city(_model(spark, folder, "stg_stations"), AS_OF)


def monthly_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled monthly series of new and cumulative stations per state."""
    models = Models.of_folder(spark, folder)
    return trends.by_month(models["stg_stations"], models["dim_states"], AS_OF)


def network_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each charging network's stations, ports, share and rank by state."""
    return equipment.network_shares(_model(spark, folder, "stg_stations"))


def network_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network market concentration of each state's open stations."""
    return equipment.concentration(_model(spark, folder, "stg_stations"))


def connector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stations that offer each connector type, by state."""
    return equipment.connector_coverage(_model(spark, folder, "stg_stations"))


def price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare energy, time, idle and session prices from the pricing text by state and network."""
    return prices.compare_prices(_model(spark, folder, "stg_stations"))
