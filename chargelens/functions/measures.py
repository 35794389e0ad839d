"""Shared definitions of station measures and ratios, looked up by column name."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from chargelens.schemas import OPEN, PLANNED, UNAVAILABLE

PORT_TIERS = {
    "level1": "ev_level1_evse_num",
    "level2": "ev_level2_evse_num",
    "dcfast": "ev_dc_fast_num",
}


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_ratio(numerator: Column, divisor: Column, scale: float = 1) -> Column:
    """Return `numerator * scale / divisor` as a double, or null if the divisor is not positive."""
    return when(divisor > 0, numerator * float(scale) / divisor)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is not positive."""
    return safe_ratio(current - previous, previous, 100)


def has_status(*codes: str) -> Column:
    return col("status_code").isin(*codes)


def is_open() -> Column:
    return has_status(OPEN)


def is_operational() -> Column:
    """Return whether the station has been built, i.e. is open or temporarily unavailable."""
    return has_status(OPEN, UNAVAILABLE)


def ports(tier: str) -> Column:
    """Return a station's port count for a tier in `PORT_TIERS`. The feed uses null for zero."""
    return zero_if_null(PORT_TIERS[tier])


def all_ports() -> Column:
    return ports("level1") + ports("level2") + ports("dcfast")


def has_dcfast() -> Column:
    return ports("dcfast") > 0


_MEASURES: dict[str, Callable[[], Column]] = {
    "total_stations": lambda: count("*"),
    "stations_open": lambda: count_if(is_open()),
    "stations_planned": lambda: count_if(has_status(PLANNED)),
    "stations_temporary": lambda: count_if(has_status(UNAVAILABLE)),
    "stations_with_dcfast": lambda: count_if(has_dcfast()),
    "total_level1_ports": lambda: F.sum(ports("level1")),
    "total_level2_ports": lambda: F.sum(ports("level2")),
    "total_dcfast_ports": lambda: F.sum(ports("dcfast")),
    "total_ports": lambda: F.sum(all_ports()),
    "distinct_networks": lambda: count_distinct("ev_network"),
    "earliest_station_opened": lambda: F.min("open_date"),
    "latest_station_opened": lambda: F.max("open_date"),
}

# Numerator, divisor and scale of each ratio.
_RATIOS = {
    "bev_share": ("bev_count", "total_ev_count", 1),
    "phev_share": ("phev_count", "total_ev_count", 1),
    "stations_per_100k_pop": ("total_stations", "population", 100_000),
    "dcfast_ports_per_100k_pop": ("total_dcfast_ports", "population", 100_000),
    "total_ports_per_100k_pop": ("total_ports", "population", 100_000),
    "evs_per_1k_pop": ("total_ev_count", "population", 1_000),
    "evs_per_open_station": ("total_ev_count", "stations_open", 1),
    "ports_per_ev": ("total_ports", "total_ev_count", 1),
    "dcfast_penetration_pct": ("stations_with_dcfast", "total_stations", 100),
    "avg_l2_per_open_station": ("total_level2_ports", "stations_open", 1),
    "cumulative_stations_per_100k_pop": (
        "cumulative_stations",
        "population_latest",
        100_000,
    ),
    "evs_per_station": ("total_ev_count", "cumulative_stations", 1),
}


def measure(name: str) -> Column:
    """Return the named aggregate expression over station rows."""
    return _MEASURES[name]()


def measures(*names: str) -> list[Column]:
    return [measure(name).alias(name) for name in names]


def ratio(name: str) -> Column:
    """Return the named ratio expression over pre-aggregated columns."""
    numerator, divisor, scale = _RATIOS[name]
    return safe_ratio(col(numerator), col(divisor), scale)


def ratios(*names: str) -> list[Column]:
    return [ratio(name).alias(name) for name in names]


def sums(*names: str) -> list[Column]:
    """Sum each column under its own name, for rolling up measures. All-null groups yield null."""
    return [F.sum(name).alias(name) for name in names]
