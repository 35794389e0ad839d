"""Data quality checks for each of the eleven models."""

from chargelens.functions.measures import PORT_TIERS
from chargelens.quality.checks import (
    Check,
    accepted_values,
    expression,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from chargelens.schemas import CENSUS_REGIONS, STATE_KEYS, STATUS_CODES


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _non_negative_checks(*columns: str) -> list[Check]:
    return [expression(column, ">= 0") for column in columns]


def _tier_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{tier}_ports" for tier in PORT_TIERS]


def _tier_sum_check(column: str, prefix: str) -> Check:
    return expression(column, "= " + " + ".join(_tier_columns(prefix)))


_KNOWN_STATE = relationship("state_fips", "dim_states", "state_fips")
_KNOWN_REGION = accepted_values("census_region", CENSUS_REGIONS)
_UNIQUE_STATE_KEYS = [unique(key) for key in STATE_KEYS]
_HAS_STATIONS = expression("total_stations", "> 0")
_DCFAST_WITHIN_TOTAL = expression("stations_with_dcfast", "<= total_stations")
_PORTS_EQUAL_TIER_SUM = _tier_sum_check("total_ports", "total")
_PENETRATION_IN_RANGE = expression(
    "dcfast_penetration_pct",
    "BETWEEN 0 AND 100",
    where="dcfast_penetration_pct IS NOT NULL",
)
_SERIES_IS_CONSISTENT = [
    expression("new_stations", ">= 0"),
    expression("cumulative_stations", ">= new_stations"),
    _tier_sum_check("new_total_ports", "new"),
    _tier_sum_check("cumulative_total_ports", "cumulative"),
]
_SUMMARY_TOTAL_COLUMNS = (
    "total_stations",
    "stations_open",
    "stations_with_dcfast",
    "total_ports",
)

SUITE: dict[str, list[Check]] = {
    "stg_stations": [
        *_not_null_checks(
            "station_id",
            "updated_at",
            "latitude",
            "longitude",
            "state_abbr",
            "status_code",
        ),
        unique("station_id"),
        accepted_values("status_code", STATUS_CODES),
    ],
    "stg_population": [
        *_not_null_checks("state_fips", "state_name", "population", "acs_year"),
        unique("state_fips"),
        expression("population", "> 0"),
    ],
    "stg_registrations": [
        *_not_null_checks("state_name", "registration_year", "bev_count", "phev_count"),
        unique_combination("state_name", "registration_year"),
        *_non_negative_checks("bev_count", "phev_count"),
    ],
    "fct_stations_by_state": [
        *_not_null_checks(
            *STATE_KEYS, *_SUMMARY_TOTAL_COLUMNS, *_tier_columns("total")
        ),
        *_not_null_checks(
            "stations_planned", "stations_temporary", "distinct_networks"
        ),
        *_UNIQUE_STATE_KEYS,
        _KNOWN_STATE,
        _HAS_STATIONS,
        _DCFAST_WITHIN_TOTAL,
        _PORTS_EQUAL_TIER_SUM,
        *_non_negative_checks("stations_with_dcfast", *_tier_columns("total")),
    ],
    "fct_stations_by_city": [
        *_not_null_checks(*STATE_KEYS, "city", *_SUMMARY_TOTAL_COLUMNS),
        unique_combination("state_fips", "city"),
        _KNOWN_STATE,
        _HAS_STATIONS,
        _DCFAST_WITHIN_TOTAL,
        _PORTS_EQUAL_TIER_SUM,
    ],
    "fct_stations_by_state_year": [
        *_not_null_checks(*STATE_KEYS, "vintage_year"),
        *_not_null_checks("new_stations", *_tier_columns("new"), "new_total_ports"),
        *_not_null_checks(
            "cumulative_stations",
            *_tier_columns("cumulative"),
            "cumulative_total_ports",
        ),
        unique_combination("state_fips", "vintage_year"),
        _KNOWN_STATE,
        *_SERIES_IS_CONSISTENT,
        *_non_negative_checks(*_tier_columns("new")),
    ],
    "fct_ev_adoption_by_state_year": [
        *_not_null_checks(
            *STATE_KEYS,
            "registration_year",
            "bev_count",
            "phev_count",
            "total_ev_count",
        ),
        unique_combination("state_fips", "registration_year"),
        _KNOWN_STATE,
        *_non_negative_checks("bev_count", "phev_count"),
        expression("total_ev_count", "= bev_count + phev_count"),
        expression("bev_share", "BETWEEN 0 AND 1"),
        expression("phev_share", "BETWEEN 0 AND 1"),
    ],
    "mart_state_ev_overview": [
        *_not_null_checks(*STATE_KEYS, "census_region", *_SUMMARY_TOTAL_COLUMNS),
        *_UNIQUE_STATE_KEYS,
        _KNOWN_STATE,
        _KNOWN_REGION,
        _HAS_STATIONS,
        _DCFAST_WITHIN_TOTAL,
        _PORTS_EQUAL_TIER_SUM,
        _PENETRATION_IN_RANGE,
        expression("bev_share", "BETWEEN 0 AND 1", where="bev_share IS NOT NULL"),
    ],
    "mart_ev_growth_trends": [
        *_not_null_checks(*STATE_KEYS, "year", "new_stations", "new_total_ports"),
        *_not_null_checks("cumulative_stations", "cumulative_total_ports"),
        unique_combination("state_fips", "year"),
        _KNOWN_STATE,
        *_SERIES_IS_CONSISTENT,
    ],
    "mart_stations_by_region": [
        *_not_null_checks(
            "census_region", "state_count", "total_stations", "stations_with_dcfast"
        ),
        unique("census_region"),
        _KNOWN_REGION,
        expression("state_count", "> 0"),
        _DCFAST_WITHIN_TOTAL,
        _PENETRATION_IN_RANGE,
    ],
    "mart_top_cities": [
        *_not_null_checks(
            "state_fips", "city", "total_stations", "national_rank", "state_rank"
        ),
        unique("national_rank"),
        unique_combination("state_fips", "city"),
        _KNOWN_STATE,
        _HAS_STATIONS,
    ],
}
