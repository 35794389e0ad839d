"""Audit queries for station check failures and for rows that the models filter out."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from chargelens.defaults import FIRST_YEAR
from chargelens.functions.measures import PORT_TIERS, is_operational, measures
from chargelens.operators.hot_keys import split_hot_keys
from chargelens.operators.joins import broadcast_if_small, union_all
from chargelens.plans import staging
from chargelens.plans.facts import has_city
from chargelens.quality.checks import (
    RowCheck,
    accepted_values,
    expression,
    not_null,
    unique,
)
from chargelens.schemas import OPEN, PUBLIC_ACCESS, STATION_COLUMNS, STATUS_CODES
from chargelens.storage.scratch import materialize

REQUIRED_COLUMNS = ("updated_at", "latitude", "longitude", "status_code")
ACCEPTED_VALUES = {"status_code": STATUS_CODES, "access_code": (PUBLIC_ACCESS,)}
ADDRESS_KEY = ("state_abbr", "city", "street_address", "ev_network")


def station_rules(as_of: date) -> dict[str, RowCheck]:
    """Return the station validation rules, keyed by the name used to report violations."""
    return {
        **{
            f"{tier}_sign": expression(column, ">= 0")
            for tier, column in PORT_TIERS.items()
        },
        "latitude_range": expression("latitude", "BETWEEN -90 AND 90"),
        "longitude_range": expression("longitude", "BETWEEN -180 AND 180"),
        "opened_by_as_of": expression(
            "open_date", f"<= DATE '{as_of}'", where=f"status_code = '{OPEN}'"
        ),
    }


def explode_failed_checks(
    df: DataFrame, checks: Mapping[str, RowCheck], name_col: str
) -> DataFrame:
    """Emit each row once per failed check, with the check name in `name_col`, in a single scan."""
    fails_any = " OR ".join(check.failure for check in checks.values())
    names = array(*(when(expr(check.failure), name) for name, check in checks.items()))
    return (
        df.filter(fails_any)
        .withColumn(name_col, explode(names))
        .dropna(subset=name_col)
    )


def null_values(stations: DataFrame) -> DataFrame:
    """Return one row for each null value in a required station column."""
    checks = {column: not_null(column) for column in REQUIRED_COLUMNS}
    violations = explode_failed_checks(stations, checks, "column_name")
    return violations.select("station_id", "state_abbr", "column_name")


def find_rule_violations(stations: DataFrame, as_of: date) -> DataFrame:
    """Return one row per station row and violated rule in `station_rules`."""
    violations = explode_failed_checks(stations, station_rules(as_of), "rule_name")
    return violations.select("station_id", "rule_name")


def find_unaccepted_values(stations: DataFrame) -> DataFrame:
    """Count the rows for each raw value that is not among its column's accepted values."""
    checks = {
        column: accepted_values(column, values)
        for column, values in ACCEPTED_VALUES.items()
    }
    value = coalesce(*(when(col("column_name") == name, col(name)) for name in checks))
    return (
        explode_failed_checks(stations, checks, "column_name")
        .groupBy("column_name", value.alias("bad_value"))
        .agg(_row_count())
    )


def repeated_ids(raw_stations: DataFrame, states: DataFrame) -> DataFrame:
    """Return duplicate staged ids with their row count and number of distinct raw rows.

    Duplicate ids are found first, so only their few rows are compared across all columns.
    """
    staged = staging.STATIONS.join(raw_stations, states, "left_semi")
    duplicate_ids = materialize(
        unique("id").violations(staged, {}).select("id"), "repeated-ids"
    )
    versions = (
        staged.join(broadcast_if_small(duplicate_ids), "id", "left_semi")
        .groupBy(struct(*STATION_COLUMNS).alias("version"))
        .agg(_row_count())
    )
    return versions.groupBy(col("version.id").alias("station_id")).agg(
        F.sum("row_count").alias("row_count"), count("*").alias("distinct_versions")
    )


def find_duplicate_addresses(stations: DataFrame) -> DataFrame:
    """Return addresses listed more than once by the same network.

    A distinct count shuffles twice, first to distribute an address's ids across tasks. Only hot
    keys need that extra shuffle, so the remaining addresses are shuffled once.
    """
    regular_rows, hot_rows = split_hot_keys(stations, ADDRESS_KEY)
    hot_addresses = (
        hot_rows.groupBy(*ADDRESS_KEY)
        .agg(
            _row_count(),
            count_distinct("station_id").alias("station_ids"),
            F.min("station_id").alias("first_station_id"),
        )
        .filter(col("row_count") > 1)
    )
    return _find_duplicates_single_shuffle(regular_rows).unionByName(hot_addresses)


def _find_duplicates_single_shuffle(stations: DataFrame) -> DataFrame:
    """Find duplicate addresses, counting distinct ids as id changes within a sorted window."""
    id_window = Window.partitionBy(*ADDRESS_KEY).orderBy("station_id")
    address_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null ids sort first, so they never count as a change.
    is_new_id = ~col("station_id").eqNullSafe(lag("station_id").over(id_window))
    helper_cols = {
        "position": row_number().over(id_window),
        "is_new_id": is_new_id,
        "row_count": count("*").over(address_window),
    }
    aggregate_cols = {
        "station_ids": count_if("is_new_id").over(address_window),
        "first_station_id": F.min("station_id").over(address_window),
    }
    return (
        stations.withColumns(helper_cols)
        .filter("row_count > 1")
        .withColumns(aggregate_cols)
        .filter("position = 1")
        .select(*ADDRESS_KEY, "row_count", *aggregate_cols)
    )


def find_unmatched_state_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that staging drops for each raw state key with no match in `dim_states`."""
    return union_all(
        view.join(sources[view.source], sources["dim_states"], "left_anti")
        .dropna(subset=view.raw_key)
        .groupBy(lit(view.source).alias("source"), col(view.raw_key).alias("raw_key"))
        .agg(_row_count())
        for view in staging.VIEWS.values()
    )


def reconcile_layers(stations: DataFrame, as_of: date) -> DataFrame:
    """Count each state's stations in the city fact and yearly series, and exclusions by reason."""
    year = F.year("open_date")
    operational = is_operational().eqNullSafe(True)
    conditions = {
        "in_city_fact": has_city(),
        "without_city": ~has_city().eqNullSafe(True),
        "not_operational": ~operational,
        "undated": operational & year.isNull(),
        "before_series": operational & (year < FIRST_YEAR),
        "after_series": operational & (year > as_of.year),
        "in_series": operational & year.between(FIRST_YEAR, as_of.year),
    }
    return stations.groupBy("state_fips").agg(
        *measures("total_stations"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def _row_count() -> Column:
    return count("*").alias("row_count")
