"""Data freshness checks per source and per charging network."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from chargelens.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    from_utc_ntz,
)
from chargelens.functions.measures import measures


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age limits that trigger a warning or error when strictly exceeded. A null age is an error."""

    warn: timedelta
    error: timedelta

    def is_stale(self, age_seconds: Column) -> Column:
        return age_seconds.isNull() | (age_seconds > self.error.total_seconds())

    def grade(self, age_seconds: Column) -> Column:
        return (
            when(self.is_stale(age_seconds), "error")
            .when(age_seconds > self.warn.total_seconds(), "warn")
            .otherwise("pass")
        )


STATION_THRESHOLDS = FreshnessThresholds(
    warn=timedelta(days=2), error=timedelta(days=7)
)
POPULATION_THRESHOLDS = FreshnessThresholds(
    warn=timedelta(days=400), error=timedelta(days=730)
)


def freshness(
    source: str,
    df: DataFrame,
    ts: Column,
    thresholds: FreshnessThresholds,
    checked_at: datetime,
) -> DataFrame:
    """Return one row with a source's latest timestamp, age in whole seconds and status."""
    age = seconds_between(col("newest_at"), lit(checked_at))
    return df.agg(F.max(ts).alias("newest_at")).select(
        lit(source).alias("source"),
        "newest_at",
        age.alias("age_seconds"),
        thresholds.grade(age).alias("status"),
    )


def source_freshness(
    stations: DataFrame, population: DataFrame, checked_at: datetime
) -> DataFrame:
    """Check station freshness by latest update time and population freshness by last load time."""
    loaded_at = from_utc_ntz(col("loaded_at"))
    return freshness(
        "stations", stations, col("updated_at"), STATION_THRESHOLDS, checked_at
    ).union(
        freshness(
            "state_population", population, loaded_at, POPULATION_THRESHOLDS, checked_at
        )
    )


def network_freshness(stations: DataFrame, checked_at: datetime) -> DataFrame:
    """Check freshness per state and network, since one active network can mask stale ones."""

    def compute_age_seconds(ts_col: str) -> Column:
        return micros_between(col(ts_col), lit(checked_at)) / MICROS_PER_SECOND

    return (
        stations.groupBy("state_fips", "ev_network")
        .agg(
            *measures("total_stations"),
            count_if(
                STATION_THRESHOLDS.is_stale(compute_age_seconds("updated_at"))
            ).alias("stale_stations"),
            F.max("updated_at").alias("newest_at"),
        )
        .withColumn(
            "status", STATION_THRESHOLDS.grade(compute_age_seconds("newest_at"))
        )
    )
