"""Frequency and duration of temporary station outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lead,
    lit,
    product,
    struct,
    when,
)

from chargelens.functions.measures import (
    has_status,
    is_open,
    is_operational,
    safe_ratio,
)
from chargelens.functions.text import network_key
from chargelens.history.snapshots import (
    deduplicate_snapshots,
    runs,
    snapshot_dates,
    snapshot_window,
    with_adjacent_dates,
)
from chargelens.schemas import OPEN, UNAVAILABLE


def find_outage_periods(snapshots: DataFrame) -> DataFrame:
    """Return each continuous period a station was temporarily unavailable, with its outcome."""
    dates = snapshot_dates(snapshots)
    stations = deduplicate_snapshots(snapshots, ["status_code", "ev_network"])
    next_run = lead(struct("snapshot_date", "status_code")).over(snapshot_window("id"))
    ended_on = col("ended_on")
    outcome = (
        when(ended_on.isNull(), "ongoing")
        .when(~ended_on.eqNullSafe(col("successor.snapshot_date")), "removed")
        .when(col("successor.status_code") == OPEN, "reopened")
        .otherwise("other")
    )
    effective_end_date = coalesce(ended_on, lit(max(dates, default=None)))
    return (
        runs(with_adjacent_dates(stations, dates), ["id"], ["status_code"])
        .withColumn("successor", next_run)
        .filter(has_status(UNAVAILABLE))
        .select(
            "id",
            col("snapshot_date").alias("started_on"),
            ended_on,
            "ev_network",
            outcome.alias("ending"),
            datediff(effective_end_date, "snapshot_date").alias("duration_days"),
        )
    )


def compute_availability(snapshots: DataFrame) -> DataFrame:
    """Compute each network's open station-days as a percentage of its operational station-days.

    A status is assumed to hold until the next snapshot, so the last snapshot contributes no days.
    """
    stations = deduplicate_snapshots(snapshots, ["status_code", "ev_network"])
    days = datediff("next_date", "snapshot_date")
    station_days = F.sum(days)
    open_days = F.sum(when(is_open(), days).otherwise(0))
    return (
        with_adjacent_dates(stations, snapshot_dates(snapshots))
        .filter(is_operational() & days.isNotNull())
        .groupBy(network_key().alias("network_key"))
        .agg(
            station_days.alias("station_days"),
            (station_days - open_days).alias("unavailable_days"),
            safe_ratio(open_days, station_days, 100).alias("availability_pct"),
        )
    )


def recovery_curves(snapshots: DataFrame) -> DataFrame:
    """Estimate each network's share of outages still unresolved after a given number of days.

    The mean duration of completed outages is biased low, since the longest ones are still ongoing.
    This uses the Kaplan-Meier estimator: outages that did not end in reopening are right-censored
    at their observed duration. Outages in the first snapshot are excluded as their start is unknown.
    """
    (first_date,) = snapshots.agg(F.min("snapshot_date")).first()
    counts_by_duration = (
        find_outage_periods(snapshots)
        .filter(col("started_on") > first_date)
        .groupBy(network_key().alias("network_key"), "duration_days")
        .agg(
            count("*").alias("outages"),
            expr("count_if(ending = 'reopened') AS reopened"),
        )
    )
    # Window partitions stay small: a network has at most one row per day in the snapshot range.
    window = Window.partitionBy("network_key")
    at_risk = F.sum("outages").over(window.orderBy(desc("duration_days")))
    survival_factor = 1 - col("reopened") / col("at_risk")
    return (
        counts_by_duration.withColumn("at_risk", at_risk)
        .withColumn(
            "still_out_share",
            product(survival_factor).over(window.orderBy("duration_days")),
        )
        .drop("outages")
    )
