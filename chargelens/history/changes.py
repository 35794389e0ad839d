"""Change detection between consecutive snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
    year,
)

from chargelens.defaults import FIRST_YEAR
from chargelens.functions.measures import measures
from chargelens.functions.text import join_matching_names
from chargelens.history.snapshots import (
    deduplicate_snapshots,
    snapshot_dates,
    snapshot_window,
    cross_join_dates,
    with_adjacent_dates,
)
from chargelens.operators.joins import prefilter_by_keys
from chargelens.operators.series import (
    densify,
    previous_value,
    with_running_totals,
    explode_years,
)
from chargelens.plans.facts import in_yearly_series
from chargelens.plans.staging import with_state_keys
from chargelens.schemas import STATION_COLUMNS
from chargelens.storage.scratch import materialize

# Exclude the two audit dates, which can change even when the station does not.
COMPARED_COLUMNS = tuple(
    name
    for name in STATION_COLUMNS
    if name not in ("id", "updated_at", "date_last_confirmed")
)


def _find_changed_ids(snapshots: DataFrame, n_dates: int) -> DataFrame:
    """Find ids that change or are missing from a snapshot, comparing hashes, not full rows."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(*COMPARED_COLUMNS, *map(isnull, COMPARED_COLUMNS))
    has_changed = (F.min(row_hash) < F.max(row_hash)) | (
        count_distinct("snapshot_date") < n_dates
    )
    changed_ids = (
        snapshots.groupBy("id")
        .agg(has_changed.alias("is_unsteady"))
        .filter("is_unsteady")
    )
    return materialize(changed_ids.select("id"), "unsteady-ids")


def station_changes(snapshots: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed in each snapshot, with the changed columns."""
    snapshot_date, previous_date, next_date = map(
        col, ("snapshot_date", "previous_date", "next_date")
    )
    window = snapshot_window("id")
    dates = snapshot_dates(snapshots)
    candidates = prefilter_by_keys(
        snapshots, _find_changed_ids(snapshots, len(dates)), "id"
    )
    stations = with_adjacent_dates(
        deduplicate_snapshots(candidates, COMPARED_COLUMNS), dates
    )
    stations = stations.withColumns(
        {
            "before": lag(struct(*COMPARED_COLUMNS)).over(window),
            "was_there": lag(snapshot_date).over(window).eqNullSafe(previous_date),
            "stays": lead(snapshot_date).over(window).eqNullSafe(next_date),
        }
    )
    column_diff = join_matching_names(
        {
            name: ~col(name).eqNullSafe(col(f"before.{name}"))
            for name in COMPARED_COLUMNS
        }
    )
    changed_columns = col("changed_columns")

    def build_event(
        to_date: Column,
        from_date: Column,
        change_type: str,
        columns: Column | None = None,
    ) -> Column:
        return struct(
            to_date.alias("snapshot_date"),
            "id",
            from_date.alias("previous_date"),
            lit(change_type).alias("change_type"),
            lit(columns).cast("string").alias("changed_columns"),
        )

    events = array(
        when(~col("was_there"), build_event(snapshot_date, previous_date, "added")),
        when(
            changed_columns.isNotNull(),
            build_event(snapshot_date, previous_date, "changed", changed_columns),
        ),
        when(~col("stays"), build_event(next_date, snapshot_date, "removed")),
    )
    is_comparable = col("was_there") & previous_date.isNotNull()
    return (
        stations.withColumn("changed_columns", when(is_comparable, column_diff))
        .select(inline(events))
        .dropna(subset="change_type")
    )


def state_station_counts(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Count stations per state and snapshot, with gains and losses since the previous snapshot."""
    dates = snapshot_dates(snapshots)
    stations = with_state_keys(
        deduplicate_snapshots(snapshots, ["state", "status_code"]), states
    )

    def build_date_state_key(date_col: str) -> Column:
        return struct(col(date_col).alias("day"), "state_fips")

    last_seen = lag(build_date_state_key("snapshot_date")).over(snapshot_window("id"))
    was_in_same_state = last_seen.eqNullSafe(build_date_state_key("previous_date"))
    counts = (
        with_adjacent_dates(stations, dates)
        .withColumn("arrived", ~was_in_same_state)
        .groupBy("state_fips", "snapshot_date")
        .agg(
            *measures("total_stations", "stations_open"),
            count_if("arrived").alias("gained"),
        )
    )
    spine = cross_join_dates(states.select("state_fips"), dates)
    previous_total = previous_value("total_stations", ["state_fips"], ["snapshot_date"])
    return densify(counts, spine, spine.columns).withColumns(
        {
            "gained": when(previous_total.isNotNull(), col("gained")),
            "lost": previous_total + col("gained") - col("total_stations"),
        }
    )


def restated_series(snapshots: DataFrame, states: DataFrame, as_of: date) -> DataFrame:
    """Return the cumulative counts per state and year that differ from the previous snapshot."""
    keys = ["snapshot_date", "state_fips", "vintage_year"]
    openings = (
        with_state_keys(snapshots.filter(in_yearly_series(as_of)), states)
        .withColumn("vintage_year", year("open_date"))
        .groupBy(*keys)
        .agg(count("*").alias("new_stations"))
    )
    state_years = explode_years(
        states.select("state_fips"), "vintage_year", FIRST_YEAR, as_of.year
    )
    series = with_running_totals(
        densify(
            openings, cross_join_dates(state_years, snapshot_dates(snapshots)), keys
        ),
        ["state_fips", "snapshot_date"],
        "vintage_year",
        {"cumulative_stations": "new_stations"},
    )
    previous_total = previous_value(
        "cumulative_stations", state_years.columns, ["snapshot_date"]
    )
    return (
        series.select(
            *keys, "cumulative_stations", previous_total.alias("previous_stations")
        )
        .withColumn(
            "restated_by", col("cumulative_stations") - col("previous_stations")
        )
        .filter(col("restated_by") != 0)
    )
