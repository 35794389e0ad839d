"""Helpers for snapshot dates and runs of consecutive snapshots.

Rows are first deduplicated by key and date, so window partitions in this package hold at most
one row per snapshot, regardless of key skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lag, lead, lit, struct, when

from chargelens.frames import create_small_dataframe
from chargelens.operators.hot_keys import split_hot_keys
from chargelens.operators.joins import broadcast_if_small
from chargelens.operators.latest import greatest_per_key
from chargelens.schemas import STATION_COLUMNS
from chargelens.storage.tables import Table

WATERMARK_KEY = "applied_through"


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates. Safe to collect, with at most one row per day."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def get_pending_snapshots(snapshots: DataFrame, target: Table) -> DataFrame:
    """Return the snapshots after the watermark of `target`, or all of them if it has none."""
    watermark = target.note(WATERMARK_KEY)
    if watermark is None:
        return snapshots
    return snapshots.filter(col("snapshot_date") > date.fromisoformat(watermark))


def with_adjacent_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add the `previous_date` and `next_date` of each row's snapshot, or null if there is none."""
    calendar = create_small_dataframe(
        df.sparkSession,
        zip(dates, [None, *dates], [*dates[1:], None]),
        "snapshot_date date, previous_date date, next_date date",
    )
    return df.join(broadcast_if_small(calendar), "snapshot_date")


def cross_join_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Repeat every row for each `snapshot_date`."""
    return df.withColumn("snapshot_date", explode(lit(list(dates)).cast("array<date>")))


def deduplicate_snapshots(
    snapshots: DataFrame, columns: Sequence[str], partition_by_id: bool = False
) -> DataFrame:
    """Return `columns` from the latest record for each id and snapshot date.

    Ties are broken by the greatest values in schema order, so columns after the last required one
    cannot affect the result and are pruned.

    With `partition_by_id`, rows are repartitioned by id alone, so a downstream window over id
    needs no extra shuffle. Hot ids are deduplicated before repartitioning to avoid skew.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["id", "snapshot_date"], ["updated_at"])

    last_index = max(STATION_COLUMNS.index(name) for name in (*columns, "updated_at"))
    projected = snapshots.select("snapshot_date", *STATION_COLUMNS[: last_index + 1])
    if partition_by_id:
        regular_rows, hot_key_rows = split_hot_keys(projected, ["id"])
        projected = regular_rows.unionByName(
            get_latest_records(hot_key_rows)
        ).repartition("id")
    return get_latest_records(projected).select("snapshot_date", "id", *columns)


def snapshot_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by snapshot date."""
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def runs(
    df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive snapshots with equal `tracked_columns` to its first row.

    `df` must have a `next_date`. `ended_on` is the first snapshot after the run, null if ongoing.
    """
    window = snapshot_window(*keys)

    def build_match_key(date_col: str) -> Column:
        return struct(col(date_col).alias("day"), *tracked_columns)

    is_start = (
        ~lag(build_match_key("next_date"))
        .over(window)
        .eqNullSafe(build_match_key("snapshot_date"))
    )
    is_end = (
        ~lead(build_match_key("snapshot_date"))
        .over(window)
        .eqNullSafe(build_match_key("next_date"))
    )
    boundaries = df.withColumns({"_starts": is_start, "_ends": is_end}).filter(
        "_starts OR _ends"
    )
    row_end = col("next_date")
    next_row_end = lead("next_date").over(window)
    return (
        boundaries.withColumn(
            "ended_on", when(col("_ends"), row_end).otherwise(next_row_end)
        )
        .filter("_starts")
        .drop("_starts", "_ends")
    )
