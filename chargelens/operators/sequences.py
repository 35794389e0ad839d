"""Change detection over time-ordered rows with potentially skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lead,
    struct,
    unix_seconds,
    when,
)

BUCKET_SECONDS = 3600


def detect_value_changes(
    df: DataFrame, key_col: str, ts_col: str, value_col: str
) -> DataFrame:
    """Return rows whose `value_col` differs from the key's preceding row, added as `previous`.

    Timestamps must be unique per key. A per-key window would sort a hot key in a single task, so
    rows are first compared within hourly buckets. Only each bucket's first and last rows are then
    compared across buckets, so task size is bounded by time rather than by the key's total volume.
    """
    event = struct(ts_col, value_col)
    bucket = col("_bucket")
    previous = col("previous")
    is_boundary = col("_is_edge")
    changed = previous[value_col] != col(value_col)
    hourly = Window.partitionBy(key_col, bucket).orderBy(ts_col)
    across_hours = Window.partitionBy(key_col, when(~is_boundary, bucket)).orderBy(
        ts_col
    )
    is_first = lag(ts_col).over(hourly).isNull()
    is_last = lead(ts_col).over(hourly).isNull()
    return (
        df.withColumn("_bucket", floor(unix_seconds(ts_col) / BUCKET_SECONDS))
        .withColumns(
            {"previous": lag(event).over(hourly), "_is_edge": is_first | is_last}
        )
        .filter(is_boundary | changed)
        .withColumn("previous", coalesce(previous, lag(event).over(across_hours)))
        .filter(changed)
        .drop("_bucket", "_is_edge")
    )
