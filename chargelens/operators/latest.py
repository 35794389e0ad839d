"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    The remaining columns break ties in schema order, so the result never depends on input row
    order. Using an aggregate reduces hot keys map-side before the shuffle and also supports
    streaming DataFrames. If set, `count_as` names an extra column with each key's row count.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    count_cols = [count_as] if count_as else []
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_winner"),
        *(count("*").alias(name) for name in count_cols)
    )
    return deduplicated.select(*keys, "_winner.*", *count_cols).select(
        *df.columns, *count_cols
    )
