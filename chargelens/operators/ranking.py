"""Ranking and top-N operators that avoid shuffling a whole group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from chargelens.operators.joins import join_null_safe, measure_and_broadcast_if_small
from chargelens.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_ranks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add 1-based rank columns sorted by `order_by`, which must have no ties within a group.

    `rank_keys` maps each new column to its grouping keys; an empty list gives a global rank.

    A window would sort each group in a single task. Instead, rows are range-partitioned into
    similarly sized partitions and numbered locally, then offset by their group's row count in
    preceding partitions. All rank columns share one shuffle.
    """
    groupings = list(rank_keys.values())
    shared_keys = [
        key for key in groupings[0] if all(key in keys for keys in groupings)
    ]
    partitioned = df.repartitionByRange(*shared_keys, *order_by)
    partitioned = partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    for name, keys in rank_keys.items():
        partitioned = partitioned.sortWithinPartitions(*keys, *order_by)
        partitioned = partitioned.withColumn(name, monotonically_increasing_id())
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = materialize(partitioned, "ranked")

    ranked = partitioned
    for name, keys in rank_keys.items():
        offsets = measure_and_broadcast_if_small(
            _compute_rank_offsets(partitioned, keys, name)
        )
        ranked = join_null_safe(ranked, offsets, [*keys, _SLICE_COLUMN], "inner")
        ranked = ranked.withColumn(name, (col(name) + col("_shift")).cast("int")).drop(
            "_shift"
        )
    return ranked.drop(_SLICE_COLUMN)


def _compute_rank_offsets(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Compute the offset that converts a local position to a rank, per group and partition."""
    sizes = df.groupBy(*keys, _SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min(position_col).alias("_first")
    )
    n_prior = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    ) - col("_rows")
    return sizes.select(
        *keys, _SLICE_COLUMN, (n_prior - col("_first") + 1).alias("_shift")
    )


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    rank_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Each task emits only its local top `n`."""
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
