"""Partitioning helpers for parallelizing expensive per-row work."""

import math

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators.joins import estimate_size_bytes

# Spark's default minimum and maximum file split sizes.
MIN_SPLIT_BYTES = 4 << 20
FULL_SPLIT_BYTES = 128 << 20

# A group processed in NumPy must fit in memory; a very small one is not worth the call overhead.
MOST_GROUP_ROWS = 250_000
MIN_GROUP_ROWS = 1_000
# Groups are hash-partitioned across tasks, so several per core are needed to balance the load.
_GROUPS_PER_CORE = 4


def repartition_if_small(
    rows: DataFrame, *keys: str, split_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition by `keys` if the input files are too small to give every core a split.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, *keys)
        if estimate_size_bytes(rows) < n_cores * split_bytes
        else rows
    )


def choose_group_count(spark: SparkSession, rows: int) -> int:
    """Return the number of groups to use when processing `rows` rows in NumPy."""
    target_groups = _GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        math.ceil(rows / MOST_GROUP_ROWS), min(target_groups, rows // MIN_GROUP_ROWS), 1
    )
