"""Join helpers for size-checked broadcasts and null-safe join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, spark_partition_id

from chargelens.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 8 << 20
MAX_KEY_RANGES = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size, or an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the join side is known to be small; a larger one is shuffled."""
    return broadcast(rows) if is_small(rows) else rows


def measure_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, for an aggregate or filter whose size the optimizer overestimates.

    Unless `df` is already known to be small, it is materialized first to get its actual size.
    """
    return broadcast_if_small(df if is_small(df) else materialize(df, "summary"))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to avoid shuffling all of it in a join with `keys_df`.

    If the keys are small enough to broadcast, a semi join drops unmatched rows without a shuffle.
    Otherwise all rows are returned, so the downstream join must not rely on this filter.
    """
    keys = keys_df.select(key)
    return rows.join(broadcast(keys), key, "left_semi") if is_small(keys) else rows


def key_range_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate for data skipping that covers every `key` in `keys_df`.

    Up to `MAX_KEY_RANGES` keys get one range each. Beyond that, keys share ranges and other values
    may match, so a join is still required.
    """
    partitioned = keys_df.select(key).distinct().repartitionByRange(MAX_KEY_RANGES, key)
    bounds = (
        partitioned.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    )
    ranges = (col(key).between(low, high) for _, low, high in bounds if low is not None)
    return reduce(or_, ranges, isnull(key))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    A null-safe join never shares a shuffle with an upstream or downstream aggregate, so adaptive
    query execution is free to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `other`, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
