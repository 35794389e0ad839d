"""Skew detection: separate hot keys that would overload a task from keys safe to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

# A key is hot if its row count exceeds this fraction of the average shuffle partition size.
HOT_KEY_SHARE = 0.5
# A key with fewer rows cannot overload a task, however small the table is.
MIN_HOT_KEY_ROWS = 1_000
_SLOTS_PER_PARTITION = 4


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys. No key appears in both.

    Rows are counted per hash bucket, which requires a scan but shuffles only the counts. The few
    keys that share a bucket with a hot key are therefore also treated as hot. If no key is hot,
    the optimizer prunes any plan built on the hot side.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), lit(_SLOTS_PER_PARTITION * n_partitions))
    counts = df.groupBy(bucket.alias("slot")).count()
    threshold = counts.select(F.sum("count") * HOT_KEY_SHARE / n_partitions).scalar()
    hot_buckets = counts.filter(
        col("count") > greatest(threshold, lit(MIN_HOT_KEY_ROWS))
    ).collect()
    is_hot = (
        bucket.isin([row.slot for row in hot_buckets]) if hot_buckets else lit(False)
    )
    return df.filter(~is_hot), df.filter(is_hot)
