"""DataFrame helpers shared by several operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from chargelens.llm.arrays import BATCH_BYTES, struct_array, text_slices
from chargelens.llm.memory import releases_memory
from chargelens.llm.words import Words
from chargelens.operators.joins import join_null_safe
from chargelens.session import while_set
from chargelens.storage.scratch import materialize

# For writes whose result is only read back from disk: Spark may clean up shuffle files immediately,
# and Arrow batches are capped near the size that tasks process at a time.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back to truncate its lineage."""
    with while_set(df.sparkSession, WRITE_SETTINGS):
        return materialize(df, name)


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size object along with its code and return a loader for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def text_bytes() -> Column:
    """Cast the `text` column to binary so tasks can process it even if it is not valid UTF-8."""
    return col("text").cast("string").cast("binary").alias("text")


def document_key() -> Column:
    """Build a document join key that handles null or duplicate ids. Null fields compare equal."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def make_text_udf(
    batch_fn_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns, run on size-bounded batches.

    `batch_fn_factory` is called once per non-empty task and returns the function for its batches.
    """

    @releases_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or batch_fn_factory()
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], batch_bytes):
                yield batch_fn(*(column[row_slice] for column in columns))

    def apply_udf(*columns: Column) -> Column:
        aliased_columns = (
            column.alias(f"argument_{index}") for index, column in enumerate(columns)
        )
        return arrow_udf(process_batches, return_type)(struct(*aliased_columns))

    return apply_udf


def remove_spans(
    text: Column, starts: Column, ends: Column, word_bytes: bytes, keep_layout: bool
) -> Column:
    """Remove the given word spans and return a struct of `n_words`, `n_removed` and `text`."""

    def remove_from_batch(
        texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
    ) -> pa.Array:
        words = Words(texts, word_bytes)
        is_removed = words.in_spans(span_starts, span_ends)
        return struct_array(
            n_words=words.counts,
            n_removed=words.count_per_text(is_removed),
            text=words.without(is_removed, keep_layout).cast(pa.binary()),
        )

    return_type = "n_words long, n_removed long, text binary"
    return make_text_udf(lambda: remove_from_batch, return_type)(
        text.cast("binary"), starts, ends
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in `values` with its sum over preceding rows with the same `keys`.

    To handle skewed keys, rows are summed within similarly sized range partitions, and only one
    total per key and partition is carried forward. `df` is read twice and should be cheap.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = stored(partitioned.withColumns(dict(values)), "slices")

    totals_window = Window.partitionBy(*keys).orderBy("_slice")
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    preceding_totals = [
        (F.sum(name).over(totals_window) - col(name)).alias(name) for name in values
    ]
    offsets = totals.select(
        *keys,
        "_slice",
        struct(*preceding_totals).alias("_carried"),
        (row_number().over(totals_window) > 1).alias("_continues"),
    )
    # Only a partition's first key can continue from the previous one, so this broadcasts at most
    # one row per partition.
    offsets = broadcast(offsets.filter("_continues").drop("_continues"))

    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        name: F.sum(name).over(local_window)
        - col(name)
        + coalesce(f"_carried.{name}", lit(0))
        for name in values
    }
    joined = join_null_safe(partitioned, offsets, [*keys, "_slice"], "left")
    return joined.withColumns(prefix_sums).drop("_slice", "_carried")
