"""Run queries on skewed inputs, with size thresholds lowered so Spark plans them as if large.

    python -m tests.hot_key_run <sample folder> <new folder> <query>...

Requires a dedicated Spark session, whose event log records how many rows each task received.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_add,
    when,
    xxhash64,
)

from chargelens.catalog import get_all_queries
from chargelens.operators import joins
from chargelens.schemas import INPUT_TABLES
from chargelens.sources.inputs import Inputs
from tests.event_log import label_jobs, create_session_with_event_log

COPIES = 8
SPARK_CONF = {
    "spark.shuffle.compress": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def with_hot_keys(df: DataFrame) -> DataFrame:
    """Replicate station rows and skew them: a third share one id, and a third share one address."""
    df = df.withColumn("copy", explode(sequence(lit(1), lit(COPIES))))

    def hash_bucket(seed: int, n_buckets: int):
        return pmod(xxhash64(*df.columns, lit(seed)), lit(n_buckets))

    has_hot_id = hash_bucket(1, 3) == 0
    has_hot_location = hash_bucket(2, 3) == 0
    hot_location = {
        "state": lit("AB"),
        "city": lit("Hotville"),
        "street_address": lit("1 Main Street"),
        "ev_network": lit("Volt"),
        "latitude": 40 + hash_bucket(3, 10_000) * 1e-8,
        "longitude": -100 + hash_bucket(4, 10_000) * 1e-8,
    }
    overrides = {
        name: when(has_hot_location, value).otherwise(col(name))
        for name, value in hot_location.items()
    }
    overrides["id"] = when(has_hot_id, 7).otherwise(col("id") * COPIES + col("copy"))
    overrides["updated_at"] = timestamp_add(
        "SECOND", hash_bucket(5, 1_000_000), "updated_at"
    )
    if "update_id" in df.columns:
        overrides["update_id"] = col("update_id") * COPIES + col("copy")
    return df.withColumns(overrides).drop("copy").repartition(COPIES)


def write_hot_inputs(
    spark: SparkSession, sample_folder: str, output_folder: str
) -> None:
    for table in INPUT_TABLES:
        df = Inputs(spark, sample_folder).read(table)
        df = with_hot_keys(df) if "id" in df.columns else df
        df.write.parquet(Inputs(spark, output_folder).location(table))


def main(sample_folder: str, work_dir: str, *query_names: str) -> None:
    spark = create_session_with_event_log(work_dir, SPARK_CONF)
    joins.BROADCAST_LIMIT_BYTES = 4096
    write_hot_inputs(spark, sample_folder, f"{work_dir}/inputs")
    for name in query_names:
        label_jobs(spark, name)
        get_all_queries()[name](spark, f"{work_dir}/inputs").write.format("noop").mode(
            "append"
        ).save()
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
