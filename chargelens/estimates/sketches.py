"""Approximate distinct counts, quantiles and heavy hitters from bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from chargelens.functions.measures import all_ports, is_open, sums
from chargelens.functions.text import city_key
from chargelens.plans.facts import filter_stations_with_city
from chargelens.plans.staging import with_region

# 2**14 buckets give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MIN_CITY_SHARE = 0.002

_DISTINCT_METRICS = ("stations", "cities", "zips")
# Per-partition sketches are first merged into this many groups, so no task receives them all.
_MERGE_GROUPS = 64


def state_summaries(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of station IDs, cities and ZIP codes for each state."""

    def hash_non_null(value: Column, *scope_cols: str) -> Column:
        """Hash the value so that empty strings, which the sketch would ignore, are counted."""
        return when(value.isNotNull(), xxhash64(*scope_cols, value))

    values = (
        col("station_id"),
        hash_non_null(col("city_key"), "state_fips"),
        hash_non_null(col("zip")),
    )
    sketches = [
        hll_sketch_agg(v, HLL_PRECISION).alias(name)
        for name, v in zip(_DISTINCT_METRICS, values)
    ]
    by_state = stations.withColumn("city_key", city_key()).groupBy("state_fips")
    return with_region(by_state.agg(count("*").alias("row_count"), *sketches), states)


def distinct_coverage(summaries: DataFrame) -> DataFrame:
    """Roll up the state sketches into approximate distinct counts per state, region and nation."""
    geo_level = lit(["state", "region", "nation"])[bit_count(grouping_id())]
    area = coalesce("state_fips", "census_region", lit("all"))
    merged_sketches = [hll_union_agg(name).alias(name) for name in _DISTINCT_METRICS]
    estimates = [
        hll_sketch_estimate(name).alias(f"approx_{name}") for name in _DISTINCT_METRICS
    ]
    return (
        summaries.rollup("census_region", "state_fips")
        .agg(geo_level.alias("geo_level"), *sums("row_count"), *merged_sketches)
        .select("geo_level", area.alias("area"), "row_count", *estimates)
    )


def age_and_size_quantiles(stations: DataFrame, as_of: date) -> DataFrame:
    """Estimate quantiles of age in days and port count for each state's open stations."""
    quantile_specs = {
        "age_days": (datediff(lit(as_of), "open_date"), (50, 90)),
        "ports": (all_ports(), (50, 90, 99)),
    }
    quantiles = []
    for name, (value, percentiles) in quantile_specs.items():
        estimates = percentile_approx(
            value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        quantiles += [
            estimates[i].alias(f"{name}_p{p}") for i, p in enumerate(percentiles)
        ]
    return (
        stations.filter(is_open() & (col("open_date") <= as_of))
        .groupBy("state_fips")
        .agg(count("*").alias("row_count"), *quantiles)
    )


def busiest_cities(stations: DataFrame, min_share: float = MIN_CITY_SHARE) -> DataFrame:
    """Return every city with at least `min_share` of the stations, and none below half of that.

    A frequent-items sketch finds them in one pass, without shuffling by city. It is sized so that
    its worst-case error stays below a quarter of `min_share`, and the filter threshold lies midway
    between the two bounds.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    # State codes contain no spaces, so the key can be split on the first space.
    city_expr = "concat_ws(' ', state_fips, city_key)"
    partial_sketch = expr(
        f"approx_top_k_accumulate({city_expr}, {max_items_tracked}) AS sketch"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    return (
        filter_stations_with_city(stations)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch, count("*").alias("row_count"))
        # Group by a constant: a global aggregation would fail on a task with no sketch to merge.
        .groupBy(lit("nation"))
        .agg(merged_sketch, *sums("row_count"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "row_count")
        .filter(col("count") >= col("row_count") * min_share * 0.75)
        .selectExpr(
            "split(item, ' ', 2)[0] AS state_fips",
            "split(item, ' ', 2)[1] AS city_key",
            "count AS approx_stations",
            "row_count",
        )
    )
