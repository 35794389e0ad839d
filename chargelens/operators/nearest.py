"""An exact nearest-neighbour join whose cost is independent of point density.

1. A sample of the targets is used to partition space into tiles with similar target counts.
2. Each probe is routed to the tiles that may contain a closer target than the nearby samples.
   For most probes this is a single tile.
3. A tile that receives a disproportionate share of the probes is split into shards, and its
   targets are replicated to each shard.
4. Each shard is searched in its own task, and the closest match is kept for each probe.

Sampling only affects partitioning. Every probe and every target is included in the search.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from chargelens.concurrency import map_concurrently
from chargelens.frames import create_small_dataframe
from chargelens.operators.kd_tree import KdTree, to_coordinate_array
from chargelens.operators.partitions import choose_group_count
from chargelens.storage.scratch import materialize, materialize_all

# Cap the data collected to the driver and sent to every task at about 100 MB.
MAX_TILES = 2**16
MAX_SAMPLES = 2**20

_SAMPLES_PER_GROUP = 512


def nearest_join(
    probes: DataFrame, targets: DataFrame, axes: Sequence[str], radius: float
) -> DataFrame:
    """Return the `label` and `distance` of the nearest target within `radius` for each probe key.

    Both are null if no target is in range. The key consists of all probe columns except `axes`.
    Targets have a 64-bit `label`; if several share a position, the smallest label is used.
    """
    keys = probes.drop(*axes).columns
    probes, targets = materialize_all(probes=probes, targets=targets)
    probe_sample, target_sample = map_concurrently(
        probes.sparkSession, lambda df: _sample_points(df, axes), [probes, targets]
    )
    if probe_sample.points.size and target_sample.points.size:
        tiles = _Tiles(targets, target_sample, axes, radius)
        matches = tiles.search(probes, keys, tiles.shards_for(probe_sample))
    else:
        matches = probes.selectExpr(
            *keys, "NULL::bigint AS label", "NULL::double AS distance"
        )
    return matches.groupBy(*keys).agg(
        min_by("label", "distance").alias("label"), F.min("distance").alias("distance")
    )


class _Sample(NamedTuple):
    """Sampled points from one join side, and the number of groups to split the full side into."""

    points: np.ndarray
    groups: int


def _sample_points(df: DataFrame, axes: Sequence[str]) -> _Sample:
    n_rows = df.count()
    n_groups = choose_group_count(df.sparkSession, n_rows)
    sample_size = min(n_groups * _SAMPLES_PER_GROUP, MAX_SAMPLES)
    sample = df.sample(sample_size / max(n_rows, sample_size), seed=1).select(*axes)
    return _Sample(to_coordinate_array(sample.toArrow(), axes), n_groups)


class _Tiles:
    """Distinct target positions partitioned by `tile`, a node of a k-d tree built on a sample."""

    def __init__(
        self, targets: DataFrame, sample: _Sample, axes: Sequence[str], radius: float
    ):
        self._axes, self._limit = axes, radius**2
        self._tree = KdTree(sample.points)
        self._depth = min(
            self._tree.depth, math.ceil(math.log2(min(sample.groups, MAX_TILES)))
        )
        self._targets = materialize(self._place(targets), "targets")
        self._tree.set_boxes(self._depth, *self._boxes())

    def shards_for(self, probe_sample: _Sample) -> np.ndarray:
        """Return the shard count for each tile, based on its fraction of the sampled probes."""
        _, tile = self._tree.visits(probe_sample.points, self._limit, self._depth)
        fraction = (
            np.bincount(tile, minlength=2**self._depth) / probe_sample.points.shape[1]
        )
        return np.maximum(np.ceil(fraction * probe_sample.groups), 1).astype(int)

    def search(
        self, probes: DataFrame, keys: Sequence[str], shard_counts: np.ndarray
    ) -> DataFrame:
        """Return each probe's nearest `label` and `distance` in every tile it is routed to."""
        axes, max_sq_dist = self._axes, self._limit

        def search_shard(shard_probes: pa.Table, shard_targets: pa.Table) -> pa.Table:
            label = np.zeros(len(shard_probes), dtype=np.int64)
            sq_dist = np.full(len(shard_probes), np.inf)
            if len(shard_probes) and len(shard_targets):
                tree = KdTree(to_coordinate_array(shard_targets, axes))
                nearest_idx, sq_dist = tree.nearest(
                    to_coordinate_array(shard_probes, axes), max_sq_dist
                )
                label = shard_targets["label"].to_numpy()[nearest_idx]
            return (
                shard_probes.select(keys)
                .append_column("label", pa.array(label, mask=sq_dist > max_sq_dist))
                .append_column(
                    "distance", pa.array(np.sqrt(sq_dist), mask=sq_dist > max_sq_dist)
                )
            )

        def group_by_shard(df: DataFrame, local_shard: Column) -> GroupedData:
            """Partition by global shard id, since hashing would put several shards in one task."""
            salted = df.join(layout, "tile").withColumn("shard", local_shard)
            sharded = salted.withColumn("shard", expr("int(first + shard)"))
            sharded = sharded.drop(*layout.columns)
            return sharded.repartitionById(int(shard_counts.sum()), "shard").groupBy(
                "shard"
            )

        # One row per tile, so at most `MAX_TILES` rows.
        tiles = zip(
            range(len(shard_counts)),
            (np.cumsum(shard_counts) - shard_counts).tolist(),
            shard_counts.tolist(),
        )
        layout_schema = "tile long, first long, shards long"
        layout = broadcast(
            create_small_dataframe(probes.sparkSession, tiles, layout_schema)
        )
        # Include the partition id in the hash so that even duplicate probes spread across shards.
        salt = pmod(xxhash64(*probes.columns, spark_partition_id()), "shards")
        all_salts = explode(sequence(lit(0), col("shards") - 1))
        schema = f"{probes.select(*keys).schema.toDDL()}, label long, distance double"
        return (
            group_by_shard(self._route(probes), salt)
            .cogroup(group_by_shard(self._targets, all_salts))
            .applyInArrow(search_shard, schema)
        )

    def _place(self, targets: DataFrame) -> DataFrame:
        axes = self._axes
        tree = self._tree
        depth = self._depth

        def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tile = tree.node_of(to_coordinate_array(batch, axes), depth)
                yield batch.append_column("tile", pa.array(tile))

        deduplicated = targets.groupBy(*axes).agg(F.min("label").alias("label"))
        return deduplicated.mapInArrow(
            assign_tiles, f"{deduplicated.schema.toDDL()}, tile long"
        )

    def _route(self, probes: DataFrame) -> DataFrame:
        axes = self._axes
        tree = self._tree
        depth = self._depth
        max_sq_dist = self._limit

        def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probe, tile = tree.visits(
                    to_coordinate_array(batch, axes), max_sq_dist, depth
                )
                yield batch.take(probe).append_column("tile", pa.array(tile))

        return probes.mapInArrow(route_probes, f"{probes.schema.toDDL()}, tile long")

    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounding box of each tile's targets. Empty tiles are at infinite distance."""
        min_cols, max_cols = (
            [f"{agg}({axis})" for axis in self._axes] for agg in ("min", "max")
        )
        boxes = (
            self._targets.groupBy("tile").agg(*map(expr, min_cols + max_cols)).toArrow()
        )
        low = np.full((len(self._axes), 2**self._depth), np.inf)
        high, tile = -low, boxes["tile"].to_numpy()
        low[:, tile], high[:, tile] = to_coordinate_array(
            boxes, min_cols
        ), to_coordinate_array(boxes, max_cols)
        return low, high
