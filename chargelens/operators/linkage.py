"""Single-linkage clustering: transitively group items with points within a distance threshold.

Space is partitioned into blocks that overlap by the threshold. Tasks cluster the blocks in
parallel, and clusters that share an item are then merged.

A dense region could make a block too large for a task, so points are first counted in cubes whose
diagonal is the threshold. All points in a cube are connected without being compared, so a single
point can represent a dense cube. Links that involve only its remaining points are then found by
a nearest-neighbour join.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    floor,
    pmod,
    sequence,
    xxhash64,
)

from chargelens.functions.sphere import AXES
from chargelens.operators.components import merge_overlapping, relabel
from chargelens.operators.joins import broadcast_if_small
from chargelens.operators.kd_tree import KdTree, to_coordinate_array
from chargelens.operators.nearest import nearest_join
from chargelens.operators.partitions import choose_group_count
from chargelens.operators.union_find import find_component_roots
from chargelens.storage.scratch import materialize

# A block on the Earth's surface has at most about 4,000 cubes, or roughly a million points.
CROWDED_ABOVE = 256
_BLOCK_HOPS = 20

_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
# Points within the distance threshold are at most this many cubes apart along an axis.
_NEIGHBOUR_RADIUS = 2
# Prevents rounding errors from making a cube too wide or an overlap too narrow.
_TOLERANCE_FACTOR = 1 + 1e-9


def cluster_by_distance(points: DataFrame, radius: float) -> DataFrame:
    """Cluster points (`id`, `x`, `y`, `z`) and return each id as a `node` with its `component`.

    Two ids are linked if a point of one is within `radius` of a point of the other. Isolated ids
    may be omitted.
    """
    cube_size = radius / math.sqrt(len(AXES)) / _TOLERANCE_FACTOR
    points = points.select(
        "id",
        *AXES,
        *(
            floor(col(axis) / cube_size).alias(cube)
            for cube, axis in zip(_CUBE_COLUMNS, AXES)
        ),
    )
    representative_cols = [first(name).alias(name) for name in ("id", *AXES)]
    cubes = points.groupBy(*_CUBE_COLUMNS).agg(
        count("*").alias("points"), *representative_cols
    )
    dense_cubes = materialize(
        cubes.filter(col("points") > CROWDED_ABOVE).drop("points"), "crowded"
    )
    if dense_cubes.isEmpty():
        return merge_overlapping(_cluster_blocks(points, radius))

    downsampled = points.join(
        broadcast_if_small(dense_cubes), _CUBE_COLUMNS, "left_anti"
    ).unionByName(dense_cubes)
    cube_labels = broadcast_if_small(
        dense_cubes.select(*_CUBE_COLUMNS, col("id").alias("component"))
    )
    dense_points = points.join(cube_labels, _CUBE_COLUMNS)
    groups = _cluster_blocks(downsampled, radius).union(
        dense_points.select("id", "component")
    )
    clusters = materialize(merge_overlapping(groups), "clusters")
    # In a dense region the representatives already connect everything, so no search is needed.
    probes = materialize(
        _find_dense_cube_probes(points, dense_cubes, clusters, radius), "outsiders"
    )
    if probes.isEmpty():
        return clusters
    return merge_overlapping(
        clusters.union(_link_to_dense_cubes(probes, dense_points, radius))
    )


def _cluster_blocks(points: DataFrame, radius: float) -> DataFrame:
    """Cluster the points within each block and return `node`, `component` rows."""

    def cluster_group(blocks: pa.Table) -> pa.Table:
        ids = blocks["id"].to_numpy()
        tree = KdTree(to_coordinate_array(blocks, AXES))
        a, b = (ids[endpoints] for endpoints in tree.links(radius**2))
        return pa.table(
            list(find_component_roots(a[a != b], b[a != b])),
            names=["node", "component"],
        )

    n_groups = choose_group_count(points.sparkSession, points.count())
    block_size = _BLOCK_HOPS * radius
    for axis in AXES:
        first_block, last_block = (
            floor((col(axis) + offset) / block_size)
            for offset in (0, radius * _TOLERANCE_FACTOR)
        )
        points = points.withColumn(
            f"block_{axis}", explode(sequence(first_block, last_block))
        )
    group = pmod(xxhash64(*(f"block_{axis}" for axis in AXES)), n_groups)
    return (
        points.select("id", *AXES, group.alias("group"))
        .groupBy("group")
        .applyInArrow(cluster_group, "node long, component long")
    )


def _find_dense_cube_probes(
    points: DataFrame, dense_cubes: DataFrame, clusters: DataFrame, radius: float
) -> DataFrame:
    """Return each point once per nearby dense cube in another cluster, with that cube's `lane`."""
    neighbours = relabel(
        dense_cubes.select(*_CUBE_COLUMNS, "id", _lane(radius)), "id", clusters
    )
    for cube in _CUBE_COLUMNS:
        neighbours = neighbours.withColumn(
            cube,
            explode(
                sequence(col(cube) - _NEIGHBOUR_RADIUS, col(cube) + _NEIGHBOUR_RADIUS)
            ),
        )
    neighbours = broadcast_if_small(
        materialize(neighbours.withColumnRenamed("id", "wanted"), "around")
    )
    nearby_points = relabel(
        points.join(neighbours, _CUBE_COLUMNS, "left_semi"), "id", clusters
    )
    return (
        nearby_points.join(neighbours, _CUBE_COLUMNS)
        .filter("id != wanted")
        .drop(*_CUBE_COLUMNS)
        .distinct()
    )


def _link_to_dense_cubes(
    probes: DataFrame, dense_points: DataFrame, radius: float
) -> DataFrame:
    """Return a two-node group for each probe within `radius` of a point in its target cube."""
    targets = dense_points.select(col("component").alias("label"), *AXES, _lane(radius))
    targets = materialize(targets, "piles")
    matches = nearest_join(probes, targets, [*AXES, "lane"], radius).dropna(
        subset="label"
    )
    return matches.selectExpr("explode(array(id, label)) AS node", "label AS component")


def _lane(radius: float) -> Column:
    """Return a fourth coordinate that separates nearby cubes, so a probe can match only one."""
    base = 2 * _NEIGHBOUR_RADIUS + 1
    lane_idx = sum(pmod(cube, base) * base**i for i, cube in enumerate(_CUBE_COLUMNS))
    return (lane_idx * 2 * radius).alias("lane")
