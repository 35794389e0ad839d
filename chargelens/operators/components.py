"""Connected components of a graph given as an edge list (`a`, `b`) of 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from chargelens.operators.joins import (
    broadcast_if_small,
    measure_and_broadcast_if_small,
)
from chargelens.operators.partitions import choose_group_count
from chargelens.operators.union_find import find_component_roots
from chargelens.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with a `component`, the id of one of that component's nodes.

    Each iteration splits the edges into partitions of bounded size and runs union-find on each.
    Every node is contracted into the node with the lowest hash in its local components, and the
    edges of the contracted graph feed the next iteration, until none remain. An iteration removes
    a constant fraction of the nodes in expectation, regardless of graph topology (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    edges = _materialize_edges(edges)
    while n_edges := edges.count():
        n_partitions = choose_group_count(edges.sparkSession, n_edges)
        roots = materialize(
            _find_local_roots(edges, n_partitions, seed=len(contractions)), "leaders"
        )
        edges = _materialize_edges(relabel(relabel(edges, "a", roots), "b", roots))
        contractions.append(roots)
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for roots in reversed(contractions):
        labels = materialize(relabel(roots, "component", labels), "components")
    return labels


def merge_overlapping(groups: DataFrame) -> DataFrame:
    """Merge groups that share nodes and return one label per `node`.

    Each group's `component` must be one of its nodes. Only overlapping groups go through connected
    components, which avoids repeating work already done within partitions.
    """
    groups = materialize(groups, "groups")
    labels = groups.groupBy("node").agg(
        F.min("component").alias("component"),
        (F.min("component") < F.max("component")).alias("shared"),
    )
    labels = materialize(labels, "labels")
    shared_nodes = measure_and_broadcast_if_small(
        labels.filter("shared").selectExpr("node", "component AS a")
    )
    group_edges = groups.withColumnRenamed("component", "b").join(shared_nodes, "node")
    return relabel(
        labels.drop("shared"), "component", connected_components(group_edges)
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component. Unlabelled nodes keep their own id."""
    lookup = broadcast_if_small(
        labels.selectExpr("node AS _node", "component AS _label")
    )
    return (
        df.join(lookup, F.col(column) == F.col("_node"), "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_node", "_label")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct(), "edges")


def _find_local_roots(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            a, b, *hashes = (
                col.to_numpy() for col in pa.Table.from_batches(batch_list).columns
            )
            endpoints = np.append(a, b)
            order = np.lexsort((endpoints, np.append(*hashes)))
            is_first = np.append(True, endpoints[order][1:] != endpoints[order][:-1])
            sorted_ids = endpoints[order][is_first]
            ranks = np.empty(len(endpoints), np.int64)
            ranks[order] = np.cumsum(is_first) - 1
            nodes, roots = find_component_roots(*np.split(ranks, 2))
            yield pa.record_batch(
                {"node": sorted_ids[nodes], "candidate": sorted_ids[roots]}
            )

    return (
        edges.repartition(n_partitions)
        .selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
        )
        .mapInArrow(find_partition_roots, "node long, candidate long")
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS component"))
    )
