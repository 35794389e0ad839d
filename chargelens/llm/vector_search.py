"""Approximate maximum inner product search over a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, and one task builds each shard's graph.
Each query block is searched against every shard, and the top results are merged per query. The
index is an ordinary DataFrame with one row per distinct vector, so it can be saved and reused.

A row is skipped if its `vec_id` or `embedding` is null, or the vector is empty, zero or has a
null or non-finite component. Only vectors of the same dimension are compared. Rows are
deduplicated, and if an id has several vectors, each pair of ids gets its maximum score.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from chargelens.llm import pruned_graph
from chargelens.llm.arrays import (
    sizes_to_offsets,
    list_array,
    unpack_lists,
    concat_ranges,
)
from chargelens.llm.tables import stored
from chargelens.operators.joins import broadcast_if_small
from chargelens.operators.ranking import top_n

DEFAULT_NEIGHBOURS = 20
BEAM_WIDTH = 160
# Target row count per shard or query block. High-dimensional vectors get fewer rows.
SHARD_ROWS = 1 << 14
SHARD_COMPONENTS = 1 << 22
_MAX_SEARCH_TASKS = 1 << 17


class GraphSettings(NamedTuple):
    """Graph build parameters: maximum degree, beam width and pruning relaxation factor."""

    degree: int = 32
    width: int = 64
    relaxation: float = 1.2


def build_index(
    embeddings: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index of the valid embeddings that supports searches for up to `k` neighbours.

    Identical vectors share one node, which stores their `k + 1` smallest ids. Ties are broken by
    the smaller id, so no search could return any of the remaining duplicates.
    """
    nodes = (
        top_n(
            _filter_valid_embeddings(embeddings), k + 1, ["vec_id"], "place", ["vector"]
        )
        .groupBy("vector")
        .agg(sort_array(collect_list("vec_id")).alias("vec_ids"))
        .withColumn("dimension", size("vector"))
    )
    nodes = stored(nodes, "vectors")
    required_shards = greatest(
        count("*") / shard_rows, F.sum("dimension") / SHARD_COMPONENTS
    )
    layout = nodes.groupBy("dimension").agg(ceil(required_shards).alias("n_shards"))
    layout = layout.withColumn(
        "end", F.sum("n_shards").over(Window.orderBy("dimension"))
    )
    layout = stored(layout, "shard_layout")
    shard = col("end") - 1 - pmod(xxhash64("vector"), "n_shards")

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot").drop_columns("lot")
        links = pruned_graph.build(_to_matrix(table["vector"]), *settings).astype(
            np.int32
        )
        table = table.append_column("node", pa.array(np.arange(len(table))))
        offsets = np.arange(len(table) + 1) * links.shape[1]
        return table.append_column("links", list_array(offsets, links.ravel()))

    sharded = nodes.join(broadcast_if_small(layout), "dimension").select(
        shard.cast("int").alias("shard"),
        "vector",
        "vec_ids",
        xxhash64("vector").alias("lot"),
    )
    schema = "shard int, vector array<double>, vec_ids array<long>, node long, links array<int>"
    n_shards = layout.agg(F.max("end")).first()[0] or 1
    graphs = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_graph, schema)
    )
    return stored(graphs, "graph_index")


def nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank`, `vec_id` and `score`.

    The query's own id is excluded. The score is the double-precision inner product of the original
    vectors, and ties are broken by the smaller id. A shard no larger than the beam width is
    searched exhaustively.
    """
    queries = stored(
        _filter_valid_embeddings(queries).withColumn("dimension", size("vector")),
        "queries",
    )
    n_queries, n_components = queries.agg(count("*"), F.sum("dimension")).first()
    n_blocks = math.ceil(
        max(n_queries / SHARD_ROWS, (n_components or 1) / SHARD_COMPONENTS)
    )
    shards = index.where("node = 0").select("shard", size("vector").alias("dimension"))
    shards = stored(shards, "shards")
    n_cells = n_blocks * (1 + (shards.agg(F.max("shard")).first()[0] or 0))

    def group_by_cell(df: DataFrame) -> GroupedData:
        df = df.withColumn("cell", (col("shard") * n_blocks + col("block")).cast("int"))
        return df.repartitionById(min(n_cells, _MAX_SEARCH_TASKS), "cell").groupBy(
            "cell"
        )

    graphs = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
    )
    candidates = (
        group_by_cell(graphs)
        .cogroup(
            group_by_cell(query_blocks.join(broadcast_if_small(shards), "dimension"))
        )
        .applyInArrow(
            lambda graph, block: _search_shard(
                graph, block, k, max(beam_width, 2 * k + 2)
            ),
            "query_id long, vec_id long, score double",
        )
    )
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_n(pairs, k, [desc("score"), "vec_id"], "rank", ["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    return df.where(isnotnull("vec_id") & is_finite & is_nonzero).distinct()


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return unpack_lists(lists)[1].reshape(len(lists), -1)


def _search_shard(graph: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    """Return the top `k` ids per query. Beam search uses float32, so its top hits are rescored."""
    if not len(graph) or not len(queries):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    graph = graph.sort_by("node")
    vectors = _to_matrix(graph["vector"])
    query_vectors = _to_matrix(queries["vector"])
    links = _to_matrix(graph["links"]).astype(np.int64)
    candidates = pruned_graph.search(vectors, links, query_vectors, width)[:, : 4 * k]
    query_idx, rank = np.nonzero(candidates >= 0)
    node_idx = candidates[query_idx, rank]
    components = zip(query_vectors.T.copy(), vectors.T.copy())
    scores = sum(
        query_col[query_idx] * node_col[node_idx] for query_col, node_col in components
    )

    n_ids, vec_ids = unpack_lists(graph["vec_ids"])
    vec_ids = vec_ids[concat_ranges(sizes_to_offsets(n_ids)[node_idx], n_ids[node_idx])]
    query_idx, scores = np.repeat(query_idx, n_ids[node_idx]), np.repeat(
        scores, n_ids[node_idx]
    )
    top_k = (
        pa.table(
            {
                "query_id": queries["vec_id"].take(query_idx),
                "vec_id": vec_ids,
                "score": scores,
            }
        )
        .to_pandas()
        .query("query_id != vec_id")
        .sort_values(["score", "vec_id"], ascending=[False, True])
        .drop_duplicates(["query_id", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.Table.from_pandas(top_k, preserve_index=False)
