"""Near-duplicate detection using an exact Jaccard join over a token-group matrix.

Tokens are word shingles. Following Li, Yu and Koudas, "LES3: learning-based exact set similarity
search" (2021), similar texts are grouped, each group stores the union of its tokens, and a text is
compared with a group's members only if its overlap with that union is large enough.

1. Collapse exact duplicates into one node, and prune texts that share too few tokens with the rest
   of the corpus. The remaining texts keep their shared tokens, sorted from rare to common.
2. Cluster texts by an anchor token that near-duplicates share, and split clusters into groups of
   bounded size. In a large cluster, texts are first compared with one central text, and those
   found to be connected skip further comparison with one another.
3. Apply prefix filtering: two similar texts must share one of their rarest tokens. The matrix rows
   for those tokens give the candidate groups that a text probes.
4. Use the probe's overlap with the group's union as an upper bound. If the bound meets the
   threshold, count the exact overlap with each member.

Pruning never changes the final clusters, so the result matches an all-pairs comparison. Joins to
an aggregate are null-safe so that they do not reuse its shuffle, which lets Spark split skewed keys.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chargelens.llm.arrays import unpack_lists, sizes_to_row_indices
from chargelens.llm.shingles import count_shared_shingles, shingle_count, shingle_hashes
from chargelens.llm.tables import (
    with_merge_join_hint,
    document_key,
    stored,
    text_bytes,
    row_struct,
)
from chargelens.operators.components import connected_components, relabel
from chargelens.operators.joins import broadcast_if_small, join_null_safe
from chargelens.operators.union_find import find_component_roots

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)

# Limit task memory: a task holds one group and one slice of that group's probe texts at a time.
GROUP_TEXTS, GROUP_TOKENS = 128, 1 << 18
SLICE_TEXTS, SLICE_TOKENS = 1024, 1 << 20
_NUM_ANCHORS = 3
_COLUMN_BATCH_SIZE = 4096


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join. Each distinct text is represented by its smallest `doc_id`.

    `pairs` has one row per similar pair of distinct texts: `doc_id`, `other_id` and `jaccard`.
    `members` maps each input row's `doc_id` to the `representative_id` of its text.
    """

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id).

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its
    distinct n-grams of `shingle_words` words, or its whole word sequence if it is shorter. Two
    documents match if the Jaccard similarity of their sets is at least `threshold`. Clusters are
    the connected components of those matches.

    Null or blank text has an empty set and matches nothing. Rows that share an id are each
    clustered by their own text. Rows with a null id can join a cluster, but `component_id` is null
    only if the cluster has no other id.
    """
    clustered = _assign_clusters(docs, shingle_words, threshold)
    min_doc_id = F.min("key.doc_id").alias("least")
    cluster_ids = clustered.groupBy("class").agg(min_doc_id, count("*").alias("n"))
    cluster_ids = with_merge_join_hint(
        stored(cluster_ids.where("n > 1").drop("n"), "class_names")
    )
    return clustered.join(cluster_ids, "class", "left").select(
        "key.doc_id",
        "n_shingles",
        coalesce("least", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, with all columns.

    Null ids sort last. Ties between rows with the same id and text are broken by the other columns
    cast to a string. Blank texts are deduplicated only when both id and text are the same.
    """
    clustered = _assign_clusters(docs, shingle_words, threshold)
    sort_key = struct(col("key.doc_id").isNull(), "key")
    unclustered_key = when(col("class").isNull(), col("key"))
    representatives = clustered.groupBy("class", unclustered_key).agg(
        F.min(sort_key)["key"].alias("key")
    )
    first_row = min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    rows = docs.select(document_key(), row_struct()).groupBy("key").agg(first_row)
    return rows.join(with_merge_join_hint(representatives.select("key")), "key").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> SimilarityJoinResult:
    """Return all similar pairs that underlie the clusters from `cluster_near_duplicates`.

    Exact duplicates produce no pairs, but the pair count is quadratic in the size of a group of
    near-duplicates.
    """
    threshold = _to_fraction(threshold)
    sizes, ranked = _build_ranked_sets(docs, shingle_words, threshold)
    pairs = _find_text_pairs(ranked, threshold)
    rows = sizes.select("key.*")
    representatives = stored(
        rows.groupBy("text_hash").agg(F.min("doc_id").alias("name")), "text_names"
    )
    return SimilarityJoinResult(
        pairs.join(representatives.toDF("a", "doc_id"), "a")
        .join(representatives.toDF("b", "other_id"), "b")
        .select("doc_id", "other_id", "jaccard"),
        rows.join(representatives, "text_hash").selectExpr(
            "doc_id", "name AS representative_id"
        ),
    )


def count_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `n_links` (the number of other rows it matches).

    Every row counts regardless of its id; null or blank text has no matches. Exact duplicates are
    counted without generating pairs, and near-duplicates cost the same as in `find_similar_pairs`.
    """
    threshold = _to_fraction(threshold)
    sizes, ranked = _build_ranked_sets(docs, shingle_words, threshold)
    rows = sizes.selectExpr("key.doc_id", "key.text_hash AS node", "n_shingles")
    text_counts = stored(rows.where("n_shingles > 0").groupBy("node").count(), "copies")
    match_counts = (
        _find_text_pairs(ranked, threshold)
        .selectExpr("stack(2, a, b, b, a) AS (node, partner)")
        .join(with_merge_join_hint(text_counts.toDF("partner", "n")), "partner")
        .select("node", "n")
        .union(text_counts.where("count > 1").selectExpr("node", "count - 1"))
        .groupBy("node")
        .agg(F.sum("n").alias("n_links"))
    )
    rows_with_counts = join_null_safe(
        rows, with_merge_join_hint(match_counts), ["node"], "left"
    )
    return rows_with_counts.drop("node").fillna({"n_links": 0})


def _find_text_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair of texts (`a`, `b`) once, with its `jaccard` similarity."""
    empty_components = ranked.selectExpr("node", "node AS component").limit(0)
    pairs = _cogroup_candidates(
        _assign_groups(ranked, empty_components), threshold
    ).applyInArrow(
        lambda group, probes: _verify_candidates(group, probes, threshold),
        "a long, b long, jaccard double",
    )
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
    ).distinct()


def _to_fraction(threshold: Fraction | float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _meets_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _min_overlap(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}")


def _assign_clusters(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `key`, `n_shingles` and cluster label `class` (null for an empty set)."""
    threshold = _to_fraction(threshold)

    def find_spanning_edges(group: pa.Table, probes: pa.Table) -> pa.Table:
        """Reduce the group's verified pairs to one edge per text, preserving connectivity."""
        a, b, _ = (
            column.to_numpy()
            for column in _verify_candidates(group, probes, threshold).columns
        )
        return pa.table(list(find_component_roots(a, b)), names=["a", "b"])

    sizes, ranked = _build_ranked_sets(docs, width, threshold)
    initial_components = connected_components(_links_to_centres(ranked, threshold))
    cogrouped = _cogroup_candidates(
        _assign_groups(ranked, initial_components), threshold
    )
    edges = cogrouped.applyInArrow(find_spanning_edges, "a long, b long").union(
        initial_components
    )
    labelled = sizes.withColumn(
        "class", when(col("n_shingles") > 0, col("key.text_hash"))
    )
    return relabel(labelled, "class", connected_components(edges))


def _build_ranked_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `key` and `n_shingles`, and the sorted token sets of candidate texts."""
    texts = docs.select(document_key(), text_bytes())
    sizes = texts.select("key", shingle_count(col("text"), width).alias("n_shingles"))
    sizes = stored(sizes, "set_sizes")
    sets = stored(_build_candidate_sets(texts, sizes, width, threshold), "sets")
    return sizes, stored(_sort_tokens_by_frequency(sets, threshold), "ranked_sets")


def _build_candidate_sets(
    texts: DataFrame, sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `tokens` of each distinct text with enough shared shingles to have a match."""
    node = col("key.text_hash").alias("node")
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = (
        sizes.groupBy(node)
        .agg(
            F.min("key.doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")
        )
        .join(
            count_shared_shingles(texts.select(node, "text"), width, total_shingles),
            "node",
        )
        .where(col("n_shared") >= _min_overlap(threshold))
        .select(
            struct("doc_id", col("node").alias("text_hash")).alias("key"), "n_shingles"
        )
    )
    return (
        texts.join(with_merge_join_hint(stored(candidates, "linkable")), "key")
        .dropDuplicates(["key"])
        .select(node, "n_shingles", shingle_hashes(col("text"), width).alias("tokens"))
    )


def _sort_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's shared `tokens` in one global order, from rare to common.

    Any matching set must contain one of the first `prefix` tokens. A set's core starts at the
    frequency bucket of the last prefix token. The `anchors` are the core's first tokens: a MinHash
    sample of the core that near-duplicates mostly share.
    """
    exploded = sets.select("node", "n_shingles", explode("tokens").alias("token"))
    frequency_bucket = floor(log2("count")).cast("byte").alias("magnitude")
    shared_tokens = (
        exploded.groupBy("token")
        .count()
        .where("count > 1")
        .select("token", frequency_bucket)
    )
    prefix_bucket = element_at("ranked.magnitude", col("prefix"))
    sorted_sets = (
        join_null_safe(
            exploded, with_merge_join_hint(shared_tokens), ["token"], "inner"
        )
        .groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("magnitude", "token"))).alias("ranked"))
        .withColumn(
            "prefix", (size("ranked") - _min_overlap(threshold) + 1).cast("int")
        )
        .where("prefix > 0")
        .withColumn("core", array_position("ranked.magnitude", prefix_bucket))
    )
    return sorted_sets.selectExpr(
        "node",
        "n_shingles",
        "prefix",
        "ranked.token AS tokens",
        f"slice(ranked.token, int(core), {_NUM_ANCHORS}) AS anchors",
        "(size(ranked) - core + 1) / n_shingles AS core_share",
    )


def _links_to_centres(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges from each hot anchor's texts to its most representative text."""
    anchored = ranked.withColumn("anchor", explode("anchors"))
    hot_anchors = anchored.groupBy("anchor").agg(
        F.max(struct("core_share", "node"))["node"].alias("node"),
        count("*").alias("n_texts"),
    )
    hot_anchors = stored(hot_anchors.where(col("n_texts") > GROUP_TEXTS), "crowds")
    centres = ranked.join(broadcast_if_small(hot_anchors), "node").select(
        "anchor", struct("node", "n_shingles", "tokens").alias("centre")
    )
    overlap = size(array_intersect("tokens", "centre.tokens")).cast("long")
    return (
        anchored.join(broadcast_if_small(stored(centres, "centres")), "anchor")
        .where(
            _meets_threshold(
                overlap, col("n_shingles") + col("centre.n_shingles"), threshold
            )
        )
        .selectExpr("node AS a", "centre.node AS b")
    )


def _parts_needed(n_tokens: Column, max_texts: int, max_tokens: int) -> Column:
    return ceil(greatest(count("*") / max_texts, F.sum(n_tokens) / max_tokens))


def _assign_groups(ranked: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each set to a `part` of its component (flagged `connected`), or else of its anchor."""
    clustered = ranked.join(broadcast_if_small(components), "node", "left").selectExpr(
        "node",
        "n_shingles",
        "prefix",
        "tokens",
        "coalesce(component, anchors[0]) AS cluster",
        "component IS NOT NULL AS connected",
    )
    cluster_sizes = clustered.groupBy("cluster").agg(
        count("*").alias("n_texts"),
        _parts_needed(size("tokens"), GROUP_TEXTS, GROUP_TOKENS).alias("n_parts"),
    )
    clustered = join_null_safe(
        clustered, with_merge_join_hint(cluster_sizes), ["cluster"], "inner"
    )
    return clustered.withColumns(
        {"part": pmod("node", "n_parts"), "n_tokens": size("tokens")}
    )


def _visits(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate groups (`cluster`, `part`) that each `node` must probe.

    Uses positional filtering: two sets can only overlap from their first shared token onwards,
    which gives an upper bound, `reach`, on the size of a matching set. For each pair of clusters,
    only the smaller probes the larger, and an already connected cluster does not probe itself.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = members.select(
        "*", posexplode(F.slice("tokens", 1, "prefix")).alias("at", "token")
    )
    postings = postings.drop("tokens").withColumn(
        "reach",
        expr(
            f"bigint(n_tokens - at) * {numerator + denominator} DIV {numerator} - n_shingles"
        ),
    )
    matrix = postings.groupBy("token", "n_texts", "cluster", "n_parts").agg(
        F.max("reach").alias("reach"), F.min("n_shingles").alias("n_shingles")
    )
    candidates = (
        postings.alias("own")
        .join(
            with_merge_join_hint(matrix).alias("other"),
            expr("own.token <=> other.token"),
        )
        .where("own.n_shingles <= other.reach AND other.n_shingles <= own.reach")
        .where(
            "(own.n_texts, own.cluster) < (other.n_texts, other.cluster)"
            " OR own.cluster = other.cluster AND own.n_texts > 1 AND NOT connected"
        )
        .selectExpr(
            "node",
            "n_tokens",
            "other.cluster",
            "IF(own.cluster = other.cluster, part, 0) AS first_part",
            "other.n_parts",
        )
    )
    return candidates.distinct().selectExpr(
        "node",
        "n_tokens",
        "cluster",
        "explode(sequence(first_part, n_parts - 1)) AS part",
    )


def _cogroup_candidates(members: DataFrame, threshold: Fraction) -> PandasCogroupedOps:
    """Cogroup each group's members and token union with each slice of its probe texts."""
    group_keys = ["cluster", "part"]
    text_columns = ["node", "n_shingles", "tokens"]
    members = stored(members, "members")
    candidates = stored(_visits(members, threshold), "visits")
    n_slices = _parts_needed(col("n_tokens"), SLICE_TEXTS, SLICE_TOKENS).alias(
        "n_slices"
    )
    groups = (
        members.groupBy(*group_keys)
        .agg(collect_list(struct(*text_columns)).alias("members"))
        .join(candidates.groupBy(*group_keys).agg(n_slices), group_keys)
        .withColumn("union", sort_array(array_distinct(flatten("members.tokens"))))
    )
    groups = stored(groups, "groups")
    probes = (
        candidates.join(
            with_merge_join_hint(groups.select(*group_keys, "n_slices")), group_keys
        )
        .join(members.select(*text_columns), "node")
        .select(
            *group_keys,
            pmod(xxhash64("node"), "n_slices").alias("slice"),
            *text_columns,
        )
    )
    return (
        groups.withColumn("slice", explode(sequence(lit(0), col("n_slices") - 1)))
        .groupBy(*group_keys, "slice")
        .cogroup(probes.groupBy(*group_keys, "slice"))
    )


def _verify_candidates(
    group: pa.Table, probes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the matching probe-member pairs (`a`, `b`) with their `jaccard` similarity."""
    a = np.empty(0, np.int64)
    b = np.empty(0, np.int64)
    jaccard = np.empty(0)
    if len(probes):
        union = group["union"][0].values.to_numpy()
        members = group["members"][0].values
        member_sizes = members.field("n_shingles").to_numpy()
        rows, _ = _token_matrix_indices(probes["tokens"], union)
        max_overlaps = np.bincount(rows, minlength=len(probes))
        best_size_sums = probes["n_shingles"].to_numpy() + np.maximum(
            max_overlaps, member_sizes.min()
        )
        probes = probes.filter(
            _meets_threshold(max_overlaps, best_size_sums, threshold)
        )
    if len(probes):
        overlaps = _count_overlaps(probes["tokens"], members.field("tokens"), union)
        size_sums = probes["n_shingles"].to_numpy()[:, None] + member_sizes
        probe_idx, member_idx = np.nonzero(
            _meets_threshold(overlaps, size_sums, threshold)
        )
        a = probes["node"].to_numpy()[probe_idx]
        b = members.field("node").to_numpy()[member_idx]
        jaccard = (overlaps / (size_sums - overlaps))[probe_idx, member_idx]
    return pa.table({"a": a, "b": b, "jaccard": jaccard}).filter(a != b)


def _token_matrix_indices(
    sets: pa.Array, union: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and union position of each token found in the sorted `union`."""
    sizes, tokens = unpack_lists(sets)
    positions = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    in_union = union[positions] == tokens
    return sizes_to_row_indices(sizes)[in_union], positions[in_union]


def _count_overlaps(
    probes: pa.Array, members: pa.Array, union: np.ndarray
) -> np.ndarray:
    """Count the tokens each probe shares with each member by multiplying incidence matrices."""

    def build_incidence(
        n_sets: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_sets, min(_COLUMN_BATCH_SIZE, len(union) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        return matrix

    left, right = (
        (len(sets), *_token_matrix_indices(sets, union)) for sets in (probes, members)
    )
    return sum(
        (build_incidence(*left, start) @ build_incidence(*right, start).T).astype(
            np.int64
        )
        for start in range(0, len(union), _COLUMN_BATCH_SIZE)
    )
