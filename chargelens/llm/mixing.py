"""Sample a training mixture whose token counts follow hierarchical target weights.

Documents are grouped into the leaves of a tree, for example by domain, then language, then source.
The token budget is allocated top-down, with each node splitting its share among its children by
weight. A child's shortfall is redistributed to its siblings first. Only what the siblings together
cannot cover is redistributed to the parent's siblings.

Each leaf's documents, reshuffled every epoch, form a token stream, and the leaf takes the prefix
that fits its budget. This reduces to a number of full epochs plus a cutoff in the next epoch's
order, so the documents themselves are selected with a lookup and never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from chargelens.llm.tables import (
    document_key,
    stored,
    row_struct,
    with_exclusive_prefix_sums,
)
from chargelens.operators.joins import broadcast_if_small


def lookup(mapping: Mapping[str, str | float], key: Column) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return create_map(*map(lit, chain(*mapping.items())))[key] if mapping else lit(None)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: a column or expression to group by, and weights for its values.

    Weights are relative among siblings. A key is either a value, such as "en", or a path from the
    root, such as "web/en". Paths take precedence. Unlisted values and nulls get the `default` weight.
    """

    value: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The budget is `total_tokens` if set, else `share` of the corpus's tokens.

    Each document is sampled at most `max_epochs` times, and zero-weight branches are excluded. If
    these limits leave too few tokens, the mixture is smaller than the budget.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            w for level in self.levels for w in (level.default, *level.weights.values())
        ]
        amounts = [*weights, self.share, self.total_tokens or 0]
        if (
            not self.levels
            or self.max_epochs < 1
            or not all(amount >= 0 for amount in amounts)
        ):
            raise ValueError(
                "A recipe needs a level, an epoch, and no negative weight or budget"
            )


class Mixture:
    """A sample of documents (`doc_id`, `text`) defined by `config`, with token counts `n_tokens`.

    Sampling is deterministic given the rows and the seed. Null is a regular value at every level.
    Documents with a null or non-positive token count are never sampled. Rows with the same id,
    text and leaf each count towards the supply and are sampled together. Empty input gives an
    empty mixture.

    `leaves` holds each leaf's `path`, `supply` (tokens per epoch), `budget` and `whole_epochs`.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig, n_tokens: Column):
        self._docs, self._recipe = docs, config
        sizes = docs.select(
            document_key(), self._path(), n_tokens.cast("long").alias("n_tokens")
        )
        self._all_sizes = stored(sizes, "sizes")
        self._sizes = self._all_sizes.filter("n_tokens > 0")
        leaf_totals = self._sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
        budgets = _allocate_leaf_budgets(stored(leaf_totals, "supply"), config)
        budgets = stored(
            budgets.withColumn("whole_epochs", expr("budget DIV supply")), "budgets"
        )
        self.leaves = stored(
            budgets.join(self._cuts(budgets), "path", "left"), "leaves"
        )

    def draws(self) -> DataFrame:
        """Return one row per sample: `doc_id`, `path`, `epoch`, `n_tokens` and `n_taken`.

        `n_taken` is less than `n_tokens` only for a leaf's last sample, so that it sums to the
        leaf's budget. Duplicate rows at the cutoff split the remaining tokens, rounded up.
        """
        at_cutoff = (col("epoch") == col("whole_epochs")) & (
            self._place() == col("cut")
        )
        n_taken = when(at_cutoff, col("tokens_at_cut")).otherwise(col("n_tokens"))
        return self._drawn(self._sizes).select(
            "key.doc_id", "path", "epoch", "n_tokens", n_taken.alias("n_taken")
        )

    def documents(self) -> DataFrame:
        """Return the input rows, once per sample. A leaf's last document is not truncated."""
        rows = self._docs.select(row_struct(), document_key(), self._path())
        empty_docs = self._all_sizes.filter("n_tokens IS NULL OR n_tokens <= 0").select(
            "key", "path"
        )
        rows = rows.join(
            broadcast_if_small(stored(empty_docs, "empty")),
            ["key", "path"],
            "left_anti",
        )
        return self._drawn(rows).select("row.*")

    def _path(self) -> Column:
        values = (level.value for level in self._recipe.levels)
        columns = (col(value) if isinstance(value, str) else value for value in values)
        return array(*(column.cast("string") for column in columns)).alias("path")

    def _place(self) -> Column:
        """Return a document's pseudorandom sort key for its leaf's final, partial epoch."""
        return xxhash64(lit(self._recipe.seed), "whole_epochs", "key")

    def _cuts(self, budgets: DataFrame) -> DataFrame:
        """Find the sort key where each leaf's budget runs out, and the tokens to take at that key."""
        partial_epochs = budgets.selectExpr(
            "path", "whole_epochs", "budget % supply AS rest"
        )
        sort_key_totals = (
            self._sizes.join(
                broadcast_if_small(partial_epochs.filter("rest > 0")), "path"
            )
            .groupBy("path", "rest", self._place().alias("cut"))
            .agg(F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows"))
        )
        return (
            with_exclusive_prefix_sums(
                sort_key_totals, ["path"], ["cut"], {"before": col("n_tokens")}
            )
            .filter("before < rest AND rest <= before + n_tokens")
            .selectExpr(
                "path",
                "cut",
                "(rest - before + n_rows - 1) DIV n_rows AS tokens_at_cut",
            )
        )

    def _drawn(self, rows: DataFrame) -> DataFrame:
        n_epochs = col("whole_epochs") + when(self._place() <= col("cut"), 1).otherwise(
            0
        )
        return (
            rows.join(broadcast_if_small(self.leaves), "path")
            .filter(n_epochs > 0)
            .withColumn("epoch", explode(sequence(lit(0), (n_epochs - 1).cast("int"))))
        )


def _weight(level: MixtureLevel, depth: int) -> Column:
    weights = {name: float(weight) for name, weight in level.weights.items()}
    path_weight = lookup(weights, array_join(F.slice("path", 1, depth), "/", ""))
    return coalesce(
        path_weight, lookup(weights, element_at("path", depth)), lit(level.default)
    )


def _allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's `budget`. A node's capacity is its leaves' total tokens across all epochs."""
    weights = [_weight(level, depth) for depth, level in enumerate(config.levels, 1)]
    is_eligible = array_min(array(*weights)) > 0
    capacity = (F.sum("supply") * config.max_epochs).alias("capacity")

    if (total_budget := config.total_tokens) is None:
        total_budget = int((leaves.agg(F.sum("supply")).first()[0] or 0) * config.share)

    def get_nodes_at(depth: int) -> DataFrame:
        return (
            leaves.filter(is_eligible)
            .groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(capacity)
        )

    nodes = get_nodes_at(0).select(
        "path", least("capacity", lit(total_budget)).alias("budget")
    )
    for depth, weight in enumerate(weights, 1):
        children = get_nodes_at(depth).withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth - 1)}
        )
        nodes = _allocate_child_budgets(
            children.join(nodes.toDF("parent", "available"), "parent")
        )
    return leaves.join(nodes, "path", "left").fillna({"budget": 0})


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's `available` budget among its children, in whole tokens.

    Uses weighted max-min fair allocation: children saturate in order of capacity per unit weight,
    and each saturated child raises the rate per unit weight for the rest. Tokens lost to rounding
    are assigned by the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    by_saturation = siblings.orderBy(col("capacity") / col("weight"), "path")
    preceding = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    by_saturation_desc = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = col("available") - coalesce(
        F.sum("capacity").over(preceding), lit(0)
    )
    exact_budget = least("capacity", F.max("rate").over(siblings) * col("weight"))

    has_capacity = col("whole") < col("capacity")
    by_remainder = siblings.orderBy(~has_capacity, col("whole") - col("exact"), "path")
    unallocated = col("available") - F.sum("whole").over(siblings)
    extra_token = (
        has_capacity & (row_number().over(by_remainder) <= unallocated)
    ).cast("long")
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum("weight").over(by_saturation_desc)
        )
        .withColumn("exact", exact_budget)
        .withColumn("whole", floor("exact"))
        .select("path", (col("whole") + extra_token).alias("budget"))
    )
