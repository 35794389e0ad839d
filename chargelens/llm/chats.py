"""Convert chat logs (`conv_id`, `turn`, `role`, `text`) to training text.

Services often log the whole conversation again after every reply, so a log holds many snapshots
that are just a prefix of another. Training on all of them would repeat the early turns.
A rolling hash of each conversation's turn prefixes detects them without comparing any texts.

In all functions, turns are ordered by `turn`, nulls first, with ties broken by a hash of role and
text. Duplicate rows count once. A null role becomes "unknown" and a null text becomes empty. Turns
with a null `conv_id` belong to no conversation and are dropped.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chargelens.llm.tables import (
    with_merge_join_hint,
    stored,
    with_exclusive_prefix_sums,
)
from chargelens.operators.joins import broadcast_if_small, join_null_safe

TURNS_PER_PART = 1024

_TURN_KEY = ("conv_id", "turn", "digest")


class ChatTemplate(NamedTuple):
    """A turn is rendered as `before_role`, its role, `before_text`, its text and `after_text`."""

    before_role: str
    before_text: str
    after_text: str
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def drop_prefix_conversations(chat_log: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_turns` for each conversation that is not a prefix of a longer one.

    Conversations are compared by their roles and texts in order, not by their turn numbers. Among
    duplicates the smallest id is kept, and `n_copies` holds the number of copies.
    """
    return _drop_prefixes(_index_turns(chat_log))


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations: `conv_id`, `part`, `n_turns`, `n_copies` and `text`.

    `trained_spans` holds zero-based, half-open code point ranges covering each trained role's text
    and its end marker. To bound row size, conversations are split into parts of `turns_per_part`
    turns, regardless of turn numbering. Concatenating the parts' texts in order gives the full
    conversation.
    """
    indexed_df = _index_turns(chat_log).withColumn(
        "part", expr(f"place DIV {turns_per_part:d}")
    )
    parts_df = indexed_df.filter(col("place") % turns_per_part == 0).select(
        "conv_id", "part"
    )
    maximal_df = stored(
        parts_df.join(_drop_prefixes(indexed_df).drop("n_turns"), "conv_id"), "maximal"
    )

    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    grouped_df = (
        _assign_parts(chat_log, indexed_df)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    turns = col("turns")
    return grouped_df.join(
        with_merge_join_hint(maximal_df), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        size(turns).alias("n_turns"),
        "n_copies",
        _render_turns(turns, template).alias("text"),
        _training_spans(turns, template).alias("trained_spans"),
    )


def _normalize_turns(chat_log: DataFrame) -> DataFrame:
    normalized_df = chat_log.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return normalized_df.withColumn("digest", xxhash64("role", "text"))


def _index_turns(chat_log: DataFrame) -> DataFrame:
    """Return the distinct turns, without text, with each one's conversation index as `place`."""
    digests_df = stored(
        _normalize_turns(chat_log).select(*_TURN_KEY).distinct(), "turn_digests"
    )
    indexed_df = with_exclusive_prefix_sums(
        digests_df, ["conv_id"], ["turn", "digest"], {"place": lit(1)}
    )
    return stored(indexed_df, "turn_places")


def _assign_parts(chat_log: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Assign each logged turn its `part`. Only turns beyond the first part need a lookup."""
    lookup_df = stored(
        indexed_df.filter("part > 0").select(*_TURN_KEY, "part"), "later_turns"
    )
    turns_df = join_null_safe(
        _normalize_turns(chat_log), broadcast_if_small(lookup_df), _TURN_KEY, "left"
    )
    return turns_df.fillna({"part": 0})


def _drop_prefixes(indexed_df: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations, matched by summing (position, digest) hashes."""
    term = xxhash64("place", "digest").cast("decimal(20, 0)").alias("term")
    terms_df = indexed_df.select("conv_id", col("place").alias("n_turns"), term)
    prefix_sums_df = with_exclusive_prefix_sums(
        terms_df, ["conv_id"], ["n_turns"], {"hash": col("term")}
    )
    prefixes_df = prefix_sums_df.select("n_turns", "hash").distinct()
    return (
        terms_df.groupBy("conv_id")
        .agg(count("*").alias("n_turns"), F.sum("term").alias("hash"))
        .groupBy("n_turns", "hash")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(prefixes_df, ["n_turns", "hash"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    before_role, before_text, after_text = map(lit, template[:3])

    def render(turn: Column) -> Column:
        return concat(before_role, turn.role, before_text, turn.text, after_text)

    return array_join(transform(turns, render), "")


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc.end
            + length(turn.role)
            + len(template.before_role + template.before_text)
        )
        end = start + length(turn.text) + len(template.after_text)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role.isin(*template.trained_roles), extended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, add_turn, lambda acc: acc.spans)
