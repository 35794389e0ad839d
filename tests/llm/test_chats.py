"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from chargelens.llm import chats, queries
from tests.llm.corpora import (
    collect_multiset,
    read_sample_rows,
    table,
    with_clashing_columns,
)

LOG_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = chats.ChatTemplate("[", "]", ";")


def test_drops_prefix_and_duplicate_conversations(spark, many_partitions):
    rng = random.Random(4)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = [tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(250)]
    long_conv = tuple(rng.choices(messages, k=600))
    convs += [long_conv, long_conv[:599], long_conv[:300], long_conv[1:], long_conv]
    rows = [
        (conv_id, conv_id + 3 * position, *turn)
        for conv_id, turns in enumerate(convs)
        for position, turn in enumerate(turns)
    ]
    prefixes = {turns[:length] for turns in convs for length in range(len(turns))}
    expected = [
        (convs.index(conv), len(conv), convs.count(conv))
        for conv in {*convs} - prefixes
    ]
    log_df = table(spark, rows + rows[:40], LOG_SCHEMA)
    assert collect_multiset(chats.drop_prefix_conversations(log_df)) == Counter(
        expected
    )


def test_format_chats_marks_assistant_spans(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "🙂 yo")]
    rows += [(2, *row[1:]) for row in rows]
    rows += [(2, 2, "user", "x" * 100_000), (2, 3, "assistant", "")]
    rows += [
        (3, None, None, "first"),
        (3, 0, "assistant", None),
        (3, 0, "assistant", None),
    ]
    rows += [(None, 0, "user", "stray")]
    log_df = with_clashing_columns(table(spark, rows, LOG_SCHEMA))
    assert sorted(
        chats.format_chats(log_df, SHORT_TEMPLATE, turns_per_part=3).collect()
    ) == [
        (2, 0, 3, 1, f"[user]hi;[assistant]🙂 yo;[user]{'x' * 100_000};", [(20, 25)]),
        (2, 1, 1, 1, "[assistant];", [(11, 12)]),
        (3, 0, 2, 1, "[unknown]first;[assistant];", [(26, 27)]),
    ]


def test_turn_number_ties_are_broken_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert chats.drop_prefix_conversations(
        table(spark, rows, LOG_SCHEMA)
    ).collect() == [(1, 2, 2)]


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [(1, -5, "user", "a"), (1, 3000, "assistant", "b"), (1, 10**12, "user", "c")]
    assert chats.format_chats(
        table(spark, rows, LOG_SCHEMA), SHORT_TEMPLATE
    ).collect() == [(1, 0, 3, 1, "[user]a;[assistant]b;[user]c;", [(19, 21)])]


@pytest.mark.parametrize("number", [None, 7])
def test_part_size_is_bounded_when_turn_numbers_tie(spark, number):
    rows = [(1, number, "user", f"line {n}") for n in range(250)]
    log_df = table(spark, rows + rows[:90], LOG_SCHEMA)
    (full_chat,) = chats.format_chats(log_df, SHORT_TEMPLATE).collect()
    parts = sorted(
        chats.format_chats(log_df, SHORT_TEMPLATE, turns_per_part=100).collect()
    )
    assert [(row.part, row.n_turns) for row in parts] == [(0, 100), (1, 100), (2, 50)]
    assert "".join(row.text for row in parts) == full_chat.text


def test_empty_log_returns_no_chats(spark):
    assert chats.format_chats(table(spark, [], LOG_SCHEMA)).collect() == []


def test_query_trained_spans_match_assistant_replies(spark, sample_folder):
    turns = read_sample_rows(sample_folder, "conversations", "role", "text")
    formatted = queries.formatted_chats(spark, sample_folder).collect()
    span_texts = {
        row.text[start:end] for row in formatted for start, end in row.trained_spans
    }
    assert span_texts == {
        f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
    }
