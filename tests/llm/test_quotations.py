"""Tests for linking replies to the messages they quote. All chat turns are synthetic."""

from random import Random

import pytest

from jsonquay.llm.quotations import format_chats, link_replies
from jsonquay.scratch import materialize
from tests.helpers import get_physical_plan
from tests.llm.corpora import create_test_df, generate_text

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_BLOCK_MESSAGE = "Try this:\n```\n>>> print('where do the swallows nest')\n```"
THREAD = [
    (1, 0, "ann", "Where do the swallows nest? I saw some over the barn."),
    (1, 1, "bob", "Has anyone seen my ladder"),
    (
        1,
        2,
        "cy",
        "Ann wrote:\r\n\r\n> WHERE do the\r\n> swallows nest?\r\n\r\nUnder the eaves.",
    ),
    (
        1,
        3,
        "dee",
        "> Has anyone seen my ladder\nBehind the shed.\n> A line of a book.\nReally.",
    ),
    (
        1,
        4,
        "ann",
        ">> I saw some over the barn.\n> Under the eaves.\nThank you kindly.",
    ),
    (1, 5, "eve", "> > Behind the shed.\n> A message that got lost.\nNot any more."),
    (1, 6, None, CODE_BLOCK_MESSAGE),
    (1, 7, "bob", "> Words said only later.\nEarly."),
    (1, 8, "cy", "Words said only later."),
]
EDGE_CASE_MESSAGES = [
    (2, 0, "ann", "> Under the eaves.\nAnother conversation."),
    (2, 0, "ann", "> Under the eaves.\nAnother conversation."),
    (2, None, "bob", None),
    (2, 1, "bob", ""),
    (2, 1, "cy", ""),
    (None, 0, "ann", generate_text(1, 50_000)),
    (None, 1, "bob", ">" * 5000 + generate_text(1, 50_000) + "\nLong."),
]
PARENT_TURNS = [None] + [
    Random(n).choice([0, n - 1, n - 1, n // 2]) for n in range(1, 150)
]
REPLY_TREE = [
    (3, turn, "ann", f"> This is message {parent}.\nThis is message {turn}.")
    for turn, parent in enumerate(PARENT_TURNS)
]


@pytest.fixture(scope="module")
def linked(spark):
    linked_df = link_replies(
        create_test_df(spark, THREAD + EDGE_CASE_MESSAGES + REPLY_TREE, MESSAGES_SCHEMA)
    )
    assert not any(
        operator in get_physical_plan(linked_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )
    return materialize(linked_df)


def get_conversation_rows(linked_df, conv_id, *columns):
    rows = (
        linked_df.filter(linked_df.conv_id.eqNullSafe(conv_id))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    return [tuple(row[name] for name in columns) for row in rows]


def test_replies_are_threaded_under_quoted_messages(linked):
    assert get_conversation_rows(
        linked, 1, "turn", "reply_to", "depth", "quoted_turns", "text"
    ) == [
        (0, None, 0, [], THREAD[0][3]),
        (2, 0, 1, [0], "Under the eaves."),
        (4, 2, 2, [0, 2], "Thank you kindly."),
        (1, None, 0, [], THREAD[1][3]),
        (3, 1, 1, [1], "Behind the shed.\nReally."),
        (5, 3, 2, [3], "Not any more."),
        (6, None, 0, [], CODE_BLOCK_MESSAGE),
        (7, None, 0, [], "Early."),
        (8, None, 0, [], "Words said only later."),
    ]


def test_handles_edge_case_messages(linked):
    assert get_conversation_rows(linked, 2, "turn", "reply_to", "text") == [
        (0, None, "Another conversation."),
        (1, None, ""),
        (1, None, ""),
        (None, None, ""),
    ]
    assert get_conversation_rows(linked, None, "reply_to", "quote_levels", "text") == [
        (None, 0, generate_text(1, 50_000)),
        (0, 5000, "Long."),
    ]


def test_large_reply_tree_is_ordered_depth_first(linked):
    def walk(turn, depth):
        yield turn, PARENT_TURNS[turn], depth
        for reply in (
            reply for reply, parent in enumerate(PARENT_TURNS) if parent == turn
        ):
            yield from walk(reply, depth + 1)

    assert get_conversation_rows(linked, 3, "turn", "reply_to", "depth") == list(
        walk(0, 0)
    )


def test_long_conversations_are_formatted_in_parts(linked):
    parts = format_chats(linked.filter("conv_id = 1"), 6).orderBy("part").collect()
    assert [part.turns for part in parts] == [[0, 2, 4, 1, 3, 5], [6, 7, 8]]
    assert parts[1].text.startswith(
        f"<|unknown|>\n{CODE_BLOCK_MESSAGE}<|end|>\n<|bob|>\nEarly.<|end|>\n<|cy|>"
    )


def test_empty_input_returns_no_chats(spark):
    assert not format_chats(
        link_replies(create_test_df(spark, [], MESSAGES_SCHEMA))
    ).collect()
