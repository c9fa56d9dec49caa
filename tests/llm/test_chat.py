"""Tests for chat formatting, using synthetic conversation turns."""

from __future__ import annotations

import random
from collections import Counter

from staylift.llm.chat import ChatTemplate, format_conversations
from staylift.llm.queries import formatted_chats
from staylift.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

BRACKET_TEMPLATE = ChatTemplate("[", ":", "]")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def test_drops_duplicate_and_prefix_conversations(spark, crowded):
    rng, conversations = random.Random(8), []
    for _ in range(25):
        all_turns = [
            ("user", "hi"),
            *((rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(9)),
        ]
        conversations += [tuple(all_turns[: rng.randint(1, 10)]) for _ in range(3)]
    rows = [
        (conv_id, conv_id % 3 + 2 * turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    expected = {
        conversations.index(turns): (
            "".join(f"[{role}:{text}]" for role, text in turns),
            copies,
        )
        for turns, copies in Counter(conversations).items()
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    }

    parts = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))),
        BRACKET_TEMPLATE,
        turns_per_part=5,
    ).toPandas()
    actual = (
        parts.sort_values("part")
        .groupby("conv_id")
        .agg({"text": "".join, "copies": "max"})
    )
    assert {conv_id: tuple(row) for conv_id, *row in actual.itertuples()} == expected
    assert parts.n_turns.max() == 3


def test_renders_text_and_loss_spans_for_edge_cases(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "yes"),
        (1, 1, "assistant", "yes"),
        (1, 2, "assistant", None),
    ]
    rows += [
        (2, 0, "user", "tie"),
        (2, 0, "system", "tie"),
        (2, None, None, ""),
        (None, 0, "user", "nobody's"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (4, 0, "user", f"{long_text}!"),
        (5, 7, "user", "😀"),
    ]
    result_df = format_conversations(
        make_turns_df(spark, rows), BRACKET_TEMPLATE
    ).select("conv_id", "text", "loss_spans")
    assert collect_sorted_rows(result_df) == [
        (
            1,
            "[user:😀][assistant:yes][assistant:]",
            [{"start": 19, "end": 23}, {"start": 34, "end": 35}],
        ),
        (2, "[:][system:tie][user:tie]", []),
        (3, f"[user:{long_text}]", []),
        (4, f"[user:{long_text}!]", []),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_renders_sample_data_as_chatml(spark, small_dir):
    chats = formatted_chats(spark, small_dir).collect()
    assert chats and all(
        chat.text.count("<|im_start|>") == chat.n_turns for chat in chats
    )
    for chat in chats:
        for start, end in chat.loss_spans:
            assert chat.text[:start].endswith("<|im_start|>assistant\n") and chat.text[
                :end
            ].endswith("<|im_end|>\n")
