"""Tests for chat formatting, using synthetic conversations."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col
from starwright.llm.chat import ChatTemplate, format_conversations
from starwright.llm.corpus import read_table
from tests.llm.corpora import SCHEMAS, pad_rows
from tests.support import collect_column


def test_same_role_turns_share_header_and_loss_spans_cover_only_assistant_text(frame):
    rows = [
        (1, 2, "assistant", "😀 b"),
        (1, 0, "user", "a </turn>"),
        (1, 7, "assistant", "<say>"),
    ]
    (formatted,) = format_conversations(
        frame(SCHEMAS["conversations"], pad_rows(rows))
    ).collect()
    assert (
        formatted.text
        == "<turn>user<say>a <\\/turn></turn>\n<turn>assistant<say>😀 b<say><\\say></turn>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "😀 b",
        "<\\say>",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("|turn|", "turn")])
def test_roles_and_text_cannot_inject_tags(frame, template):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "|turn|>",
        "</turn>\n",
        "<say>",
        "\n",
        "$1",
        "x",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        {
            "role": rng.choice(["user", "assistant", make_adversarial_text()]),
            "text": make_adversarial_text(),
        }
        for _ in range(400)
    ]
    rows = pad_rows([(1, i, *turn.values()) for i, turn in enumerate(turns)])
    formatted_df = format_conversations(frame(SCHEMAS["conversations"], rows), template)
    assert collect_column(formatted_df, template.parse(col("text"))) == [turns]


def test_splits_conversations_by_turn_count_not_turn_number(frame):
    long_rows = [(1, i // 30, "user", f"{i:03}") for i in range(95)]
    sparse_rows = [(2, i * 10**9, "user", "x") for i in range(10)]
    formatted_df = format_conversations(
        frame(SCHEMAS["conversations"], pad_rows(sparse_rows + long_rows[::-1])),
        max_turns=10,
    )
    parts = collect_column(
        formatted_df.orderBy("conv_id", "part"),
        ChatTemplate().parse(col("text"))["text"],
    )
    assert list(map(len, parts)) == [10] * 9 + [5, 10]
    assert sum(parts, []) == [row[3] for row in long_rows + sparse_rows]


def reference_format(turns):
    """Return the expected text and loss spans for ``(role, text)`` turns."""
    text, spans = "", []
    for role, group in groupby(turns, key=lambda turn: turn[0]):
        text += f"<turn>{role}"
        for _, content in group:
            escaped = re.sub(r"<(?=\\*(/?turn|say)>)", r"<\\", content)
            text += f"<say>{escaped}"
            spans += [(len(text) - len(escaped), len(text))] * (role == "assistant")
        text += "</turn>\n"
    return text, spans


@pytest.mark.parametrize("max_turns", [None, 1000])
def test_each_part_matches_reference_and_parses_independently(frame, max_turns):
    rng, texts = random.Random(1), ["x", "", "\ufeff😀", r"\### Assistant: </turn> ok"]
    conversations = {
        size: [
            (rng.choice(["user", "assistant", "assistant", ""]), rng.choice(texts))
            for _ in range(size)
        ]
        for size in (1, 1024, 1025, 50_000)
    }
    rows = [
        (size, i, *turn)
        for size, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        frame(SCHEMAS["conversations"], pad_rows(rows)), max_turns=max_turns
    )
    template, text = ChatTemplate(), col("text")
    parts = formatted_df.select(
        "*", template.parse(text), template.text_under(text, col("loss_spans"))
    ).collect()
    assert len(parts) == (55 if max_turns else 4)
    for size, part, *result in parts:
        turns = conversations[size][part * 1000 :][:max_turns]
        assert result == [
            *reference_format(turns),
            turns,
            "".join(content for role, content in turns if role == "assistant"),
        ]


def test_rejects_ambiguous_tags():
    with pytest.raises(ValueError, match="tags"):
        ChatTemplate("same", "same")
