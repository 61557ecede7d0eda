"""Test exploding repaired conversations into one row per turn. All turns are synthetic."""

import hashlib
import random

import pytest

from starwright.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from tests.llm.corpora import SCHEMAS, pad_rows
from tests.llm.test_conversation_repair import reference_report
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("turns_per_part", [2, 100])
def test_turns_are_numbered_consecutively_and_reconstruct_repaired_conversation(
    frame, turns_per_part
):
    rng = random.Random(0)
    roles = ["user", "assistant", "system"]
    texts = ["", "cut", *(f"{n}." for n in range(9))]
    conversations = {
        conv_id: [
            (2 * turn, rng.choice(roles), rng.choice(texts))
            for turn in range(rng.randint(1, 8))
        ]
        for conv_id in [None, *range(30)]
    }
    conversations[99] = [(turn, "user", " ") for turn in range(5)]
    rows = pad_rows(
        [
            (conv_id, *row)
            for conv_id, input_turns in conversations.items()
            for row in input_turns
        ]
    )

    repaired_df = repair_conversations(
        frame(SCHEMAS["conversations"], rows), turns_per_part=turns_per_part
    )
    turns = collect_sorted_rows(explode_repaired_turns(repaired_df))

    for conv_id, input_turns in conversations.items():
        output_turns, text_by_turn = sorted(
            row[1:] for row in turns if row[0] == conv_id
        ), {turn: text for turn, _, text in input_turns}
        assert [turn for turn, *_ in output_turns] == list(range(len(output_turns)))
        assert all(
            text == text_by_turn.get(source_turn, "")
            for _, _, text, source_turn in output_turns
        )
        transcript = "\n".join(f"{role}:{text}" for _, role, text, _ in output_turns)
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == reference_report(conv_id, input_turns)[-1]
        )


def test_empty_input_returns_no_turns(frame):
    assert explode_repaired_turns(
        repair_conversations(frame(SCHEMAS["conversations"], []))
    ).isEmpty()
