"""Tests for conversation repair against brute-force and dynamic programming references, using synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from starwright.llm.conversation_repair import repair_conversations
from starwright.llm.turn_edits import EditCosts, Transition, TurnEditor
from tests.llm.corpora import SCHEMAS, pad_rows


def edit_options(symbol, costs):
    """Return ``(edit, cost, new role initial)`` for each edit that can be applied to a turn."""
    penalty = costs.truncated * symbol.isupper()
    non_delete_edits = [
        ("K", penalty, symbol.lower()),
        *(("R", costs.rerole + penalty, initial) for initial in "ua"),
    ]
    return [("D", costs.delete, ""), *(non_delete_edits if symbol != "-" else [])]


def brute_force_best_script(symbols, costs):
    insertions = [
        ("I" * len(inserted), costs.insert * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua", "au")
    ]
    steps = [
        insertions,
        *(
            options
            for symbol in symbols
            for options in (edit_options(symbol, costs), insertions)
        ),
    ]
    scripts = (tuple(zip(*script)) for script in product(*steps))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(edit_costs), "".join(edits))
        for edits, edit_costs, initials in scripts
        if is_valid("".join(initials))
    )


def dp_best_script(symbols, costs=EditCosts()):
    """Return the optimal ``(cost, audit, initials)`` by dynamic programming over suffixes, keyed by previous role."""
    next_roles = {"": "su", "s": "u", "u": "a", "a": "u"}

    def relax_insertions(best):
        for _ in range(2):
            for prev_role, next_role in (
                (prev_role, allowed[-1])
                for prev_role, allowed in next_roles.items()
                if allowed[-1] in best
            ):
                cost, audit, initials = best[next_role]
                best[prev_role] = min(
                    best.get(prev_role, (1e18,)),
                    (cost + costs.insert, f"I{audit}", next_role + initials),
                )
        return best

    best = relax_insertions({"": (0, "", ""), "a": (0, "", "")})
    for symbol in reversed(symbols):
        candidates = defaultdict(list)
        for prev_role, (edit, edit_cost, initial) in product(
            next_roles, edit_options(symbol, costs)
        ):
            if initial in next_roles[prev_role]:
                cost, audit, initials = best[initial or prev_role]
                candidates[prev_role].append(
                    (cost + edit_cost, edit + audit, initial + initials)
                )
        best = relax_insertions(
            {prev_role: min(scripts) for prev_role, scripts in candidates.items()}
        )
    return best[""]


def reference_report(conv_id, rows):
    """Build the expected repair report for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    defects, symbols, seen = [], "", set()
    for *_, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        role_initial = role[0] if role[:1] in tuple("sua") else "x"
        defects.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" if last_char not in ".!?" else ""
        )
        symbols += {"": role_initial, "t": role_initial.upper()}.get(defects[-1], "-")
        seen.add((role, text))
    cost, audit, initials = dp_best_script(symbols)
    source_rows = iter(rows)
    roles = ({"u": "user", "a": "assistant"}.get(initial) for initial in initials)
    lines = []
    for edit in audit:
        *_, role, text = ("", "") if edit == "I" else next(source_rows)
        if edit != "D":
            new_role = next(roles)
            lines.append(f"{role if edit == 'K' else new_role}:{text}")
    turns = {turn for is_numbered, turn, *_ in rows if is_numbered}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        n_gaps,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    )


def reference_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [reference_report(*conversation) for conversation in conversations.items()]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_finds_minimum_cost_script_with_lexicographic_tie_break(costs):
    editor, rng = TurnEditor(costs), random.Random(0)
    short_sequences = [
        "".join(symbols)
        for size in range(3)
        for symbols in product("suaxSUAX-", repeat=size)
    ]
    for symbols in short_sequences + [
        "".join(rng.choices("suaxUA-", k=3)) for _ in range(12)
    ]:
        result = editor.edit(f"{symbols}$")
        assert (result["cost"], result["audit"]) == brute_force_best_script(
            symbols, costs
        )
    for _ in range(300):
        symbols = "".join(
            rng.choice("suauaxSUAX-") * rng.choice([1, 1, 2, 3, 7, 22])
            for _ in range(8)
        )
        result = editor.edit(f"{symbols}$")
        assert (result["cost"], result["audit"]) == dp_best_script(symbols, costs)[:2]


def test_long_runs_use_repeated_squaring_with_cached_powers(monkeypatch):
    editor = TurnEditor(EditCosts())
    calls = []
    original_then = Transition.then
    monkeypatch.setattr(
        Transition, "then", lambda *args: calls.append(1) or original_then(*args)
    )
    assert (
        editor.transition("u" * 2**16 + "$").costs[0][0] == 3 * 2**15
        and len(calls) == 17
    )
    editor.transition("u" * (2**10 + 2) + "$")
    assert len(calls) == 19


def test_repaired_messages_keep_source_turn_numbers(frame):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "assistant", "Hi!"),
        (1, 4, "assistant", "Hi!"),
        (1, 5, "user", " "),
    ]
    (repaired,) = repair_conversations(
        frame(SCHEMAS["conversations"], pad_rows(rows))
    ).collect()
    assert repaired[:-1] == (1, 0, 1, 2, 1, 1, 0, 2, 11, "KIKDD")
    assert repaired.messages == [
        (0, "system", "Be kind."),
        (None, "user", ""),
        (1, "assistant", "Hi!"),
    ]


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
