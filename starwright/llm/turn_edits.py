"""Find the minimum-cost edits that make turn roles alternate, using min-plus products over runs of equal symbols.

Each turn is encoded as a *symbol*: ``s``, ``u`` or ``a`` for the initial of its role, or ``x`` for any other role.
The symbol is upper case if the turn is truncated, and ``-`` if the turn must be deleted. ``$`` ends a conversation.
Roles must match ``(s?(ua)+)?``, which is recognised by a four-state automaton.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby, pairwise

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
UNUSABLE, END = "-", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"

_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


@dataclass(frozen=True)
class Transition:
    """Minimum-cost paths through a span of turns, as matrices indexed by entry and exit state.

    Attributes:
        costs: Minimum cost, or infinity if there is no path.
        ranks: Lexicographic rank of each path's edits among paths from the same entry state. Used to break ties.
        halves, middles: For a product, its two factors and the intermediate state on the best path between them.
    """

    costs: Matrix
    ranks: Matrix
    halves: tuple[Transition, Transition] | None = None
    middles: Matrix = ()

    def then(self, other: Transition) -> Transition:
        """Return the min-plus product of this transition followed by ``other``."""

        def find_best_path(entry_state: int, exit_state: int) -> tuple:
            costs = self.costs[entry_state]
            ranks = self.ranks[entry_state]
            return min(
                (
                    costs[via] + other.costs[via][exit_state],
                    ranks[via],
                    other.ranks[via][exit_state],
                    via,
                )
                for via in STATES
            )

        best_paths = [
            [find_best_path(entry_state, exit_state) for exit_state in STATES]
            for entry_state in STATES
        ]
        return Transition(
            [[path[0] for path in paths] for paths in best_paths],
            [_ranks([path[1:3] for path in paths]) for paths in best_paths],
            (self, other),
            [[path[3] for path in paths] for paths in best_paths],
        )

    def unroll(self, entry_state: int, exit_state: int) -> list[int]:
        """Reconstruct the best path as the states before, between and after the single-symbol transitions."""
        states = [entry_state]
        stack = [(self, exit_state)]
        while stack:
            transition, target = stack.pop()
            if transition.halves:
                left, right = transition.halves
                stack += [
                    (right, target),
                    (left, transition.middles[states[-1]][target]),
                ]
            else:
                states.append(target)
        return states


def _ranks(values: list) -> list[int]:
    return list(map(sorted(values).index, values))


def compose_transitions(transitions: Iterable[Transition]) -> Transition:
    """Return the min-plus product of one or more transitions."""
    return reduce(Transition.then, transitions)


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


class TurnEditor:
    """Finds minimum-cost edits for the given costs, caching the power-of-two transitions of each symbol on first use."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._ways, self._power = cache(self._find_ways), cache(self._find_power)

    def _choices(self, symbol: str, state: int) -> Iterator[tuple[int, int, str]]:
        """Yield ``(exit_state, cost, edit)`` for each edit that can be applied to one symbol."""
        if symbol == END:
            if state in (START, AFTER_ASSISTANT):
                yield START, 0, ""
            return
        yield state, self._costs.delete, DELETE
        if symbol != UNUSABLE:
            penalty = self._costs.truncated * symbol.isupper()
            yield _NEXT_STATE[
                state, _expected_role(state)[0]
            ], self._costs.rerole + penalty, REROLE
            if (state, symbol.lower()) in _NEXT_STATE:
                yield _NEXT_STATE[state, symbol.lower()], penalty, KEEP

    def _find_ways(self, symbol: str, state: int) -> list[tuple[float, str]]:
        """Return the best ``(cost, edits)`` per exit state. A third insertion would only repeat the first's state."""
        paths = [(math.inf, "")] * len(STATES)
        for insertions in range(3):
            for exit_state, cost, edit in self._choices(symbol, state):
                paths[exit_state] = min(
                    paths[exit_state],
                    (
                        insertions * self._costs.insert + cost,
                        INSERT * insertions + edit,
                    ),
                )
            state = _NEXT_STATE[state, _expected_role(state)[0]]
        return paths

    def _find_power(self, symbol: str, log2_length: int) -> Transition:
        if log2_length:
            half = self._power(symbol, log2_length - 1)
            return half.then(half)
        costs, edits = zip(
            *(zip(*self._ways(symbol, entry_state)) for entry_state in STATES)
        )
        return Transition(costs, [_ranks(list(row)) for row in edits])

    def transition(self, symbols: str) -> Transition:
        """Return the transition for one or more symbols. A run of n equal symbols takes at most log n products."""
        runs = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
        return compose_transitions(
            self._power(symbol, bit)
            for symbol, length in runs
            for bit in range(length.bit_length())
            if length >> bit & 1
        )

    def edit(
        self, symbols: str, entry_state: int = START, exit_state: int = START
    ) -> dict:
        """Return the best path's ``cost``, its ``audit`` string of edits, and its ``turns`` as ``(source, role)``.

        ``source`` is the index of the turn's symbol, or None for an inserted turn. ``role`` is None if unchanged.
        """
        transition = self.transition(symbols)
        audit = []
        turns = []
        for source, (state, next_state) in enumerate(
            pairwise(transition.unroll(entry_state, exit_state))
        ):
            for edit in self._ways(symbols[source], state)[next_state][1]:
                audit.append(edit)
                if edit == KEEP:
                    turns.append((source, None))
                elif edit != DELETE:
                    turns.append(
                        (source if edit == REROLE else None, _expected_role(state))
                    )
                    state = _NEXT_STATE[state, _expected_role(state)[0]]
        return {
            "cost": int(transition.costs[entry_state][exit_state]),
            "audit": "".join(audit),
            "turns": turns,
        }
