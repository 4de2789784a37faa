"""Minimum-cost edits that make conversation roles alternate, using dynamic programming with square-root checkpoints.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. This state
machine has four states, so the remaining cost from any row is a vector of four values. A backward pass checkpoints
that vector every sqrt(n) rows. The forward pass recomputes one block at a time from its checkpoint and picks the
alphabetically first edit on an optimal path. Transitions are deterministic, so this also produces the
lexicographically smallest optimal edit sequence.

Each row is encoded as one character: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for any other
role, in upper case if the row is truncated; or ``DOOMED`` if it must be deleted. ``END`` follows the last row.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

DOOMED, END = "x", "$"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
TERMINAL_COSTS = (0,) * len(STATES)

Costs = Sequence[float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; retaining a truncated row adds the ``truncated`` penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """An edit operation: its initial (Delete, Insert, Keep or Rerole), cost, next state and assigned role."""

    letter: str
    cost: int
    state: int
    role: str | None = None


class EditPlanner:
    """Plans edits for a full conversation, or for a segment given its initial state and terminal costs."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self._edits = {
            code: [_candidate_edits(code, state, costs) for state in STATES]
            for code in "suaoSUAO" + DOOMED + END
        }

    def cheapest_edits(
        self, codes: str, state: int = START, terminal_costs: Costs = TERMINAL_COSTS
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits in order, keeping about 2 * sqrt(n) cost vectors in memory for n rows."""
        stride = math.isqrt(len(codes)) + 1
        starts = range(0, len(codes), stride)
        checkpoints = [terminal_costs]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self.costs_before(codes[start : start + stride], checkpoints[-1])
            )
        for start in starts:
            block = codes[start : start + stride]
            cost_vectors = list(
                accumulate(reversed(block), self._step_back, initial=checkpoints.pop())
            )[::-1]
            row = 0
            while row < len(block):
                edit = self._first_tight(
                    block[row], state, *cost_vectors[row : row + 2]
                )
                row = row + (edit.letter != "I")
                state = edit.state
                if edit.letter:
                    yield edit

    def costs_before(self, codes: str, terminal_costs: Costs = TERMINAL_COSTS) -> Costs:
        """Return the minimum remaining cost from each state at the start of these rows."""
        return reduce(self._step_back, reversed(codes), terminal_costs)

    def crossing_costs(self, codes: str) -> list[Costs]:
        """Return the minimum-cost transition matrix for these rows, indexed by start state and end state."""
        basis_vectors = (
            [0.0 if state == end_state else math.inf for state in STATES]
            for end_state in STATES
        )
        return list(
            zip(
                *(
                    self.costs_before(codes, terminal_costs)
                    for terminal_costs in basis_vectors
                )
            )
        )

    def _step_back(self, next_costs: Costs, code: str) -> Costs:
        costs, inserts = [math.inf] * len(STATES), []
        for state, edits in enumerate(self._edits[code]):
            for edit in edits:
                if edit.letter == "I":
                    inserts.append((state, edit))
                else:
                    costs[state] = min(costs[state], edit.cost + next_costs[edit.state])
        # Inserts only transition to the last two states, so relaxing those first also handles consecutive inserts.
        for state, edit in reversed(inserts):
            costs[state] = min(costs[state], edit.cost + costs[edit.state])
        return costs

    def _first_tight(
        self, code: str, state: int, costs: Costs, next_costs: Costs
    ) -> Edit:
        edits = self._edits[code][state]
        return next(
            e
            for e in edits
            if e.cost + (costs if e.letter == "I" else next_costs)[e.state]
            == costs[state]
        )


def _candidate_edits(code: str, state: int, costs: EditCosts) -> list[Edit]:
    """Return the allowed edits for a row code and state, in alphabetical order. The stop edit has an empty letter."""
    role, next_state = (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
    insert = Edit("I", costs.insert, next_state, role)
    if code == END:
        return (
            [Edit("", 0, state), insert]
            if state in (START, AFTER_ASSISTANT)
            else [insert]
        )
    edits = [Edit("D", costs.delete, state), insert]
    if code == DOOMED:
        return edits
    truncation_penalty = costs.truncated if code.isupper() else 0
    if code.lower() == role[0]:
        edits.append(Edit("K", truncation_penalty, next_state))
    elif code.lower() == "s" and state == START:
        edits.append(Edit("K", truncation_penalty, AFTER_SYSTEM))
    return [*edits, Edit("R", costs.rerole + truncation_penalty, next_state, role)]
