"""Find minimum-cost edits that make roles alternate, in linear space (Hirschberg, CACM 1975).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
A four-state automaton recognises this pattern. A *step* holds the state-to-state transition costs
for one turn or a sequence of turns. The search computes costs forward from the start and backward
from the end, picks the best state at the midpoint, and recurses on both halves. No backpointer
table is stored.

Cost ties are broken by the lexicographically smallest *audit*, the string of edit codes. Audits of
the same turns end with an edit of the last turn, so none is a prefix of another, and two audits can
be compared by their first halves first. Every state mapping here is therefore ordered by the audits
that reach those states, so the search does not need to store the audits themselves.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from growthmill.runtime import register_module_by_value

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Each turn is encoded as one character: its role initial or OTHER_ROLE, uppercased if the text is
# truncated. UNUSABLE marks a turn that must be deleted, and END follows the last turn.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

_STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# For each source state, a mapping from reachable target state to cost, in audit order.
Step = Sequence[dict[int, int]]

register_module_by_value(__name__)


class EditCosts(NamedTuple):
    """Cost of each edit, and the penalty for retaining truncated text. Keeping a turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """K (keep), R (rerole), D (delete) or I (insert), with the turn's index and any new role."""

    edit: str
    source: int | None
    role: str | None


def _forward_costs(steps: Sequence[Step], start: int) -> dict[int, int]:
    costs = {start: 0}
    for step in steps:
        previous_costs, costs = costs, {}
        for state, path_cost in previous_costs.items():
            for target, cost in step[state].items():
                if path_cost + cost < costs.get(target, math.inf):
                    # Candidates arrive in audit order; reinsert the state to preserve that order.
                    costs.pop(target, None)
                    costs[target] = path_cost + cost
    return costs


def _backward_costs(steps: Sequence[Step], end: int) -> list[float]:
    remaining_costs = [0 if state == end else math.inf for state in STATES]
    for step in reversed(steps):
        remaining_costs = [
            min(
                [cost + remaining_costs[target] for target, cost in transitions.items()]
            )
            for transitions in step
        ]
    return remaining_costs


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose a sequence of steps into one equivalent step."""
    return [_forward_costs(steps, state) for state in STATES]


def find_min_cost_path(
    steps: Sequence[Step], start: int, end: int
) -> list[tuple[int, int]]:
    """Return each step's start and end state on the minimum-cost path, breaking ties by audit."""
    if len(steps) == 1:
        return [(start, end)]
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    forward_costs = _forward_costs(first_half, start)
    backward_costs = _backward_costs(second_half, end)
    mid_state = min(
        forward_costs, key=lambda state: forward_costs[state] + backward_costs[state]
    )
    return find_min_cost_path(first_half, start, mid_state) + find_min_cost_path(
        second_half, mid_state, end
    )


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


class _Transition(NamedTuple):
    """Zero or more insertions followed by one edit of a turn, with the role each one assigns."""

    cost: int
    audit: str
    roles: tuple[str | None, ...]


class Repairer:
    """Builds edit scripts from transitions precomputed for each turn kind at the given costs."""

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )
        self._costs = costs
        initials = f"sua{OTHER_ROLE}"
        self._moves = {
            kind: [self._best_moves(kind, state) for state in STATES]
            for kind in (*initials, *initials.upper(), UNUSABLE, END)
        }
        self._steps = {
            kind: [
                {target: transition.cost for target, transition in transitions.items()}
                for transitions in by_state
            ]
            for kind, by_state in self._moves.items()
        }

    def summary(self, kinds: str) -> Step:
        """Return the composed step for a sequence of encoded turns."""
        return compose_steps([self._steps[kind] for kind in kinds])

    def script(
        self, kinds: str, start: int = START, end: int = START
    ) -> tuple[int, list[Edit]]:
        """Return the minimum cost and its edits between two states. ``END`` resets to ``START``."""
        path = find_min_cost_path([self._steps[kind] for kind in kinds], start, end)
        transitions = [
            self._moves[kind][state][target]
            for kind, (state, target) in zip(kinds, path)
        ]
        edits = [
            Edit(edit_code, None if edit_code == "I" else index, role)
            for index, transition in enumerate(transitions)
            for edit_code, role in zip(transition.audit, transition.roles)
        ]
        return sum(transition.cost for transition in transitions), edits

    def _edits(self, kind: str, state: int) -> list[tuple[int, _Transition]]:
        """Return the target state and transition for each possible edit of a turn."""
        if kind == END:
            return (
                [(START, _Transition(0, "", ()))]
                if state in (START, AFTER_ASSISTANT)
                else []
            )
        edits = [(state, _Transition(self._costs.delete, "D", (None,)))]
        if kind != UNUSABLE:
            penalty = self._costs.truncated * kind.isupper()
            role = _expected_role(state)
            role_change = _Transition(self._costs.rerole + penalty, "R", (role,))
            edits.append((_STATE_TRANSITIONS[state, role[0]], role_change))
            if (state, kind.lower()) in _STATE_TRANSITIONS:
                edits.append(
                    (
                        _STATE_TRANSITIONS[state, kind.lower()],
                        _Transition(penalty, "K", (None,)),
                    )
                )
        return edits

    def _best_moves(self, kind: str, state: int) -> dict[int, _Transition]:
        """Return the minimum-cost transition to each reachable state, in audit order.

        At most two insertions are tried, since a third would form a cycle.
        """
        best_by_target, inserted_roles = {}, ()
        for n_insertions in range(3):
            for target, (cost, audit, roles) in self._edits(kind, state):
                cost += n_insertions * self._costs.insert
                transition = _Transition(
                    cost, "I" * n_insertions + audit, inserted_roles + roles
                )
                best_by_target[target] = min(
                    transition, best_by_target.get(target, transition)
                )
            inserted_roles += (_expected_role(state),)
            state = _STATE_TRANSITIONS[state, inserted_roles[-1][0]]
        return dict(sorted(best_by_target.items(), key=lambda item: item[1].audit))
