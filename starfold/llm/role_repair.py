"""Compute the minimum-cost edits that make a sequence of chat roles valid.

A valid conversation is an optional system message followed by alternating user and assistant
messages. This is modelled as a state machine whose state is the role of the latest message.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ROLES = STATES[1:]

_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
_PATH_TO_REPLY = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}


@dataclass(frozen=True)
class RepairRules:
    """Edit costs, and whether a conversation must end with an assistant message."""

    merge: int = 1
    insert: int = 2
    relabel: int = 4
    end_with_reply: bool = True

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty messages to append to a conversation ending in ``state``."""
        return _PATH_TO_REPLY[state] if self.end_with_reply else ()

    def ending_cost(self, state: str) -> int:
        """Return the cost of completing a conversation that ends in ``state``."""
        return self.insert * len(self.ending(state))


class Edit(NamedTuple):
    """An edit to one turn: prepend the ``inserted`` empty messages and assign it ``role``."""

    cost: int
    role: str
    is_relabelled: bool
    is_merged: bool
    inserted: tuple[str, ...]


class Repairer:
    """Finds shortest paths through the state machine by dynamic programming over the turns."""

    def __init__(self, rules: RepairRules):
        self.rules = rules
        self._edits = {
            (state, original_role): list(self._options(state, original_role))
            for state in STATES
            for original_role in (*ROLES, None)
        }

    def costs(self, roles: Sequence[str | None], entry_state: str) -> dict[str, int]:
        """Return the minimum cost of reaching each state after the given turns."""
        return self._search(roles, entry_state)[0]

    def edits(
        self, roles: Sequence[str | None], entry_state: str, exit_state: str | None
    ) -> list[Edit]:
        """Return one edit per turn along a minimum-cost path to ``exit_state``.

        If ``exit_state`` is None, use the cheapest final state, including its completion cost.
        """
        costs, backpointers = self._search(roles, entry_state)
        state = exit_state or min(
            costs, key=lambda end: costs[end] + self.rules.ending_cost(end)
        )
        edits = []
        for predecessors in reversed(backpointers):
            state, edit = predecessors[state]
            edits.append(edit)
        return edits[::-1]

    def waypoints(
        self, segment_costs: Iterable[dict[str, dict[str, int]]]
    ) -> list[str]:
        """Return the states at segment boundaries along a minimum-cost path.

        Each item of ``segment_costs`` maps an entry state to that segment's ``costs``.
        """
        costs, backpointers = {START: 0}, []
        for segment in segment_costs:
            candidates = [
                (path_cost + cost, exit_state, entry_state)
                for entry_state, path_cost in costs.items()
                for exit_state, cost in segment[entry_state].items()
            ]
            candidates.sort(reverse=True)
            costs = {exit_state: total for total, exit_state, _ in candidates}
            backpointers.append(
                {exit_state: entry_state for _, exit_state, entry_state in candidates}
            )
        states = [min(costs, key=lambda end: costs[end] + self.rules.ending_cost(end))]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def _search(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, int], list[dict]]:
        costs, backpointers = {entry_state: 0}, []
        for original_role in roles:
            next_costs, predecessors = {}, {}
            for state, path_cost in costs.items():
                for edit in self._edits[state, original_role]:
                    if path_cost + edit.cost < next_costs.get(edit.role, float("inf")):
                        next_costs[edit.role], predecessors[edit.role] = (
                            path_cost + edit.cost,
                            (state, edit),
                        )
            costs = next_costs
            backpointers.append(predecessors)
        return costs, backpointers

    def _options(self, state: str, original_role: str | None) -> Iterable[Edit]:
        for role in ROLES:
            is_relabelled = role != original_role
            cost = self.rules.relabel * is_relabelled
            if role in _ALLOWED_TRANSITIONS[state]:
                yield Edit(cost, role, is_relabelled, False, ())
            if role == state:
                yield Edit(cost + self.rules.merge, role, is_relabelled, True, ())
            for inserted_role in _ALLOWED_TRANSITIONS[state]:
                if role in _ALLOWED_TRANSITIONS[inserted_role]:
                    yield Edit(
                        cost + self.rules.insert,
                        role,
                        is_relabelled,
                        False,
                        (inserted_role,),
                    )
