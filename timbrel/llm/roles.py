"""State machine for valid chat role sequences, with minimum-cost repair by Viterbi decoding."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# A state is the role of the latest message.
ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT, START = STATES = range(4)
UNKNOWN = len(ROLES)
ALLOWED_NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Minimum transition costs, indexed as [from_state][to_state].
Transitions = list[list[float]]


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting a turn and relabelling a role."""

    merge: float = 2
    insert: float = 4
    relabel: float = 5


class Move(NamedTuple):
    """A transition that merges a message or appends it after zero or more empty messages."""

    cost: float
    merged: bool = False
    inserted: tuple[int, ...] = ()


class RoleAutomaton:
    """Automaton accepting an optional system message followed by one or more user/assistant pairs.

    ``moves[state][role]`` is the cheapest transition to a role, ``endings[state]`` is the cheapest
    way to end the conversation, and ``turns[observed_role]`` is the transition cost matrix for one
    turn with that input role.
    """

    def __init__(self, costs: RepairCosts):
        self.moves = [[Move(math.inf)] * len(STATES) for _ in STATES]
        self.endings = []
        for state in STATES:
            for role, inserted_roles in _shortest_role_paths(state).items():
                self.moves[state][role] = Move(
                    costs.insert * len(inserted_roles), False, inserted_roles
                )
            if state != START:
                self.moves[state][state] = min(
                    self.moves[state][state], Move(costs.merge, True)
                )
            missing_roles = (
                ()
                if state == ASSISTANT
                else (*_shortest_role_paths(state)[ASSISTANT], ASSISTANT)
            )
            self.endings.append(
                Move(costs.insert * len(missing_roles), False, missing_roles)
            )
        self.turns = [
            self._turn(observed_role, costs.relabel)
            for observed_role in range(UNKNOWN + 1)
        ]

    def _turn(self, observed_role: int, relabel_cost: float) -> Transitions:
        return [
            [row[role].cost + relabel_cost * (role != observed_role) for role in STATES]
            for row in self.moves
        ]

    def cheapest_path(
        self,
        steps: Iterable[Transitions],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the state after each step on the minimum-cost path.

        If ``end_state`` is omitted, the cost of ending the conversation is included in choosing it.
        """
        path_costs, backpointers = _viterbi_forward(steps, start_state)
        if end_state is None:
            end_state = min(
                STATES, key=lambda state: path_costs[state] + self.endings[state].cost
            )
        path = []
        for offset in reversed(range(0, len(backpointers), len(STATES))):
            path.append(end_state)
            end_state = backpointers[offset + end_state]
        return path[::-1]


def compose_transitions(steps: list[Transitions]) -> Transitions:
    """Combine consecutive steps into a single transition cost matrix."""
    return [_viterbi_forward(steps, state)[0] for state in STATES]


def _shortest_role_paths(state: int) -> dict[int, tuple[int, ...]]:
    """Map each role reachable from ``state`` to the intermediate roles on its shortest path."""
    intermediate_roles, queue = {}, [(state,)]
    for path in queue:
        for role in ALLOWED_NEXT_ROLES[path[-1]]:
            if role not in intermediate_roles:
                intermediate_roles[role] = path[1:]
                queue.append((*path, role))
    return intermediate_roles


def _viterbi_forward(
    steps: Iterable[Transitions], start_state: int
) -> tuple[list[float], bytearray]:
    """Return the minimum cost of each final state and the backpointers for each step and state."""
    path_costs = [0.0 if state == start_state else math.inf for state in STATES]
    backpointers = bytearray()
    for step_costs in steps:
        best = [
            min((path_costs[src] + step_costs[src][dst], src) for src in STATES)
            for dst in STATES
        ]
        path_costs = [cost for cost, _ in best]
        backpointers.extend(src for _, src in best)
    return path_costs, backpointers
