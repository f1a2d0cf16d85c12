"""Task-local search for the minimum-cost edits that make a conversation well formed.

A lattice node pairs the number of rows consumed with the automaton state reached by the roles emitted
so far. An edge keeps, reroles or deletes the next row, or inserts one. Each state allows only one of
user and assistant next, so the string of edit codes (``audit``) uniquely determines the path.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# Automaton states for the pattern (s?(ua)+)? over role initials, plus a terminal state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, ENDED = range(5)
OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
# Maps each state to the role an edit emits and the next state.
EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit; keeping a row is free. ``truncated`` is added for each retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no edit may pay, and inserting must cost something")


class Edge(NamedTuple):
    """A directed edge from ``tail`` to ``head``. Labels are unique among a node's outgoing edges."""

    label: str | int
    cost: int
    tail: Hashable
    head: Hashable


class Graph:
    """A directed graph stored as adjacency lists of outgoing and incoming edges."""

    def __init__(self, edges: Iterable[Edge]):
        self.leaving = defaultdict(list)
        self.entering = defaultdict(list)
        for edge in edges:
            self.leaving[edge.tail].append(edge)
            self.entering[edge.head].append(edge)


class _Frontier:
    """One direction of the bidirectional search: a priority queue and the costs of settled nodes."""

    def __init__(
        self,
        source: Hashable,
        adjacency: Mapping[Hashable, list[Edge]],
        neighbour_attr: str,
    ):
        self.heap = [(0, source)]
        self.settled = {}
        self.edges_at = adjacency
        self.far_end = neighbour_attr

    def radius(self) -> float:
        """Return the cost of the next node to settle, or infinity if none remain."""
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else math.inf

    def advance(self) -> list[Edge]:
        """Settle the next node and return its edges."""
        cost, node = heapq.heappop(self.heap)
        self.settled[node] = cost
        for edge in self.edges_at[node]:
            if (neighbour := getattr(edge, self.far_end)) not in self.settled:
                heapq.heappush(self.heap, (cost + edge.cost, neighbour))
        return self.edges_at[node]


def find_shortest_path(
    graph: Graph, start: Hashable, goal: Hashable
) -> list[Edge] | None:
    """Return the shortest path between distinct nodes, breaking ties by label order, or None if unreachable.

    Runs bidirectional Dijkstra until the sum of the two radii exceeds the best path cost. The search
    continues on equality so that, for every shortest path, an edge joining the two frontiers is found.
    """
    forward = _Frontier(start, graph.leaving, "head")
    reverse = _Frontier(goal, graph.entering, "tail")
    forward_costs = forward.settled
    reverse_costs = reverse.settled
    best_cost, meeting_edges = math.inf, []
    edges = forward.advance() + reverse.advance()
    while True:
        for edge in edges:
            if edge.tail in forward_costs and edge.head in reverse_costs:
                cost = forward_costs[edge.tail] + edge.cost + reverse_costs[edge.head]
                if cost < best_cost:
                    best_cost, meeting_edges = cost, []
                if cost == best_cost:
                    meeting_edges.append(edge)
        lower_bound = forward.radius() + reverse.radius()
        if lower_bound > best_cost or lower_bound == math.inf:
            break
        edges = (
            forward if len(forward_costs) <= len(reverse_costs) else reverse
        ).advance()
    if not meeting_edges:
        return None

    # Cost to the goal for nodes settled in reverse and for nodes on a shortest path to a meeting edge.
    cost_to_goal = dict(reverse_costs)
    stack = [edge.tail for edge in meeting_edges]
    visited = set()
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            cost_to_goal[node] = best_cost - forward_costs[node]
            stack += (
                e.tail
                for e in graph.entering[node]
                if forward_costs.get(e.tail) == forward_costs[node] - e.cost
            )
    # Taking the smallest label at each step gives the lexicographically smallest shortest path.
    path, node = [], start
    while node != goal:
        path.append(
            min(
                e
                for e in graph.leaving[node]
                if cost_to_goal.get(e.head) == cost_to_goal[node] - e.cost
            )
        )
        node = path[-1].head
    return path


class EditPath(NamedTuple):
    """The minimum-cost edit sequence for a range of rows, between an entry and an exit state.

    For each output turn, ``sources`` holds the 0-based input row index (None if inserted) and ``roles``
    holds the new role (None if kept).
    """

    entry: int
    audit: str
    exit: int
    cost: int
    sources: Sequence[int | None]
    roles: Sequence[str | None]


@dataclass(frozen=True)
class Lattice:
    """An edit lattice over consecutive turns, each encoded as a role initial and a fault code, if any."""

    initials: str
    faults: str
    is_first: bool = True
    is_last: bool = True
    costs: EditCosts = EditCosts()

    def routes(self) -> list[EditPath]:
        """Return the best path for each feasible (entry, exit) state pair, sorted by ``entry``, ``audit``."""
        entries = [START] if self.is_first else OPEN_STATES
        exits = [ENDED] if self.is_last else OPEN_STATES
        endpoints = (
            ((0, entry), (len(self.initials), exit_))
            for entry in entries
            for exit_ in exits
        )
        nodes = (
            (row, state)
            for row in range(len(self.initials) + 1)
            for state in OPEN_STATES
        )
        graph = Graph(edge for node in nodes for edge in self.leaving(node))
        paths = (find_shortest_path(graph, start, goal) for start, goal in endpoints)
        return sorted(_to_edit_path(path) for path in paths if path)

    def leaving(self, node: tuple[int, int]) -> Iterator[Edge]:
        """Yield an edge for each valid edit at ``node``. An insertion belongs to the following row, if any."""
        row, state = node
        at_end = row == len(self.initials)
        if at_end and not self.is_last:
            return
        role, next_state = EXPECTED_TRANSITIONS[state]
        yield Edge("I", self.costs.insert, node, (row, next_state))
        if at_end:
            if state in (START, AFTER_ASSISTANT):
                yield Edge("", 0, node, (row, ENDED))
            return
        yield Edge("D", self.costs.delete, node, (row + 1, state))
        if self.faults[row] not in "bd":
            penalty = self.costs.truncated if self.faults[row] == "t" else 0
            yield Edge("R", self.costs.rerole + penalty, node, (row + 1, next_state))
            if self.initials[row] == role[0]:
                yield Edge("K", penalty, node, (row + 1, next_state))
            elif self.initials[row] == "s" and state == START:
                yield Edge("K", penalty, node, (row + 1, AFTER_SYSTEM))


def _to_edit_path(path: list[Edge]) -> EditPath:
    emitting_edges = [edge for edge in path if edge.label not in ("D", "")]
    return EditPath(
        entry=path[0].tail[1],
        audit="".join(edge.label for edge in path),
        exit=path[-1].head[1],
        cost=sum(edge.cost for edge in path),
        sources=[
            None if edge.label == "I" else edge.tail[0] for edge in emitting_edges
        ],
        roles=[
            None if edge.label == "K" else EXPECTED_TRANSITIONS[edge.tail[1]][0]
            for edge in emitting_edges
        ],
    )
