"""Find the minimum-cost edits that make a conversation's roles alternate, using an auction algorithm.

Based on Bertsekas, "An auction algorithm for shortest paths" (1991). A lattice node is a pair of
the number of rows consumed and the state of the role pattern `(s?(ua)+)?`; an arc is an edit. A
node's price is a lower bound on its distance to the goal. A single path is extended from the origin
along tight arcs, whose cost equals the price difference between their endpoints. If the last node
has no tight outgoing arc, its price is raised and the path is contracted.

Rows are encoded as a string of kinds: 's', 'u', 'a' or 'o' (other) for the role's initial, in upper
case if the row is truncated, or UNUSABLE if it must be deleted. CLOSE follows a conversation's
last row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache
from math import inf
from typing import NamedTuple

STATES = OPENING, BRIEFED, ASKED, ANSWERED = range(4)
UNUSABLE, CLOSE = "x", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATION_COST = 5

# The algorithm retraces its path whenever the origin's price rises, so it runs on segments of this
# many rows. Segments are solved last to first, each seeded with the prices of the one after it.
SEGMENT_ROWS = 12

Prices = tuple[float, ...]


class Arc(NamedTuple):
    """An edit with its cost, the number of rows it consumes and its target state."""

    edit: str
    cost: int
    rows: int
    state: int


class PathSummary(NamedTuple):
    """A summary of the cheapest path through a segment from an entry state to an exit state.

    `rank` is the lexicographic rank of its edit sequence among paths with the same entry state.
    """

    entry: int
    exit: int
    cost: int
    rank: int


@cache
def arcs_from(state: int, kind: str) -> tuple[Arc, ...]:
    """Return the valid edits from a state for a row of the given kind, sorted by edit code."""
    expected_role, next_state = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
    arcs = [Arc(INSERT, EDIT_COSTS[INSERT], 0, next_state)]
    if kind == CLOSE:
        arcs += [Arc("", 0, 1, OPENING)] if state in (OPENING, ANSWERED) else []
        return tuple(sorted(arcs))
    arcs.append(Arc(DELETE, EDIT_COSTS[DELETE], 1, state))
    if kind != UNUSABLE:
        truncation_penalty = TRUNCATION_COST * kind.isupper()
        edit = KEEP if kind.lower() == expected_role else REROLE
        arcs.append(Arc(edit, EDIT_COSTS[edit] + truncation_penalty, 1, next_state))
        if (state, kind.lower()) == (OPENING, "s"):
            arcs.append(Arc(KEEP, EDIT_COSTS[KEEP] + truncation_penalty, 1, BRIEFED))
    return tuple(sorted(arcs))


def find_cheapest_path(
    kinds: str, entry_state: int = OPENING, exit_state: int = OPENING
) -> list[Arc] | None:
    """Return the cheapest path between two states, or None. Ties are broken by edit code order."""
    prices = tuple(0 if state == exit_state else inf for state in STATES)
    segment_paths = []
    for start in reversed(range(0, len(kinds), SEGMENT_ROWS)):
        origins = tuple(STATES) if start else (entry_state,)
        prices, paths = _run_auction(
            kinds[start : start + SEGMENT_ROWS], prices, origins
        )
        segment_paths.append(paths)
    if prices[entry_state] == inf:
        return None
    path: list[Arc] = []
    for paths in reversed(segment_paths):
        path += paths[path[-1].state if path else entry_state]
    return path


def summarize_paths(kinds: str) -> list[PathSummary]:
    """Summarize the cheapest path through a segment for each feasible entry and exit state pair."""
    summaries = []
    for entry_state in STATES:
        paths = {
            state: path
            for state in STATES
            if (path := find_cheapest_path(kinds, entry_state, state))
        }
        for rank, exit_state in enumerate(sorted(paths, key=paths.get)):
            summaries.append(
                PathSummary(
                    entry_state,
                    exit_state,
                    sum(arc.cost for arc in paths[exit_state]),
                    rank,
                )
            )
    return summaries


def chain(
    segments: Sequence[Sequence[PathSummary]],
) -> dict[PathSummary, list[PathSummary]]:
    """Combine the path summaries of consecutive segments, mapping each result to its components.

    A segment's edit sequence ends at its last row, so no sequence is a prefix of another. Comparing
    concatenated edit sequences is therefore equivalent to comparing their lists of ranks.
    """
    combined = {}
    for entry_state in STATES:
        best: dict[int, tuple] = {entry_state: (0, [], [])}
        for summaries in segments:
            previous_best, best = best, {}
            for step in summaries:
                if step.entry in previous_best:
                    cost, ranks, steps = previous_best[step.entry]
                    candidate = cost + step.cost, [*ranks, step.rank], [*steps, step]
                    best[step.exit] = min(candidate, best.get(step.exit, candidate))
        for rank, exit_state in enumerate(
            sorted(best, key=lambda state: best[state][1])
        ):
            combined[
                PathSummary(entry_state, exit_state, best[exit_state][0], rank)
            ] = best[exit_state][2]
    return combined


@lru_cache(maxsize=1 << 16)
def _run_auction(
    kinds: str, exit_prices: Prices, origins: tuple[int, ...]
) -> tuple[Prices, dict[int, list[Arc]]]:
    """Return the origins' converged prices, normalized to a minimum of zero, and the path from each."""
    prices = _initial_prices(kinds, exit_prices)
    feasible = [state for state in origins if prices[0][state] < inf]
    for origin in feasible:
        _run_bidding(kinds, prices, origin)
    min_price = min((prices[0][state] for state in feasible), default=0)
    entry_prices = tuple(
        prices[0][state] - min_price if state in feasible else inf for state in STATES
    )
    return entry_prices, {
        origin: _trace_path(kinds, prices, origin) for origin in feasible
    }


def _initial_prices(kinds: str, exit_prices: Prices) -> list[list[float]]:
    """Return a lower bound on each node's remaining cost, or infinity if it cannot reach an exit."""
    layers = [list(exit_prices)]
    for kind in reversed(kinds):
        lower_bound = min(layers[-1])
        costs = _min_row_costs(kind, tuple(price < inf for price in layers[-1]))
        layers.append([lower_bound + cost for cost in costs])
    return layers[::-1]


@cache
def _min_row_costs(kind: str, next_feasible: tuple[bool, ...]) -> Prices:
    """Return the row's overall minimum cost per state, or infinity if no feasible state is reachable."""
    feasible = [False for _ in STATES]
    for state in [*STATES] * len(STATES):
        arcs = arcs_from(state, kind)
        feasible[state] = any(
            (next_feasible if arc.rows else feasible)[arc.state] for arc in arcs
        )
    min_cost = min(
        arc.cost for state in STATES for arc in arcs_from(state, kind) if arc.rows
    )
    return tuple(min_cost if feasible[state] else inf for state in STATES)


def _run_bidding(kinds: str, prices: list[list[float]], origin: int) -> None:
    """Extend and contract a path from the origin until it consumes all rows, updating prices in place."""
    path = [(0, origin)]
    while path[-1][0] < len(kinds):
        row, state = path[-1]
        best_bid, best_index = min(
            (arc.cost + prices[row + arc.rows][arc.state], index)
            for index, arc in enumerate(arcs_from(state, kinds[row]))
        )
        if prices[row][state] < best_bid:
            prices[row][state] = best_bid
            if len(path) > 1:
                path.pop()
        else:
            arc = arcs_from(state, kinds[row])[best_index]
            path.append((row + arc.rows, arc.state))


def _trace_path(kinds: str, prices: list[list[float]], origin: int) -> list[Arc]:
    """Reconstruct the path by following the first tight arc from each node.

    Bidding breaks ties in the same order, so it has already raised the target price of any such
    arc that would lead to a dead end.
    """
    row, state, path = 0, origin, []
    while row < len(kinds):
        for arc in arcs_from(state, kinds[row]):
            if prices[row][state] == arc.cost + prices[row + arc.rows][arc.state]:
                break
        path.append(arc)
        row, state = row + arc.rows, arc.state
    return path
