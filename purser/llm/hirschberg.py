"""Minimum-cost path through a sequence of steps over a small state set, in linear space (Hirschberg, 1975).

Each step lists its transitions as (source, target, cost), in priority order. Ties between equal-cost paths
are broken in favor of the higher-priority transition at the first step where the paths diverge.
"""

from collections.abc import Iterable, Sequence
from math import inf

Step = Iterable[tuple[int, int, int]]


def compute_forward_costs(steps: Sequence[Step], start: int) -> dict[int, int]:
    """Return the minimum cost of reaching each state, ordered by the priority of the corresponding paths."""
    costs = {start: 0}
    for step in steps:
        next_costs: dict[int, int] = {}
        # Paths are visited in priority order, so only a strictly cheaper one replaces an entry and is reinserted last.
        for state, path_cost in costs.items():
            for source, target, cost in step:
                if source == state and path_cost + cost < next_costs.get(target, inf):
                    next_costs.pop(target, None)
                    next_costs[target] = path_cost + cost
        costs = next_costs
    return costs


def compute_backward_costs(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Return the minimum cost from each state to ``end``."""
    costs = {end: 0}
    for step in reversed(steps):
        prev_costs: dict[int, int] = {}
        for source, target, cost in step:
            if target in costs:
                prev_costs[source] = min(
                    cost + costs[target], prev_costs.get(source, inf)
                )
        costs = prev_costs
    return costs


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """Return the states on the optimal path: ``start``, then the state after each step. ``steps`` must be non-empty."""
    if len(steps) == 1:
        return [start, end]
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    forward_costs = compute_forward_costs(first_half, start)
    backward_costs = compute_backward_costs(second_half, end)
    mid_state = min(
        forward_costs,
        key=lambda state: forward_costs[state] + backward_costs.get(state, inf),
    )
    return (
        crossings(first_half, start, mid_state)
        + crossings(second_half, mid_state, end)[1:]
    )


def compose(steps: Sequence[Step]) -> list[tuple[int, int, int]]:
    """Collapse ``steps`` into a single step whose transitions are the optimal paths through them."""
    starts = sorted({source for source, _, _ in steps[0]})
    return [
        (start, end, cost)
        for start in starts
        for end, cost in compute_forward_costs(steps, start).items()
    ]
