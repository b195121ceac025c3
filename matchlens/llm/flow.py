"""Allocate a word budget across sources and fill their quotas from shared document groups using min-cost flow."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

COST_STEPS_PER_PASS = 8


def allocate_capped_shares[S: Hashable](
    total: float, weights: Mapping[S, float], caps: Mapping[S, int]
) -> dict[S, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap among the remaining sources."""
    shares = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        share = min(
            remaining * positive_weights[source] / remaining_weight, caps[source]
        )
        shares[source], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - positive_weights[source],
        )
    return shares


def solve_min_cost_flow[S: Hashable](
    group_sizes: Sequence[int],
    sources_by_group: Sequence[Sequence[S]],
    quotas: Mapping[S, int],
    max_passes: int,
) -> list[dict[S, int]]:
    """Return the word count each group supplies to each of its sources, as a min-cost max-flow into the quotas.

    Taking ``x`` words from a group of size ``s`` costs ``x * x / s``, so each repetition costs more than the last.
    Discretizing the cost in steps of one eighth of a pass gives parallel arcs into each group, with the same
    increasing unit costs for all groups. All other arcs have zero cost, so the successive shortest path algorithm
    enables these arcs one step at a time and augments along any path, rerouting earlier flow to free up capacity.
    """
    flows: list[dict[S, int]] = [
        dict.fromkeys(sources, 0) for sources in sources_by_group
    ]
    groups_by_source = defaultdict(list)
    remaining_quota = dict(quotas)
    for group, sources in enumerate(sources_by_group):
        for source in sources:
            groups_by_source[source].append(group)
    # Sources with no augmenting path to an unfilled quota. They can never regain one.
    saturated: set[S] = set()

    def find_augmenting_path(start_group: int) -> list[tuple[int, S]] | None:
        """Find a path of (group, source) arcs to a source with remaining quota, using breadth-first search.

        Each group after the first reroutes flow away from the previous arc's source.
        """
        paths, queue = {}, deque([([], [start_group])])
        while queue:
            path, groups = queue.popleft()
            for group in groups:
                for source in (
                    sources_by_group[group]
                    if not path or flows[group][path[-1][1]]
                    else ()
                ):
                    if source not in paths and source not in saturated:
                        paths[source] = [*path, (group, source)]
                        if remaining_quota[source]:
                            return paths[source]
                        queue.append((paths[source], groups_by_source[source]))
        saturated.update(paths)
        return None

    def augment(path: list[tuple[int, S]], max_amount: int) -> int:
        """Push up to ``max_amount`` words along the path and return the amount pushed."""
        reverse_arcs = [(group, source) for (_, source), (group, _) in pairwise(path)]
        amount = min(
            max_amount,
            remaining_quota[path[-1][1]],
            *(flows[group][source] for group, source in reverse_arcs),
        )
        for group, source in path:
            flows[group][source] += amount
        for group, source in reverse_arcs:
            flows[group][source] -= amount
        remaining_quota[path[-1][1]] -= amount
        return amount

    active_groups = range(len(group_sizes))
    for step in range(1, max_passes * COST_STEPS_PER_PASS + 1):
        next_active_groups = []
        for group in active_groups:
            residual_capacity = group_sizes[group] * step // COST_STEPS_PER_PASS - sum(
                flows[group].values()
            )
            while residual_capacity and (path := find_augmenting_path(group)):
                residual_capacity -= augment(path, residual_capacity)
            if not residual_capacity:
                next_active_groups.append(group)
        active_groups = next_active_groups
    return flows
