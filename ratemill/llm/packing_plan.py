"""Plan the bin packing of chunks into sequences using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from the length histogram alone and stores identical sequences as one pattern with a count. Its size
therefore depends on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping, Sequence

import numpy as np

# More groups reduce rounding error but leave gaps too small for short chunks. The best count depends on the data.
GROUP_COUNTS = (8, 16, 32, 64)
SMALL_ITEM_FRACTION = 1 / 4

_TOLERANCE = 1e-9

# The chunk lengths in one sequence, and the number of sequences with that layout.
Pattern = tuple[tuple[int, ...], int]


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    group_counts: Sequence[int] = GROUP_COUNTS,
    small_share: float = SMALL_ITEM_FRACTION,
) -> list[Pattern]:
    """Return packing patterns that contain each length exactly as often as it occurs in the histogram.

    Lengths above `small_share` of the capacity are sorted into groups of equal cardinality and rounded up to the group
    maximum. The configuration LP is solved for these few sizes, and the rounded sizes are then replaced with actual
    lengths. Small lengths, and the few left over from rounding down the LP solution, are packed best-fit decreasing.
    Each value in `group_counts` is tried, and the plan with the fewest sequences is returned.
    """
    plans = (
        _build_plan(histogram, capacity, num_groups, small_share)
        for num_groups in group_counts
    )
    return min(plans, key=lambda patterns: sum(count for _, count in patterns))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[Pattern]:
    large_items = {
        length: count
        for length, count in histogram.items()
        if capacity * small_share < length < capacity
    }
    groups = _group_linearly(large_items, num_groups)
    demands = {size: sum(count for _, count in queue) for size, queue in groups.items()}
    patterns = [
        pattern
        for sizes, count in _solve_configuration_lp(demands, capacity)
        for pattern in _assign_actual_lengths(sizes, count, groups)
    ]
    remaining = Counter(histogram)
    for lengths, count in patterns:
        for length in lengths:
            remaining[length] -= count
    return _best_fit_decreasing(patterns, +remaining, capacity)


def _group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) pairs in its group, longest first."""
    groups: dict[int, deque[tuple[int, int]]] = {}
    cardinality = -(-sum(histogram.values()) // num_groups)
    free_slots = 0
    rounded_size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_size = cardinality, length
            num_assigned = min(count, free_slots)
            groups.setdefault(rounded_size, deque()).append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def _solve_configuration_lp(demands: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Solve the configuration LP by column generation and round the solution down."""
    if not demands:
        return []
    sizes = np.array(list(demands))
    demand_vector = np.array(list(demands.values()), float)
    # Perturb the demands to avoid degeneracy, which could make the simplex method cycle.
    perturbed_demands = (
        demand_vector
        / demand_vector.max()
        * (1 + 1e-7 * np.sqrt(np.arange(2, len(sizes) + 2)))
    )
    basis = np.diag(capacity // sizes)
    while True:
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _TOLERANCE:
            break
        direction = inverse @ column
        pivot_candidates = np.flatnonzero(direction > _TOLERANCE)
        basis[
            :,
            pivot_candidates[
                np.argmin(
                    (inverse @ perturbed_demands)[pivot_candidates]
                    / direction[pivot_candidates]
                )
            ],
        ] = column

    patterns = []
    remaining = np.array(list(demands.values()))
    for column, fractional_count in zip(basis.T, inverse @ demand_vector):
        count = min(
            int(fractional_count + 1e-6),
            int((remaining[column > 0] // column[column > 0]).min()),
        )
        if count > 0:
            patterns.append((tuple(np.repeat(sizes, column).tolist()), count))
            remaining -= column * count
    return patterns


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal number of items of each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + values, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    item_counts = np.zeros(len(sizes), int)
    free_space = capacity
    while last_item[free_space] >= 0:
        item_counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return item_counts


def _assign_actual_lengths(
    sizes: tuple[int, ...], count: int, groups: dict[int, deque[tuple[int, int]]]
) -> list[Pattern]:
    """Fill `count` sequences of one configuration with actual lengths, removing them from `groups` in place."""
    patterns: list[Pattern] = [((), count)]
    for size in sizes:
        queue, extended_patterns = groups[size], []
        for lengths, needed in patterns:
            while needed:
                length, available = queue.popleft()
                if available > needed:
                    queue.appendleft((length, available - needed))
                extended_patterns.append(((*lengths, length), min(available, needed)))
                needed -= min(available, needed)
        patterns = extended_patterns
    return patterns


def _best_fit_decreasing(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Add each length, longest first, to the fullest sequence it fits in, opening a new sequence if there is none."""
    bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in patterns
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, lengths, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_used,
                ),
            )
            if lengths and count > num_used:
                insort(bins, (free_space, lengths, count - num_used))
            remaining -= num_used * per_sequence
    return [(lengths, count) for _, lengths, count in bins]
