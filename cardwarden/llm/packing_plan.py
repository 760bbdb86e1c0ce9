"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large lengths are rounded up within groups of equal cardinality to reduce the number of distinct
sizes. A linear program chooses how often to use each configuration of those sizes, the rounded
sizes are replaced with actual lengths, and small lengths are packed best-fit into the free space.

All steps operate on counts of identical lengths and identical sequences. Their cost and the size of
the plan depend on the capacity and the number of groups, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Pairs of (small-length threshold as a fraction of capacity, number of groups for larger lengths).
# Fine-grained groups of long chunks suit widely spread lengths; configurations with many chunks
# work better when lengths cluster around a few values.
GROUPINGS = ((1 / 3, 256), (1 / 8, 64))

# The linear program discretises sizes into at most this many units, rounding up.
GRID = 1024

# The solver stops when no configuration's dual value exceeds the cost of one sequence by more than
# the tolerance, or after this many pivots per size. Every intermediate solution is a valid packing.
TOLERANCE = 1e-4
PIVOTS_PER_SIZE = 40


class Layout(NamedTuple):
    """A group of ``count`` sequences, each containing chunks of the given ``lengths`` in order."""

    lengths: tuple[int, ...]
    count: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack ``histogram`` with each grouping and return the plan with the fewest sequences."""
    plans = [
        _plan_for_grouping(histogram, capacity, fraction * capacity, num_groups)
        for fraction, num_groups in GROUPINGS
    ]
    return min(plans, key=lambda layouts: sum(layout.count for layout in layouts))


def _plan_for_grouping(
    histogram: Mapping[int, int], capacity: int, small_threshold: float, num_groups: int
) -> list[Layout]:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_threshold < length < capacity
    }
    runs_by_size = _group_linearly(large_counts, num_groups)
    demand = {
        size: sum(count for _, count in runs) for size, runs in runs_by_size.items()
    }
    layouts = [
        layout
        for configuration in _choose_configurations(demand, capacity)
        for layout in _assign_actual_lengths(configuration, runs_by_size)
    ]
    # Full-length and small chunks remain, plus large ones left by rounding down the LP solution.
    remaining = Counter(histogram)
    for lengths, count in layouts:
        for length in lengths:
            remaining[length] -= count
    return _pack_best_fit_decreasing(layouts, +remaining, capacity)


def _group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its (actual length, count) runs, longest first."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    runs_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            runs_by_size[size].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return runs_by_size


def _choose_configurations(demand: Mapping[int, int], capacity: int) -> list[Layout]:
    """Solve the cutting-stock LP by column generation (Gilmore and Gomory, 1961) and round down."""
    if not demand:
        return []
    sizes = np.array(list(demand))
    grid = min(capacity, GRID)
    scaled_sizes = -(-sizes * grid // capacity)
    basis = np.diag(grid // scaled_sizes)
    inverse = np.diag(1 / (grid // scaled_sizes))
    # Perturb the demands, because equal values tie in nearly every pivot and stall the solver.
    solution = inverse @ (
        np.array(list(demand.values())) * np.linspace(1, 1 + 1e-6, len(sizes))
    )
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(scaled_sizes, dual_prices, grid)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        nonzero = np.flatnonzero(entering)
        direction = inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        inverse -= np.outer(direction, pivot_row)
        solution[leaving], inverse[leaving], basis[:, leaving] = (
            step,
            pivot_row,
            entering,
        )
    column_counts = zip(basis.T, (solution + 1e-6).astype(np.int64).tolist())
    return [
        Layout(tuple(np.repeat(sizes, column).tolist()), n)
        for column, n in column_counts
        if n
    ]


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the optimal item counts for an unbounded knapsack, vectorising over capacities."""
    # Negative indexes wrap into the -inf upper half, which excludes sizes that do not fit.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, np.int64)
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        candidates = best_value.take(capacities[:, None] - sizes) + values
        last_item[capacities] = candidates.argmax(axis=1)
        best_value[capacities] = np.maximum(
            candidates[capacities - start, last_item[capacities]], 0
        )
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


def _assign_actual_lengths(
    configuration: Layout, runs_by_size: Mapping[int, deque]
) -> list[Layout]:
    """Replace a configuration's rounded sizes with actual lengths, consuming ``runs_by_size``."""
    layouts = [Layout((), configuration.count)]
    for size in configuration.lengths:
        layouts = [
            extended
            for layout in layouts
            for extended in _extend_layout(layout, runs_by_size[size])
        ]
    return [layout for layout in layouts if layout.lengths]


def _extend_layout(layout: Layout, runs: deque[tuple[int, int]]) -> Iterator[Layout]:
    lengths, remaining = layout
    while remaining and runs:
        length, count = runs.popleft()
        assigned = min(count, remaining)
        if count > assigned:
            runs.appendleft((length, count - assigned))
        remaining -= assigned
        yield Layout((*lengths, length), assigned)
    if remaining:
        yield Layout(lengths, remaining)


def _pack_best_fit_decreasing(
    layouts: list[Layout], remaining: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack each length, longest first, into the fullest sequence that fits it, or a new one."""

    def free_space(layout: Layout) -> int:
        return capacity - sum(layout.lengths)

    layouts = sorted(layouts, key=free_space)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_index = bisect_left(layouts, length, key=free_space)
            layout = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else Layout((), count)
            )
            per_sequence = min(free_space(layout) // length, count)
            num_filled = min(layout.count, count // per_sequence)
            insort(
                layouts,
                Layout(layout.lengths + (length,) * per_sequence, num_filled),
                key=free_space,
            )
            if layout.lengths and num_filled < layout.count:
                insort(
                    layouts,
                    Layout(layout.lengths, layout.count - num_filled),
                    key=free_space,
                )
            count -= per_sequence * num_filled
    return layouts
