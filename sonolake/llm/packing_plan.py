"""Bin packing on a histogram of lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are planned together, so runtime and plan size depend on the capacity and the number of
groups, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

_TOLERANCE = 1e-9
# Relative optimality gap for the configuration LP. Every iteration is feasible, so stopping early is also safe.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50
_FILL_RATIO_THRESHOLD = 127 / 128


@dataclass(frozen=True)
class Pattern:
    """A layout shared by ``count`` sequences. ``items`` holds its (length, quantity) pairs."""

    items: tuple[tuple[int, int], ...]
    count: int

    @property
    def load(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * quantity for length, quantity in self.items)


def plan_sequences(
    histogram: dict[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Pattern]:
    """Return packing patterns that hold exactly the pieces in ``histogram``.

    Pieces no longer than ``small_fraction`` of the capacity are treated as small and placed by best fit.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    large_counts = np.where(
        np.arange(capacity + 1) > small_fraction * capacity, length_counts, 0
    )
    large_counts[capacity] = 0
    sizes, demands = round_up_in_groups(large_counts, num_groups)
    patterns = []
    for slots, num_sequences in sorted(
        optimal_configurations(sizes, demands, capacity), reverse=True
    ):
        patterns += _assign_pieces_to_slots(
            slots, num_sequences, large_counts, capacity
        )
    # Few pieces remain for the last configurations, so repacking them with best fit may use fewer sequences.
    well_filled = [
        pattern
        for pattern in patterns
        if pattern.load >= _FILL_RATIO_THRESHOLD * capacity
    ]
    plans = [
        _best_fit(initial_patterns, length_counts, capacity)
        for initial_patterns in (patterns, well_filled)
    ]
    return min(plans, key=lambda plan: sum(pattern.count for pattern in plan))


def round_up_in_groups(
    length_counts: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sorted pieces into equal-sized groups; return the distinct maximum lengths and their piece counts."""
    total = int(length_counts.sum())
    cumulative_counts = np.cumsum(length_counts)
    demands = Counter()
    for group in range(num_groups):
        start = total * group // num_groups
        end = total * (group + 1) // num_groups
        if end > start:
            demands[int(np.searchsorted(cumulative_counts, end))] += end - start
    return np.array(list(demands), np.int64), np.array(list(demands.values()), np.int64)


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return each configuration's slot sizes, largest first, and its usage count, rounded down.

    Solves the linear program of Gilmore and Gomory (1961) by column generation: each simplex pivot adds the
    configuration with the highest value at the current dual prices.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    solution = basis_inverse @ demands
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        if column @ dual_prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ column
        step_sizes = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving_idx = step_sizes.argmin()
        basis[:, leaving_idx] = column
        pivot_row = basis_inverse[leaving_idx] / direction[leaving_idx]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving_idx] = pivot_row
        solution = np.maximum(basis_inverse @ demands, 0)
    counts = np.floor(solution + _TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, column)[::-1].tolist(), count)
        for column, count in zip(basis.T, counts)
        if count
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by binary splitting and return the quantity selected of each size."""
    best_values, bundles = np.zeros(capacity + 1), []
    for index in np.flatnonzero(prices > _TOLERANCE):
        copies = 1
        while (weight := copies * sizes[index]) <= capacity:
            candidate_values = (
                best_values[: capacity + 1 - weight] + copies * prices[index]
            )
            bundles.append(
                (index, copies, weight, candidate_values > best_values[weight:])
            )
            np.maximum(best_values[weight:], candidate_values, out=best_values[weight:])
            copies *= 2
    quantities = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for index, copies, weight, is_selected in reversed(bundles):
        if weight <= free_space and is_selected[free_space - weight]:
            quantities[index] += copies
            free_space -= weight
    return quantities


def _assign_pieces_to_slots(
    slots: list[int], num_sequences: int, length_counts: np.ndarray, capacity: int
) -> list[Pattern]:
    """Fill the rounded ``slots`` of up to ``num_sequences`` sequences, decrementing ``length_counts`` in place.

    Each slot takes the longest piece that fits. The last slot also gets all the space left unused by rounding, and
    takes pieces until none fit. This reclaims that space and leaves only shorter pieces for later slots.
    """
    patterns = []
    while num_sequences:
        remaining, free_space, selected = length_counts.copy(), capacity, Counter()
        for slot_size in chain(slots[:-1], repeat(capacity)):
            if len(
                candidate_lengths := np.flatnonzero(
                    remaining[: min(slot_size, free_space) + 1]
                )
            ):
                length = int(candidate_lengths[-1])
                selected[length] += 1
                remaining[length] -= 1
                free_space -= length
            elif slot_size == capacity:
                break
        if not selected:
            break
        repeats = min(
            num_sequences,
            *(
                int(length_counts[length]) // quantity
                for length, quantity in selected.items()
            ),
        )
        length_counts -= (length_counts - remaining) * repeats
        patterns.append(Pattern(tuple(selected.items()), repeats))
        num_sequences -= repeats
    return patterns


def _best_fit(
    patterns: list[Pattern], length_counts: np.ndarray, capacity: int
) -> list[Pattern]:
    """Pack the pieces not yet in ``patterns`` using best-fit decreasing, opening new sequences as needed."""
    by_free_space: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    length_counts = length_counts.copy()
    for pattern in [*patterns, Pattern((), int(length_counts.sum()))]:
        by_free_space[capacity - pattern.load].append(pattern)
        for length, quantity in pattern.items:
            length_counts[length] -= quantity * pattern.count
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            target = by_free_space[free_space].pop()
            quantity = min(free_space // length, remaining)
            num_filled = min(target.count, remaining // quantity)
            by_free_space[free_space - quantity * length].append(
                Pattern((*target.items, (length, quantity)), num_filled)
            )
            if num_filled < target.count:
                by_free_space[free_space].append(
                    Pattern(target.items, target.count - num_filled)
                )
            remaining -= quantity * num_filled
    return [pattern for bucket in by_free_space[:capacity] for pattern in bucket]
