"""Solve bin packing for a histogram of item sizes by column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size in one bin. The linear program (LP) minimizes the number of bins
while meeting the demand for every size. Patterns are never enumerated: each iteration solves a knapsack problem over
the current dual prices to find the entering pattern. Runtime depends on the bin capacity, not on the number of items.

Demands and patterns are arrays indexed by size, from 0 to the capacity.
"""

from collections.abc import Iterator

import numpy as np

_TOLERANCE = 1e-9

# The solver stops at this relative optimality gap, or after this many iterations per size. The solution is feasible
# at every iteration.
_GAP = 1e-4
_STEPS_PER_SIZE = 40


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value feasible pattern, solving the unbounded knapsack problem by dynamic programming."""
    capacity = len(prices) - 1
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidates = best_value[:free_space] + item_values[free_space:0:-1]
        remainder = int(candidates.argmax())
        best_value[free_space], last_item[free_space] = (
            candidates[remainder],
            free_space - remainder,
        )
    pattern = np.zeros(capacity + 1, np.int64)
    free_space = capacity
    while free_space:
        size = last_item[free_space]
        pattern[size] += item_values[size] > 0
        free_space -= size
    return pattern


def _first_fit_decreasing(demand: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns and their integer bin counts, greedily packing the largest remaining items first."""
    remaining = demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        for size in np.flatnonzero(remaining)[::-1].tolist():
            pattern[size] = min(remaining[size], free_space // size)
            free_space -= size * pattern[size]
        n_bins = int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        remaining -= n_bins * pattern
        yield pattern, n_bins


def solve_lp_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return its patterns, one per row, and their fractional bin counts.

    Uses the revised simplex method, with single-size patterns as the initial basis.
    """
    sizes = np.flatnonzero(demand)
    capacity = len(demand) - 1
    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[np.arange(len(sizes)), sizes] = capacity // sizes
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demand[sizes]
    prices = np.zeros(capacity + 1)
    lower_bound = demand[sizes] @ sizes / capacity
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices[sizes] = basis_inverse.sum(axis=0)
        entering = find_best_pattern(prices)
        lower_bound = max(lower_bound, bin_counts.sum() / (prices @ entering))
        if bin_counts.sum() <= lower_bound * (1 + _GAP):
            break
        direction = basis_inverse @ entering[sizes]
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        patterns[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return patterns, bin_counts


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer bin counts that meet the demand exactly.

    The LP solution is rounded down, then rounded up wherever enough items remain for another bin, largest fractional
    part first. The residual demand is less than one bin per size and is packed greedily.
    """
    patterns, fractional_counts = solve_lp_relaxation(demand)
    remaining = demand.copy()
    bin_counts = np.zeros(len(patterns), np.int64)
    for rounded in (
        np.floor(fractional_counts),
        np.ceil(fractional_counts - _TOLERANCE),
    ):
        for row in np.argsort(-(fractional_counts % 1), kind="stable"):
            size_mask = patterns[row] > 0
            extra_bins = min(
                max(int(rounded[row]) - bin_counts[row], 0),
                (remaining[size_mask] // patterns[row, size_mask]).min(),
            )
            bin_counts[row] += extra_bins
            remaining -= extra_bins * patterns[row]
    return [
        *((patterns[row], int(bin_counts[row])) for row in np.flatnonzero(bin_counts)),
        *_first_fit_decreasing(remaining),
    ]
