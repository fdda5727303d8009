"""Solve the cutting-stock problem on a size histogram by column generation (Gilmore and Gomory).

A pattern is one way to fill a bin. The master linear program chooses how often to use each known
pattern, and a knapsack subproblem over its dual prices generates better ones. Runtime depends on
the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

_EPSILON = 1e-9
# Weights for smoothing the dual prices towards the item sizes, which stabilizes the search.
_SMOOTHING = (0.9, 0.0)


def plan_bins(demand: Mapping[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Return the bin count for each tuple of sizes, such that every item is packed exactly once."""
    if not all(0 < size <= capacity for size in demand):
        raise ValueError(f"every size must lie between 1 and {capacity}")
    if not demand:
        return {}
    sizes = np.array(sorted(demand))
    residual = np.array([demand[size] for size in sizes], np.int64)
    patterns, usage = solve_relaxation(sizes, residual, capacity)
    integer_part, fraction = np.divmod(usage + 1e-6, 1)
    rounded_up = [
        (index, 1) for index in np.argsort(-fraction) if fraction[index] >= 0.5
    ]
    plan: Counter[tuple[int, ...]] = Counter()
    for index, target_bins in [*enumerate(integer_part), *rounded_up]:
        pattern = patterns[index]
        if num_bins := int(
            min(target_bins, *(residual[pattern > 0] // pattern[pattern > 0]))
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += num_bins
            residual -= num_bins * pattern
    plan.update(_best_fit_decreasing(np.repeat(sizes, residual), capacity))
    return dict(plan)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Returns the patterns, as counts of the ascending ``sizes``, and their fractional usage. Stops
    once a dual bound proves it cannot save a whole bin, or more than a fraction ``gap`` of all bins.
    """
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(1e-8, 1e-7, len(sizes))
    patterns, usage = _initial_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns.T)
    lower_bound = sizes @ demand / capacity
    while True:
        prices = inverse.sum(axis=0)
        for smoothing in _SMOOTHING:
            smoothed = smoothing * sizes / capacity + (1 - smoothing) * prices
            candidates = _find_best_patterns(sizes, smoothed, capacity)
            lower_bound = max(
                lower_bound, smoothed @ demand / (candidates @ smoothed).max()
            )
            gains = candidates @ prices - 1
            if gains.max() > gap:
                break
        if usage.sum() <= max(np.ceil(lower_bound - _EPSILON), lower_bound * (1 + gap)):
            return patterns, usage
        while gains[entering := gains.argmax()] > gap / 2:
            nonzero = np.flatnonzero(candidates[entering])
            direction = inverse[:, nonzero] @ candidates[entering, nonzero]
            decreasing = np.flatnonzero(direction > _EPSILON)
            leaving = decreasing[(usage[decreasing] / direction[decreasing]).argmin()]
            row = inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(abs(direction) > _EPSILON)
            inverse[affected_rows] -= np.outer(direction[affected_rows], row)
            usage = np.maximum(usage - step * direction, 0)
            inverse[leaving], usage[leaving], patterns[leaving] = (
                row,
                step,
                candidates[entering],
            )
            prices -= gains[entering] * row
            gains = candidates @ prices - 1


def _initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build patterns greedily, largest size first, using each until one size's demand is met."""
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    usage = np.zeros(len(sizes))
    residual = demand.copy()
    available = np.ones(len(sizes), bool)
    for index, pattern in enumerate(patterns):
        free_space = capacity
        while len(feasible := np.flatnonzero(available & (sizes <= free_space))):
            pattern[feasible[-1]], free_space = divmod(free_space, sizes[feasible[-1]])
        nonzero = np.flatnonzero(pattern)
        limiting = nonzero[(residual[nonzero] / pattern[nonzero]).argmin()]
        usage[index], available[limiting] = (
            residual[limiting] / pattern[limiting],
            False,
        )
        residual = np.maximum(residual - usage[index] * pattern, 0)
    return patterns, usage


def _find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size.

    The remaining capacity is filled by solving an unbounded knapsack problem.
    """
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity - sizes[0] + 1):
        candidates = (
            values[space - sizes[: num_feasible[space]]] + prices[: num_feasible[space]]
        )
        best = candidates.argmax()
        if candidates[best] > 0:
            values[space], patterns[space] = (
                candidates[best],
                patterns[space - sizes[best]],
            )
            patterns[space, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _best_fit_decreasing(items: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Pack the items left after rounding (less than one bin per size) by best-fit decreasing."""
    bins: dict[int, list[int]] = {}
    free_space = np.full(len(items), capacity)
    for size in items[::-1].tolist():
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        bins.setdefault(best_bin, []).append(size)
        free_space[best_bin] -= size
    return [tuple(reversed(bin_items)) for bin_items in bins.values()]
